"""Folder listing and small-file I/O on any file system configured for Spark."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, path = _resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_parquet_column_names(spark: SparkSession, location: str) -> list[str]:
    """Read the column names from a Parquet file's footer."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    create_file_atomically(spark, location, text.encode())


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    file_system, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


@dataclass(frozen=True)
class ManagedFolder:
    """A folder with a randomly generated name. These are the only folders the library deletes."""

    spark: SparkSession
    parent: str
    name: str = field(init=False, default_factory=lambda: uuid.uuid4().hex[:16])

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    def remove(self) -> None:
        file_system, path = _resolve_path(self.spark, self.path)
        file_system.delete(path, True)
