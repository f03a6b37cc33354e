"""Raw source definitions that map logical table names to physical, read-only tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.names import quoted
from martwright.sources import files

MAX_FILES_TO_VALIDATE = 32


class MissingColumnsError(Exception):
    """Raised when a source is missing columns from its declared schema."""


@dataclass(frozen=True)
class Source:
    """A folder of raw Parquet tables, each a file or folder named ``<identifier>.parquet``.

    ``columns`` maps table names to DDL schemas, which pin the column types; reading fails if a declared
    column is missing. ``identifiers`` maps logical names to physical names where they differ.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str] = field(default_factory=dict)
    identifiers: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        return (
            f"{str(self.folder).rstrip('/')}/{self.identifiers.get(name, name)}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        if name not in self.columns:
            return self.spark.read.parquet(self.location(name))
        return read_parquet_with_schema(
            self.spark, self.location(name), self.columns[name]
        )

    def sql_name(self, name: str) -> str:
        """Return the table's SQL identifier. The path is absolute, so views on it resolve from anywhere."""
        return f"parquet.{quoted(files.qualify_path(self.spark, self.location(name)))}"


@dataclass(frozen=True)
class CatalogSource:
    """Externally loaded raw tables of any format in a catalog schema. See ``Source`` for ``columns``."""

    spark: SparkSession
    schema: str
    identifiers: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        df = self.spark.table(self.sql_name(name))
        if name not in self.columns:
            return df
        declared_schema = StructType.fromDDL(self.columns[name])
        _require_columns(declared_schema.names, df.columns, self.sql_name(name))
        return df.withColumns(
            {
                column.name: F.col(quoted(column.name)).cast(column.dataType)
                for column in declared_schema
            }
        )

    def sql_name(self, name: str) -> str:
        return f"{self.schema}.{quoted(self.identifiers.get(name, name))}"


def read_parquet_with_schema(
    spark: SparkSession, location: str, schema_ddl: str, **options: str
) -> DataFrame:
    """Read Parquet files with an explicit schema, validating that the declared columns exist.

    Spark would silently read a missing column as null. Schema drift appears in the newest files,
    so only the footers of the ``MAX_FILES_TO_VALIDATE`` most recent files are checked.
    """
    df = spark.read.schema(schema_ddl).options(**options).parquet(location)
    paths, declared_columns = df._jdf.inputFiles(), df.columns
    if len(paths) > MAX_FILES_TO_VALIDATE:
        files_df = spark.read.format("binaryFile").options(**options).load(location)
        paths = [
            path
            for (path,) in files_df.orderBy(F.desc("modificationTime"))
            .select("path")
            .take(MAX_FILES_TO_VALIDATE)
        ]
    else:
        paths = [unquote(paths[index]) for index in range(len(paths))]
    for file_path in paths:
        partition_columns = [
            segment.partition("=")[0]
            for segment in file_path.split("/")
            if "=" in segment
        ]
        _require_columns(
            declared_columns,
            [*files.read_parquet_column_names(spark, file_path), *partition_columns],
            file_path,
        )
    return df


def _require_columns(
    declared_columns: Iterable[str], actual_columns: Iterable[str], source: str
) -> None:
    actual_columns = {name.lower() for name in actual_columns}
    if missing := [
        name for name in declared_columns if name.lower() not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{source} lacks the declared columns {', '.join(missing)}."
        )
