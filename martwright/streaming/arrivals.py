"""Read a landing directory as a file stream."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources import files
from martwright.sources.raw import read_parquet_with_schema

_UNLIMITED_FILE_AGE = "1000000d"

type BatchLoader = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of Parquet files from a landing directory, read oldest first with the schema in ``columns``.

    ``maxFileAge`` is effectively disabled. Spark's one-week default would skip files copied in with an old timestamp.
    """

    spark: SparkSession
    folder: str
    columns: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Validate the newest files against the declared schema and return the streaming DataFrame."""
        read_parquet_with_schema(
            self.spark, self.folder, self.columns, recursiveFileLookup="true"
        )
        reader = self.spark.readStream.schema(self.columns).options(
            recursiveFileLookup="true", maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def start(
    stream_df: DataFrame,
    loader: BatchLoader,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``loader``, with a batch name that is stable across replays.

    The query stops after processing the available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. In both modes it resumes from the checkpoint.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        loader(batch_df, f"{query_id}/{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
