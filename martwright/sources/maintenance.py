"""Table maintenance: updates, deletes, retention, backups, compaction and statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.dates import timestamp_literal, period_start
from martwright.functions.logic import to_flag
from martwright.functions.names import as_expression, sql_text
from martwright.operators.merge import update_rows
from martwright.session import run_concurrently
from martwright.sources import files
from martwright.sources.ddl import Partition
from martwright.sources.tables import Table
from martwright.sources.warehouse import Schema

BYTES_PER_MB = 1024 * 1024
BROADCAST_THRESHOLD_BYTES = 16 * BYTES_PER_MB
MAX_LOADS_PER_VALUE = 16


def update_where(
    table: Table, condition: Column | str, assignments: Mapping[str, Column]
) -> None:
    """Update the rows that match a condition. All expressions are evaluated against the pre-update values."""
    _rewrite_where(table, condition, lambda df: update_rows(df, condition, assignments))


def delete_where(table: Table, condition: Column | str) -> None:
    """Delete the rows that match a condition. Rows where it evaluates to null are kept."""
    _rewrite_where(table, condition, lambda df: df.where(~to_flag(condition)))


def delete_older_than(table: Table, column: str, days: int, as_of: datetime) -> None:
    """Enforce a retention period. Rows exactly at the cutoff or with a null timestamp are kept.

    If partitions are derived from ``column``, expired ones are dropped without being read and only
    the partition containing the cutoff is rewritten.
    """
    if table.layout().date_field == column:
        expire_partitions(table, days, as_of)
    delete_where(table, F.col(column) < timestamp_literal(as_of - timedelta(days=days)))


def _rewrite_where(
    table: Table, condition: Column | str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    layout = table.layout()
    matching_df = table.read_with_load().where(as_expression(condition))
    if not layout.takes_loads:
        if not matching_df.isEmpty():
            table.replace(transform(table.read()), layout)
    elif affected_partitions := table.partitions_of(matching_df):
        table.patch(
            add=transform(table.read(affected_partitions)), drop=affected_partitions
        )


def expire_partitions(table: Table, days: int, as_of: datetime) -> list[date]:
    """Drop the date partitions that ended more than ``days`` before ``as_of``, and return their dates.

    This is a metadata-only operation: no data files are read or written. The null partition never expires.
    """
    cutoff = period_start(
        as_of.date() - timedelta(days=days), table.layout().granularity
    )
    expired = [
        part
        for part in table.partitions()
        if part.value and date.fromisoformat(part.value) < cutoff
    ]
    if expired:
        table.patch(drop=expired)
    return sorted({date.fromisoformat(part.value) for part in expired})


def compact(table: Table, min_loads: int = 2) -> list[Partition]:
    """Compact each partition value with at least ``min_loads`` loads into one, and return the replaced partitions."""
    partitions = table.partitions()
    load_counts = Counter(partition.value for partition in partitions)
    fragmented = [
        partition
        for partition in partitions
        if load_counts[partition.value] >= min_loads
    ]
    if fragmented:
        table.patch(add=table.read(fragmented), drop=fragmented)
    return fragmented


def merge_small_loads(table: Table, max_loads: int = MAX_LOADS_PER_VALUE) -> None:
    """Compact small loads so that each partition value has at most ``max_loads`` loads.

    Cheap enough to run after every streaming micro-batch. To limit write amplification, a load
    larger than all smaller ones combined is skipped where ``max_loads`` allows.
    """
    if not table.layout().takes_loads:
        return
    partitions, to_compact = table.partitions(), []
    for value, load_count in Counter(
        partition.value for partition in partitions
    ).items():
        if load_count > max_loads:
            folders = table.folders(
                partition for partition in partitions if partition.value == value
            )
            by_size = sorted(
                (files.size(table.spark, folder), partition)
                for partition, folder in folders.items()
            )
            while len(by_size) > load_count - max_loads + 1 and by_size[-1][0] > sum(
                size for size, _ in by_size[:-1]
            ):
                by_size.pop()
            to_compact += [partition for _, partition in by_size]
    if to_compact:
        table.patch(add=table.read(to_compact), drop=to_compact)


def backup(table: Table, backup_schema: Schema, as_of: datetime) -> Table:
    """Copy a table to ``<name>_backup_<date>_<time>``. An existing backup is not overwritten."""
    backup_table = backup_schema.table(f"{table.name}_backup_{as_of:%Y%m%d_%H%M%S}")
    if not backup_table.exists():
        backup_table.replace(
            table.read(), table.layout(), properties=table.properties()
        )
    return backup_table


def read_lookup(
    table: Table, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Read a lookup table, broadcasting it if its distribution is ``all`` and its files fit in ``limit_bytes``."""
    df = table.read()
    if table.layout().distribution != "all":
        return df
    cumulative_sizes = accumulate(
        files.size(table.spark, folder) for folder in table.folders().values()
    )
    return (
        F.broadcast(df) if all(size <= limit_bytes for size in cumulative_sizes) else df
    )


def compute_table_statistics(tables: Sequence[Table]) -> DataFrame:
    """Refresh optimizer statistics and return each table's row count, size and last modification time."""
    spark = tables[0].spark
    run_concurrently(
        spark,
        [
            partial(spark.sql, f"ANALYZE TABLE {table.storage_name} COMPUTE STATISTICS")
            for table in tables
        ],
    )
    size_window = Window.orderBy(F.desc("size_mb"), "table_name")
    metrics_df = union_all(map(_compute_table_metrics, tables))
    return metrics_df.withColumn(
        "size_rank", F.row_number().over(size_window).cast("bigint")
    )


def _compute_table_metrics(table: Table) -> DataFrame:
    """Compute one table's metrics. Size and modification time come from a file listing, not file contents."""
    df = table.read()
    folders = list(table.folders().values())
    files_df = (
        table.spark.read.format("binaryFile")
        .load(folders)
        .select("length", "modificationTime")
    )
    return files_df.unionByName(
        df.groupBy().count(), allowMissingColumns=True
    ).selectExpr(
        f"{sql_text(table.name)} AS table_name",
        "sum(count) AS row_count",
        f"zeroifnull(sum(length)) / {BYTES_PER_MB} AS size_mb",
        "timestampadd(MICROSECOND, unix_micros(max(modificationTime)), TIMESTAMP_NTZ '1970-01-01') AS last_altered",
    )


def list_tables(schema: Schema) -> list[Table]:
    """List the tables in a schema, excluding plain views."""
    return [
        table
        for table in map(schema.table, schema.names())
        if "storage" in table.properties()
    ]


def find_unreferenced_folders(schema: Schema) -> list[str]:
    """Find the write folders and partition folders that no table in the schema references.

    They hold all replaced, deleted and expired rows, and are safe to delete once in-flight readers and writers
    have finished. The library only lists them; deletion is left to storage lifecycle rules or an operator.
    """

    def list_children(folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.list_names(schema.spark, folder)
            if name[0] not in "._"
        ]

    referenced = {
        folder for table in list_tables(schema) for folder in table.folders().values()
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    write_folders = [
        path
        for table_folder in list_children(schema.location)
        for path in list_children(table_folder)
        if path not in referenced
    ]
    candidates = [
        folder
        for path in write_folders
        for folder in (list_children(path) if path in referenced_parents else [path])
    ]
    return [folder for folder in candidates if folder not in referenced]
