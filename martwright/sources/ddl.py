"""DDL statement builders for external Parquet tables and their views."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql.types import DataType, StructField, StructType

from martwright.functions.names import quoted, quoted_list, sql_text
from martwright.sources.layout import Layout

# Each load writes to its own partitions, so late-arriving rows never rewrite an existing partition.
LOAD_ID_COLUMN = "table_load"
STORAGE_TABLE_MARKER = "__rows_"

_NOTES_START, _NOTES_END = "/* martwright ", " */"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Properties = Mapping[str, object]


class Partition(NamedTuple):
    """A partition, identified by its partition column value and load ID."""

    value: str | None
    load: int


def create_table(
    table: str,
    columns: StructType,
    layout: Layout,
    location: str,
    folders: Mapping[Partition, str],
) -> list[str]:
    """Build the statements that create an external table and register its partitions."""
    load_column = f", {LOAD_ID_COLUMN} bigint" if layout.takes_loads else ""
    clauses = [
        f"CREATE TABLE {table} ({format_column_definitions(columns)}{load_column}) USING parquet"
    ]
    if layout.takes_loads:
        clauses.append(
            f"PARTITIONED BY ({quoted_list([*layout.partition_columns, LOAD_ID_COLUMN])})"
        )
    if layout.bucket_by:
        clauses.append(f"CLUSTERED BY ({quoted_list(layout.bucket_by)})")
        clauses.append(
            f"SORTED BY ({quoted_list(layout.bucket_order)}) INTO {layout.buckets} BUCKETS"
        )
    return [
        " ".join([*clauses, f"LOCATION {sql_text(location)}"]),
        *add_partitions(table, layout, folders),
    ]


def create_view(view: str, query: str, description: str) -> str:
    return f"CREATE OR REPLACE VIEW {view} COMMENT {sql_text(description)} AS {query}"


def format_metadata_comment(metadata: Mapping[str, str]) -> str:
    """Serialize metadata as a SQL comment, escaped so that its content cannot terminate the comment.

    Embedding it in the view definition lets a single statement update both the query and the metadata.
    """
    escaped = json.dumps(metadata).replace("*", r"\u002a").replace("$", r"\u0024")
    return f"{_NOTES_START}{escaped}{_NOTES_END}"


def parse_view_metadata(view_text: str) -> dict[str, str]:
    return json.loads(
        view_text.partition(_NOTES_START)[2].partition(_NOTES_END)[0] or "{}"
    )


def format_column_definitions(columns: StructType) -> str:
    """Format DDL column definitions. Names are passed as string literals because they may come from the data."""
    definitions = []
    for field in columns:
        comment = (
            f" COMMENT {sql_text(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        definitions.append(
            f"IDENTIFIER({sql_text(quoted(field.name))}) {_format_type(field.dataType)}{comment}"
        )
    return ", ".join(definitions)


def drop_table(table: str) -> str:
    return f"DROP TABLE IF EXISTS {table}"


def add_partitions(
    table: str, layout: Layout, folders: Mapping[Partition, str]
) -> list[str]:
    """Build the statement that adds partitions at their locations, or an empty list if there are none."""
    clauses = " ".join(
        f"{_partition_clause(layout, part)} LOCATION {sql_text(folder)}"
        for part, folder in folders.items()
    )
    return [f"ALTER TABLE {table} ADD {clauses}"] if clauses else []


def drop_partitions(
    table: str, layout: Layout, partitions: Iterable[Partition]
) -> list[str]:
    """Build the statement that drops partitions, or an empty list if there are none."""
    clauses = ", ".join(
        _partition_clause(layout, partition) for partition in partitions
    )
    return [f"ALTER TABLE {table} DROP IF EXISTS {clauses}"] if clauses else []


def partition_filter(layout: Layout, partitions: Iterable[Partition]) -> str:
    """Build a predicate matching exactly these partitions, with at most three terms regardless of their number."""
    if not (partitions := list(partitions)):
        return "false"
    load_filter = f"{LOAD_ID_COLUMN} IN ({', '.join(map(str, sorted({partition.load for partition in partitions})))})"
    if not layout.partition_by:
        return load_filter
    keys = ", ".join(
        sql_text(str(load_id) if value is None else f"{load_id}/{value}")
        for value, load_id in partitions
    )
    key_filter = f"concat_ws('/', string({LOAD_ID_COLUMN}), string({quoted(layout.partition_by)})) IN ({keys})"
    return f"{load_filter} AND {value_filter(layout, (partition.value for partition in partitions))} AND {key_filter}"


def value_filter(layout: Layout, values: Iterable[str | None]) -> str:
    """Build a predicate matching the given partition values across all loads."""
    column = quoted(layout.partition_by)
    values = dict.fromkeys(values)
    or_null = f" OR {column} IS NULL" if None in values else ""
    return (
        f"({column} IN ({', '.join(map(sql_text, values))}){or_null})"
        if values
        else "false"
    )


def partition_spec(layout: Layout, partition: Partition) -> dict[str, str]:
    """Return the catalog partition spec as a mapping of column names to values."""
    return dict.fromkeys(
        layout.partition_columns, partition.value or _NULL_PARTITION
    ) | {LOAD_ID_COLUMN: str(partition.load)}


def parse_partition_value(segment: str) -> str | None:
    """Parse the value from a ``column=value`` segment of a partition name or path."""
    value = unquote(segment.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _format_type(data_type: DataType) -> str:
    """Format a data type as DDL. Types containing structs use ``toDDL`` so that field names are quoted."""
    name = data_type.simpleString()
    return (
        StructType([StructField("_", data_type)]).toDDL().removeprefix("_ ")
        if "struct" in name
        else name
    )


def _partition_clause(layout: Layout, partition: Partition) -> str:
    value_clause = (
        f"{quoted(layout.partition_by)} = {sql_text(partition.value)}, "
        if layout.partition_by
        else ""
    )
    return f"PARTITION ({value_clause}{LOAD_ID_COLUMN} = {partition.load})"
