"""Seeds: CSV files with a header, loaded as tables with declared column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from martwright.functions.types import to_spark_type
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so exports cap the rows per file.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as CSV that round-trips through ``read_seed``, except for empty strings."""
    df.write.options(**_CSV_OPTIONS).options(
        lineSep="\n",
        nullValue='""',
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder)


def read_seed(
    spark: SparkSession, location: str, columns: StructType | str | Mapping[str, str]
) -> DataFrame:
    """Read CSV files, failing on a header mismatch or a value that cannot be parsed as its column type.

    ``columns`` is either the full schema or a mapping of column names to types, in which case the
    remaining types are inferred. Types are resolved before parsing, so codes keep their leading zeros.
    Empty fields are read as null.
    """
    options = _CSV_OPTIONS | {
        "multiLine": "true",
        "mode": "FAILFAST",
        "emptyValue": "",
        "enforceSchema": "false",
    }
    if isinstance(columns, Mapping):
        inferred_schema = (
            spark.read.options(**options).csv(location, inferSchema=True).schema
        )
        columns = _with_declared_types(inferred_schema, columns)
    return spark.read.options(**options).schema(columns).csv(location)


def load_seed(
    location: str,
    table: Table,
    columns: StructType | str | Mapping[str, str],
    layout: Layout = DEFAULT_LAYOUT,
) -> Table:
    """Replace a table with the contents of CSV files. A failed load leaves the table unchanged."""
    return table.replace(read_seed(table.spark, location, columns), layout)


def _with_declared_types(
    inferred_schema: StructType, declared_types: Mapping[str, str]
) -> StructType:
    if unknown_columns := sorted(set(declared_types) - set(inferred_schema.names)):
        raise ValueError(
            f"Types are declared for columns that the file lacks: {unknown_columns}."
        )
    types = {field.name: field.dataType.simpleString() for field in inferred_schema}
    types = {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in types.items()
    } | dict(declared_types)
    return StructType(
        [
            StructField(name, DataType.fromDDL(to_spark_type(dtype)))
            for name, dtype in types.items()
        ]
    )
