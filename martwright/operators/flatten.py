"""Flatten a nested JSON column into typed columns."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import quoted

type Keys = Sequence[str | tuple[str, str | Keys]]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_json_column(
    df: DataFrame, column: str, keys: Keys, prefix: str = ""
) -> DataFrame:
    """Add one column per listed JSON key, named ``<prefix><parent>_<child>``.

    Each key is a string field's name, or a pair of a name and either a type or a list of nested keys:
    ``["page", ("cart", [("units", "bigint")])]``. A missing key or a type mismatch yields null in that
    column only. Input that is not exactly one valid JSON object yields null in all added columns.

    Each row is parsed once, and reparsed only if the first result is ambiguous.
    """
    # Spark ignores content after the first value and returns partial results on error. To detect both,
    # parse the input as the first of two array elements, followed by a sentinel that the input cannot forge.
    wrapped_json = F.expr(
        f"""concat('[', {quoted(column)}, ',{{"_seal":"', _seal, '"}}]')"""
    )

    def parse_with_sentinel(fields: Keys) -> Column:
        return F.from_json(
            wrapped_json,
            f"array<{_build_json_schema([*fields, '_seal'], 'string')}>",
            _STRICT_JSON_OPTIONS,
        )

    def is_fully_parsed(parsed: Column) -> Column:
        return F.array_position(parsed["_seal"], F.col("_seal")) == 2

    def parse(string_type: str) -> Column:
        return F.from_json(
            column, _build_json_schema(keys, string_type), _STRICT_JSON_OPTIONS
        )

    # Malformed JSON and type mismatches both fail the first pass; a pass that skips all keys distinguishes them.
    first_pass = F.when(
        is_fully_parsed(F.col("_pair")), F.get("_pair", 0).dropFields("_seal")
    )
    document = first_pass.when(
        is_fully_parsed(parse_with_sentinel([])), parse("string")
    )

    def extract_field(path: tuple[str, ...], data_type: str) -> Column:
        field = ".".join(["_document", *map(quoted, path)])
        if data_type != "string":
            return F.col(field)
        # Spark also reads numbers, booleans and objects into string fields as JSON text. Very large numbers are quoted.
        starts_like_json = F.contains(F.lit('-0123456789[{"'), F.left(field, F.lit(1)))
        is_plain_string = ~starts_like_json & ~F.col(field).isin("true", "false")
        is_string = (
            F.schema_of_variant(reduce(operator.getitem, path, parse("variant")))
            == "STRING"
        )
        return (
            F.when(is_plain_string, F.col(field))
            .when(F.isnull(field), None)
            .when(is_string, F.col(field))
        )

    return (
        df.withColumn("_seal", F.xxhash64(column).cast("string"))
        .withColumn("_pair", parse_with_sentinel(keys))
        .withColumn("_document", document)
        .withColumns(
            {
                prefix + "_".join(path): extract_field(path, data_type)
                for path, data_type in _iter_leaf_fields(keys)
            }
        )
        .drop("_seal", "_pair", "_document")
    )


def _normalize_keys(keys: Keys) -> list[tuple[str, str | Keys]]:
    return [(key, "string") if isinstance(key, str) else key for key in keys]


def _build_json_schema(keys: str | Keys, string_type: str) -> str:
    if isinstance(keys, str):
        return string_type if keys == "string" else keys
    fields = (
        f"{quoted(name)}: {_build_json_schema(data_type, string_type)}"
        for name, data_type in _normalize_keys(keys)
    )
    return f"struct<{', '.join(fields)}>"


def _iter_leaf_fields(
    keys: Keys, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    for name, data_type in _normalize_keys(keys):
        if isinstance(data_type, str):
            yield (*parent_path, name), data_type
        else:
            yield from _iter_leaf_fields(data_type, (*parent_path, name))
