"""Read table metadata directly from the catalog, since ``SHOW`` and ``DESCRIBE`` redact and escape their output."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import SparkSession

from martwright.sources.ddl import parse_view_metadata


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return _get_external_catalog(spark).tableExists(database, name)


def get_view_metadata(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    """Return the metadata that this library stores in a view definition."""
    view_text = _get_external_catalog(spark).getTable(database, name).viewText()
    return parse_view_metadata(view_text.get()) if view_text.isDefined() else {}


def list_partition_names(
    spark: SparkSession,
    database: str,
    name: str,
    partial_spec: Mapping[str, str] | None = None,
) -> list[str]:
    """Return escaped partition names, optionally filtered by a partial partition spec."""
    spec_option = getattr(spark._jvm, "scala.Option").apply(
        partial_spec and _to_scala_map(spark, partial_spec)
    )
    joined_names = (
        _get_external_catalog(spark)
        .listPartitionNames(database, name, spec_option)
        .mkString("\n")
    )
    return joined_names.split("\n") if joined_names else []


def location(
    spark: SparkSession,
    database: str,
    name: str,
    partition_spec: Mapping[str, str] | None = None,
) -> str:
    """Return the storage location of a table or one of its partitions."""
    if partition_spec is None:
        entry = _get_external_catalog(spark).getTable(database, name)
    else:
        entry = _get_external_catalog(spark).getPartition(
            database, name, _to_scala_map(spark, partition_spec)
        )
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(entry.location()).toString()


def _to_scala_map(spark: SparkSession, mapping: Mapping[str, str]):
    return spark._jvm.PythonUtils.toScalaMap(dict(mapping))


@lru_cache(maxsize=8)
def _get_external_catalog(spark: SparkSession):
    return spark._jsparkSession.sharedState().externalCatalog()
