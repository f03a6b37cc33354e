"""Load seed tables from CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.frames import union_all
from martwright.retail.raw import COLUMNS, LOOKUPS
from martwright.session import run_concurrently
from martwright.sources.seeds import load_seed
from martwright.sources.warehouse import Target, open_warehouse

SEEDS = ("raw_customers", "raw_products", "raw_orders", *LOOKUPS)


def load_seeds(
    spark: SparkSession,
    seed_dir: str,
    target: Target = None,
    names: Sequence[str] = SEEDS,
) -> DataFrame:
    """Overwrite each seed table from ``<name>.csv`` using its declared schema, and return the row counts."""
    schema = open_warehouse(spark, target).schema("seeds")
    load_actions = [
        partial(load_seed, f"{seed_dir}/{name}.csv", schema.table(name), COLUMNS[name])
        for name in names
    ]
    tables = run_concurrently(spark, load_actions)
    return union_all(
        table.read().selectExpr(f"'{table.name}' AS seed", "count(*) AS row_count")
        for table in tables
    )
