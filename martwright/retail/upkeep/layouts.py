"""Cluster and bucket large tables to improve data skipping and reduce join shuffles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import estimate_size_bytes, union_all
from martwright.functions.dates import as_date
from martwright.functions.logic import any_of
from martwright.functions.numbers import sum_or_zero
from martwright.functions.text import normalize_code
from martwright.operators.hot_keys import HotKeys
from martwright.operators.joins import prepare_for_skew_join
from martwright.retail.raw import raw_source
from martwright.session import run_concurrently
from martwright.sources.layout import Layout
from martwright.sources.maintenance import read_lookup
from martwright.sources.tables import Table
from martwright.sources.warehouse import Target, open_warehouse

BYTES_PER_BUCKET = 2**30
ORDER_LAYOUTS = {
    "compound": Layout(cluster_by=("order_date", "customer_id")),
    "interleaved": Layout(cluster_by=("order_date", "customer_id"), interleaved=True),
}


def write_clustered(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Write orders clustered by date and customer, once with a compound and once with an interleaved sort key.

    Interleaving lets a filter on either column skip files. Returns daily totals from both tables, which must match.
    """
    orders = (
        raw_source(spark, source_dir)
        .read("raw_orders")
        .withColumn("order_date", as_date("ordered_at"))
    )
    schema = open_warehouse(spark, target).schema("archive")

    def write_with_layout(name: str) -> DataFrame:
        table = schema.table(f"orders_{name}").replace(orders, ORDER_LAYOUTS[name])
        return table.read().withColumn("layout", F.lit(name))

    combined_df = union_all(
        run_concurrently(
            spark, [partial(write_with_layout, name) for name in ORDER_LAYOUTS]
        )
    )
    return combined_df.groupBy("layout", "order_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT customer_id) AS customers"),
        sum_or_zero("order_total_cents").alias("total_cents"),
    )


def write_distributed(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write orders and customers co-bucketed by customer ID, and return sales per country from those tables.

    Each bucket is read by a single task, so hot keys from either table go to a separate partition
    and are aggregated in parallel. The remaining keys use a bucketed join, which avoids a shuffle.
    """
    source = raw_source(spark, source_dir)
    schema = open_warehouse(spark, target).schema("archive")
    source_dfs = [source.read("raw_orders"), source.read("raw_customers")]
    hot_keys = run_concurrently(
        spark, [partial(HotKeys.find, df, "customer_id") for df in source_dfs]
    )
    volume = F.when(any_of(keys.is_hot for keys in hot_keys), "heavy").otherwise(
        "usual"
    )
    orders_df, customers_df = (df.withColumn("volume", volume) for df in source_dfs)
    buckets = buckets or max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(orders_df) // BYTES_PER_BUCKET,
    )
    bucketed_layout = Layout(
        partition_by="volume",
        distribution="key",
        bucket_by=("customer_id",),
        buckets=buckets,
    )
    orders, customers, countries = run_concurrently(
        spark,
        [
            lambda: schema.table("orders_by_customer").replace(
                orders_df, bucketed_layout
            ),
            lambda: schema.table("customers").replace(customers_df, bucketed_layout),
            lambda: schema.table("country_codes").replace(
                source.read("country_codes"), Layout(distribution="all")
            ),
        ],
    )

    join_counts = union_all(
        _count_join_rows(read(orders), read(customers))
        for read in (_read_non_skewed_rows, _read_skewed_rows)
    )
    return (
        join_counts.join(read_lookup(countries), "country_code", "left")
        .groupBy("country_name")
        .agg(
            F.expr("sum(orders * accounts) AS order_rows"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            sum_or_zero(F.expr("cents * accounts")).alias("total_cents"),
        )
    )


def _read_non_skewed_rows(table: Table) -> DataFrame:
    return table.read().where("volume = 'usual'")


def _read_skewed_rows(table: Table) -> DataFrame:
    """Read hot-key rows with bucketing hidden from the planner, so Spark splits their files across tasks."""
    return prepare_for_skew_join(table.read().where("volume = 'heavy'"), "customer_id")


def _count_join_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order totals and account counts per customer and country; ``orders * accounts`` is the join row count."""
    order_totals = orders.groupBy("customer_id").agg(
        F.expr("count(*) AS orders"), F.expr("sum(order_total_cents) AS cents")
    )
    country = F.expr(f"{normalize_code('country_code')} AS country_code")
    return order_totals.join(
        customers.groupBy("customer_id", country).agg(F.expr("count(*) AS accounts")),
        "customer_id",
    )
