"""Incremental load of the order fact table, where every run produces the same facts as a full rebuild."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.frames import checksum, materialized, row_hash, union_all
from martwright.functions.dates import period_start
from martwright.operators.hot_keys import HotKeys, get_sample_fraction
from martwright.operators.joins import salted_join, null_safe_join, semi_join
from martwright.plans.incremental import get_run_count
from martwright.quality.rules import Tables
from martwright.retail.marts.contracts import FCT_ORDERS
from martwright.retail.marts.core import BY_ORDER_MONTH, staged_tables
from martwright.retail.marts.models import find_hot_order_keys, order_facts
from martwright.retail.raw import LOOKUPS, iter_run_inputs
from martwright.retail.staging.views import ORDERS
from martwright.sources.ddl import value_filter
from martwright.sources.tables import Table
from martwright.sources.warehouse import Target, open_warehouse

DIMENSION_TABLES = ("stg_customers", "stg_products", *LOOKUPS)
REPORTED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "customer_name",
    "customer_region",
    "product_category",
    "status_category",
    "payment_method_name",
    "order_total_cents",
    "ordered_at",
    "order_date",
    "customer_order_number",
    "is_first_order",
    "run_number",
)

_ORDER_COLUMNS = tuple(column.name for column in ORDERS.columns)
_COUNT_DELTA = "_gain"
_PRIOR_ORDER_COUNT = "_earlier_orders"
_INACTIVE_MONTH_CHECKSUM = "_quiet_month_sum"

type Checksums = dict[str, str]


def fct_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    earlier_loads: Sequence[datetime] = (),
    full_refresh: bool = False,
) -> DataFrame:
    """Load the orders that arrived since the last run, and renumber the existing orders that follow them.

    The export has no load timestamp, so an order's latest timestamp is used as its arrival time. ``run_number`` is the
    last run that changed any row with the same order date.
    """
    tables = staged_tables(spark, source_dir)
    table = open_warehouse(spark, target).table("marts", "fct_orders_current")
    feed = tables("raw_orders").withColumn(
        "loaded_at", F.greatest("ordered_at", "shipped_at", "delivered_at")
    )
    dimension_checksums = compute_dimension_checksums(tables)
    for run_input in iter_run_inputs(feed, earlier_loads, table, full_refresh):
        update_order_facts(
            ORDERS.apply(run_input), tables, table, full_refresh, dimension_checksums
        )
    return table.read().select(*REPORTED_COLUMNS)


def compute_dimension_checksums(tables: Tables) -> str:
    """Return the checksum of each dimension table as JSON, for change detection between runs."""
    checksums = union_all(
        tables(name).agg(F.lit(name), checksum(tables(name))).toDF("name", "sum")
        for name in DIMENSION_TABLES
    )
    return json.dumps(dict(checksums.collect()), sort_keys=True)


def update_order_facts(
    orders: DataFrame,
    tables: Tables,
    table: Table,
    full_refresh: bool = False,
    labels: str | None = None,
) -> None:
    """Synchronize the fact table with the staged ``orders``.

    Future-dated timestamps make a cursor unreliable, so each run instead stores a checksum of each month's orders and
    the list of active months. The next run uses these to detect changed orders. Facts are recomputed from each affected
    customer's earliest changed order onward, or in full if a dimension table has changed. Only the month partitions
    with changed rows are rewritten. ``labels`` is an optional precomputed result of ``compute_dimension_checksums``.
    """
    run_number = get_run_count(table) + 1
    stored_properties = table.properties()
    labels = labels or compute_dimension_checksums(tables)
    new_properties = {"runs": run_number, "labels": labels}
    needs_rebuild = full_refresh or not stored_properties
    run_number_col = F.expr(f"{run_number}L AS run_number")
    if needs_rebuild or labels != stored_properties["labels"]:
        checksums, hot_keys = _checksums_and_hot_keys(orders)
        new_properties |= _month_properties(checksums, busy=sorted(checksums)[-1:])
        facts = _build_facts(orders, tables, hot_keys)
        if needs_rebuild:
            table.replace(
                facts.select("*", run_number_col),
                BY_ORDER_MONTH,
                FCT_ORDERS.description,
                new_properties,
            )
            return
        changes = _net_changes(facts, table.read())
    else:
        previous_checksums = json.loads(stored_properties["months"])
        active_months = json.loads(stored_properties.get("busy_months", "[]"))
        changed_orders, checksums = _find_changed_orders(
            orders, table.read(), previous_checksums, active_months
        )
        changed_months = sorted(
            {month for month, _ in checksums.items() ^ previous_checksums.items()}
        )
        new_properties |= _month_properties(checksums, busy=changed_months)
        if not changed_months:
            table.patch(properties=new_properties)
            return
        changes = _compute_fact_changes(
            changed_orders, tables, table.read(), changed_months
        )

    changes, affected_dates = _materialize_and_observe(
        changes, F.expr("collect_set(string(order_date))")
    )
    affected_months = {
        str(period_start(date.fromisoformat(day), "month")) for day in affected_dates
    }
    affected_partitions = [
        partition
        for partition in table.partitions()
        if partition.value in affected_months
    ]
    stored_facts = table.read(affected_partitions).drop("order_month")
    is_affected_date = F.expr("string(order_date)").isin(affected_dates)
    updated_facts = _apply_changes(
        stored_facts.where(is_affected_date).drop("run_number"), changes
    )
    table.patch(
        stored_facts.where(~is_affected_date).unionByName(
            updated_facts.select("*", run_number_col)
        ),
        affected_partitions,
        new_properties,
    )


def _materialize_and_observe(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``aggregate``, computed during the write."""
    observation = Observation()
    materialized_df = materialized(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def _checksums_and_hot_keys(orders: DataFrame) -> tuple[Checksums, dict[str, HotKeys]]:
    """Compute monthly checksums and detect hot keys from a sample, in a single pass over the orders."""
    sample_fraction = get_sample_fraction(orders.sparkSession)
    # Include the random value in the struct so that duplicate orders do not collapse into one group.
    sampled = F.when(
        F.col("_draw") < sample_fraction, F.struct(*orders.columns, "_draw")
    ).alias("sampled")
    grouped = (
        BY_ORDER_MONTH.derive(orders)
        .withColumn("_draw", F.rand(seed=1))
        .groupBy("order_month", sampled)
    )
    partial_sums = materialized(
        grouped.agg(
            checksum(orders).cast("decimal(38,0)").alias("sum"),
            F.count("*").alias("orders"),
        )
    )

    by_month = partial_sums.groupBy(F.expr("string(order_month) AS month"))
    monthly_stats = by_month.agg(
        F.expr("string(sum(sum)) AS sum"), F.expr("sum(orders) AS orders")
    ).collect()
    sample = partial_sums.where("sampled IS NOT NULL").select("sampled.*")
    return {row.month: row.sum for row in monthly_stats}, find_hot_order_keys(
        sample, sum(row.orders for row in monthly_stats), sample_fraction
    )


def _month_properties(months: Checksums, busy: Sequence[str]) -> dict[str, str]:
    return {
        "months": json.dumps(months, sort_keys=True),
        "busy_months": json.dumps(busy),
    }


def _find_changed_orders(
    orders: DataFrame,
    stored_facts: DataFrame,
    previous_checksums: Checksums,
    busy: Sequence[str],
) -> tuple[DataFrame, Checksums]:
    """Return the net order changes since the facts were stored, and the current checksum of each month.

    New and active (``busy``) months have probably changed, so they are diffed against the stored facts, which contain
    every order column. The same pass checksums the inactive months, and a second pass runs only if one of them changed.
    """
    inactive_months = [month for month in previous_checksums if month not in busy]
    comparison = materialized(
        _checksum_or_diff_months(inactive_months, orders, stored_facts)
    )
    changed_orders = comparison.where(F.isnull(_INACTIVE_MONTH_CHECKSUM)).select(
        *orders.columns, _COUNT_DELTA
    )

    # Checksums are additive, so a diffed month's checksum is adjusted by the hashes of its added and removed rows.
    hash_sums = Counter(
        {
            month: int(total)
            for month, total in previous_checksums.items()
            if month in busy
        }
    )
    contribution = F.coalesce(
        _INACTIVE_MONTH_CHECKSUM, F.col(_COUNT_DELTA) * row_hash(orders)
    )
    for month, total in (
        comparison.groupBy(F.expr("string(order_month)"))
        .agg(F.sum(contribution))
        .collect()
    ):
        hash_sums[month] += int(total)
    checksums = {month: str(total) for month, total in hash_sums.items() if total}

    if mismatched_months := [
        month
        for month in inactive_months
        if checksums.get(month) != previous_checksums[month]
    ]:
        month_filter = value_filter(BY_ORDER_MONTH, mismatched_months)
        current_orders = (
            BY_ORDER_MONTH.derive(orders).where(month_filter).select(*orders.columns)
        )
        changed_orders = changed_orders.unionByName(
            materialized(
                _net_changes(
                    current_orders, _orders_from_facts(stored_facts.where(month_filter))
                )
            )
        )
    return changed_orders, checksums


def _checksum_or_diff_months(
    inactive_months: Sequence[str], orders: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Return one checksum row per inactive month, plus the net order changes for all other months."""
    is_inactive = F.expr(value_filter(BY_ORDER_MONTH, inactive_months))
    deltas = BY_ORDER_MONTH.derive(
        _union_with_deltas(orders, _orders_from_facts(stored_facts.where(~is_inactive)))
    )
    diff_columns = [
        F.when(~is_inactive, F.col(name)).alias(name) for name in orders.columns
    ]
    net_deltas = deltas.groupBy("order_month", *diff_columns).agg(
        F.sum(_COUNT_DELTA).alias(_COUNT_DELTA),
        F.sum(F.when(is_inactive, row_hash(orders))).alias(_INACTIVE_MONTH_CHECKSUM),
    )
    return net_deltas.where(F.col(_COUNT_DELTA) != 0)


def _compute_fact_changes(
    changed_orders: DataFrame,
    tables: Tables,
    stored_facts: DataFrame,
    changed_months: Sequence[str],
) -> DataFrame:
    """Compute the net changes to the stored facts from ``changed_orders``, which must all fall in ``changed_months``.

    An order's facts only change if that order, or an earlier order from the same customer, has changed.
    """
    affected_customers = _first_change_per_customer(changed_orders)
    previous_facts = materialized(
        _facts_since_first_change(
            stored_facts.where(F.col("order_month") >= min(changed_months)),
            affected_customers,
        )
    )
    affected_orders = _apply_changes(_orders_from_facts(previous_facts), changed_orders)
    affected_orders = null_safe_join(
        affected_orders,
        _earlier_orders(stored_facts, previous_facts, affected_customers),
        "customer_id",
        "left",
    )
    affected_orders, row_count = _materialize_and_observe(affected_orders, F.count("*"))
    return _net_changes(
        _build_facts(
            affected_orders,
            tables,
            find_hot_order_keys(affected_orders, row_count),
            F.zeroifnull(_PRIOR_ORDER_COUNT),
        ),
        previous_facts,
    )


def _orders_from_facts(facts: DataFrame) -> DataFrame:
    """Reconstruct the source orders by deduplicating their fact rows.

    Duplicate customers or products fan an order out into several fact rows, which share a ``customer_order_number``.
    """
    return (
        facts.select(*_ORDER_COLUMNS, "customer_order_number")
        .distinct()
        .drop("customer_order_number")
    )


def _first_change_per_customer(changed_orders: DataFrame) -> DataFrame:
    return changed_orders.groupBy(_null_safe_customer_key()).agg(
        F.min("ordered_at").alias("first_change")
    )


def _facts_since_first_change(
    facts: DataFrame, affected_customers: DataFrame
) -> DataFrame:
    customer_facts = salted_join(
        facts.select("*", _null_safe_customer_key()),
        affected_customers,
        "buyer",
        spread_by="order_id",
    )
    return customer_facts.where("ordered_at >= first_change").select(*facts.columns)


def _earlier_orders(
    stored_facts: DataFrame, former: DataFrame, affected_customers: DataFrame
) -> DataFrame:
    """Count each affected customer's stored orders that do not need renumbering.

    These precede the facts being recomputed (``former``). If a customer has no such facts, all their orders count.
    """
    order_counts = stored_facts.groupBy("customer_id").agg(
        F.max("customer_order_number").alias(_PRIOR_ORDER_COUNT)
    )
    prior_counts = former.selectExpr(
        "customer_id", f"customer_order_number - 1 AS {_PRIOR_ORDER_COUNT}"
    )
    upper_bounds = _filter_to_customers(order_counts, affected_customers).unionByName(
        prior_counts
    )
    return upper_bounds.groupBy("customer_id").agg(
        F.min(_PRIOR_ORDER_COUNT).alias(_PRIOR_ORDER_COUNT)
    )


def _net_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return each row whose occurrence count differs between the two DataFrames, with its count delta."""
    return _sum_deltas(_union_with_deltas(new_df, old_df)).where(
        F.col(_COUNT_DELTA) != 0
    )


def _union_with_deltas(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    return new_df.withColumn(_COUNT_DELTA, F.lit(1)).unionByName(
        old_df.select(*new_df.columns).withColumn(_COUNT_DELTA, F.lit(-1))
    )


def _sum_deltas(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop(_COUNT_DELTA).columns).agg(
        F.sum(_COUNT_DELTA).alias(_COUNT_DELTA)
    )


def _apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    row_counts = _sum_deltas(
        rows.withColumn(_COUNT_DELTA, F.lit(1)).unionByName(changes)
    )
    return row_counts.withColumn(
        _COUNT_DELTA,
        F.explode(F.array_repeat(F.lit(0), F.col(_COUNT_DELTA).cast("int"))),
    ).drop(_COUNT_DELTA)


def _build_facts(
    orders: DataFrame,
    tables: Tables,
    hot_keys: Mapping[str, HotKeys],
    order_number_offset: Column | None = None,
) -> DataFrame:
    facts = order_facts(
        lambda name: orders if name == ORDERS.name else tables(name),
        hot_keys,
        order_number_offset,
    )
    FCT_ORDERS.verify_columns(facts.drop(_PRIOR_ORDER_COUNT))
    return facts.to(FCT_ORDERS.columns)


def _filter_to_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter ``df`` to the given customers. The join key is unique on both sides, so hot key detection is skipped."""
    return semi_join(
        df.select("*", _null_safe_customer_key()),
        customers,
        "buyer",
        like=customers.limit(0),
    ).drop("buyer")


def _null_safe_customer_key() -> Column:
    """Wrap ``customer_id`` in a struct to make a null-safe join key, as orders without a customer are numbered as one group."""
    return F.struct("customer_id").alias("buyer")
