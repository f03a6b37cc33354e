"""Test that incremental order fact loads match a full rebuild and recompute only the affected rows."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from martwright.operators import joins
from martwright.operators.hot_keys import MIN_SLICE_SETTING
from martwright.retail.loads import order_facts as loads
from martwright.retail.marts.contracts import FCT_ORDERS
from martwright.retail.marts.core import STAGING_MODELS
from martwright.retail.marts.models import order_facts
from martwright.retail.raw import COLUMNS, raw_source
from martwright.session import settings
from tests.retail.pinned import PINNED_JOBS
from tests.support import collect_multiset, day, values

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_SETTING: "5",
}
# Synthetic test data. The duplicate customer key fans out that customer's orders in the join.
CUSTOMERS = [(1, name, "Test", None, None, None, True) for name in ("A", "A", "B")]
PRODUCTS = [(1, "Thing", None, 100, "usd", True)]


def make_order(
    order_id: int | None, customer_id: int | None, at: float | None, cents: int = 100
) -> tuple:
    return (
        order_id,
        customer_id,
        1,
        1,
        "del",
        None,
        cents,
        None if at is None else day(at),
        None,
        None,
    )


@pytest.fixture
def run(spark, frame, odd_dir, table):
    """Return a function that updates the fact table from raw orders and returns a source reader for a full rebuild."""

    def update(orders: list[tuple]):
        raw_rows = {
            "raw_orders": orders,
            "raw_customers": CUSTOMERS,
            "raw_products": PRODUCTS,
        }

        def read_table(name: str):
            if model := STAGING_MODELS.get(name):
                return model.apply(
                    frame(COLUMNS[model.raw_table], raw_rows[model.raw_table])
                )
            return raw_source(spark, odd_dir).read(name)

        loads.update_order_facts(read_table("stg_orders"), read_table, table)
        return read_table

    return update


def test_late_order_recomputes_only_subsequent_orders_of_same_customer(run, table):
    history = [
        make_order(10 * customer_id + month, customer_id, 31 * month)
        for customer_id in (2, 3, 4)
        for month in range(4)
    ]
    updated_orders = [*history, make_order(98, 2, 40), make_order(99, 3, 130)]
    run(history)
    with mock.patch.object(loads, "order_facts", wraps=order_facts) as order_facts_spy:
        run(updated_orders)
        partition_dirs = table.folders()
        run(updated_orders)
    (call,) = order_facts_spy.call_args_list
    assert sorted(values(call.args[0]("stg_orders").select("order_id"))) == [
        22,
        23,
        98,
        99,
    ]
    assert sorted(values(table.read().where("run_number = 2").select("order_id"))) == [
        22,
        23,
        32,
        33,
        42,
        43,
        98,
        99,
    ]
    assert table.folders() == partition_dirs and table.properties()["runs"] == "3"


@pytest.mark.parametrize("changed_settings", [{}, LARGE_DATA_SETTINGS])
def test_incremental_load_matches_rebuild_with_nulls_duplicates_ties_and_deletes(
    spark, run, table, changed_settings
):
    unchanged = [
        make_order(n, customer_id, 3 * n)
        for customer_id in (None, 0, 1)
        for n in range(1, 25)
    ]
    unchanged += [
        make_order(None, 1, 5),
        make_order(30, 1, None),
        make_order(31, 2, 1),
        make_order(32, 3, 70),
    ]
    initial = [
        *unchanged,
        make_order(40, 1, 33),
        make_order(40, 1, 33),
        make_order(41, None, 50),
        make_order(42, 3, -400),
        make_order(43, 4, 9),
    ]
    updated = [
        *unchanged,
        make_order(40, 1, 33),
        make_order(41, None, 50, cents=7),
        make_order(0, None, 36),
        make_order(43, 2, 9),
    ]
    updated += [make_order(50, 5, 9000)] * 2
    with settings(spark, changed_settings):
        run(initial)
        for orders in (updated, []):
            rebuilt = order_facts(run(orders))
            assert collect_multiset(
                table.read(), *FCT_ORDERS.columns.names
            ) == collect_multiset(rebuilt, *FCT_ORDERS.columns.names)


def test_backfill_checksums_dimensions_once_and_avoids_separate_source_count(
    spark, odd_dir, warehouse
):
    dataframe_cls = type(spark.range(0))
    with (
        mock.patch.object(loads, "checksum", wraps=loads.checksum) as checksum_spy,
        mock.patch.object(
            dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
        ) as count_spy,
    ):
        PINNED_JOBS["fct_orders_incremental"](spark, odd_dir, warehouse)
    assert (
        sum("email" in call.args[0].columns for call in checksum_spy.call_args_list)
        == 1
    )
    assert not any(
        "raw_orders" in file
        for call in count_spy.call_args_list
        for file in call.args[0].inputFiles()
    )


def test_scans_orders_once_unless_inactive_month_changed(
    spark, frame, run, table, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("timestamp_ntz")
    def count_reads(ordered_at):
        rows_read.add(1)
        return ordered_at

    def load_and_count_scans(orders: list[tuple]) -> float:
        source_dir, rows_read.value = (
            str(tmp_path / f"export_{table.properties()['runs']}"),
            0,
        )
        frame(COLUMNS["raw_orders"], orders).write.parquet(source_dir)
        source_df = spark.read.parquet(source_dir).withColumn(
            "ordered_at", count_reads.asNondeterministic()("ordered_at")
        )
        loads.update_order_facts(
            STAGING_MODELS["stg_orders"].apply(source_df), read_table, table
        )
        assert sorted(values(table.read().select("order_id"))) == sorted(
            row[0] for row in orders
        )
        return rows_read.value / len(orders)

    history = [make_order(month, 2, 31 * month) for month in range(4)]
    read_table = run([*history, make_order(10, 3, 95)])
    recent = [
        make_order(10, 3, 95, cents=7),
        make_order(11, 2, 96),
        make_order(12, 2, 130),
    ]
    assert load_and_count_scans([*history, *recent]) == 1
    assert load_and_count_scans([*history, *recent, make_order(13, 2, 1)]) == 2
    assert (
        load_and_count_scans(
            [*history, *recent, make_order(13, 2, 1), make_order(14, 3, 2)]
        )
        == 1
    )


def test_checksums_match_rebuild_after_changes_in_active_and_inactive_months(
    run, table, warehouse
):
    base_orders = [
        make_order(1, 1, 1),
        make_order(2, None, 35),
        make_order(None, 1, 70),
        make_order(3, 1, None),
    ]
    rebuilt = warehouse.table("main", "rebuilt")
    run(
        [
            *base_orders,
            make_order(4, 1, 70),
            make_order(4, 1, 70),
            make_order(5, None, 71),
        ]
    )
    with_duplicates_and_late_row = [
        *base_orders,
        *[make_order(4, 1, 70)] * 4,
        make_order(5, None, 100),
        make_order(6, None, 2),
    ]
    with_emptied_months = [
        *base_orders[2:],
        make_order(1, 1, 1),
        make_order(5, None, 100, cents=7),
    ]
    for orders in (with_duplicates_and_late_row, with_emptied_months):
        read_table = run(orders)
        loads.update_order_facts(
            read_table("stg_orders"), read_table, rebuilt, full_refresh=True
        )
        assert table.properties()["months"] == rebuilt.properties()["months"]
        assert collect_multiset(table.read().drop("run_number")) == collect_multiset(
            rebuilt.read().drop("run_number")
        )


def test_initial_load_computes_checksums_and_hot_keys_in_one_scan(
    spark, frame, run, table, tmp_path
):
    read_table = run([])
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("timestamp_ntz")
    def count_reads(ordered_at):
        rows_read.add(1)
        return ordered_at

    def verify_and_build_facts(staged, hot, numbered_after):
        assert rows_read.value == len(orders)
        assert set(
            values(source_df.where(hot["customer_id"].is_hot).select("customer_id"))
        ) == {None, 7}
        assert hot["customer_id"].has_large_tie
        return order_facts(staged, hot, numbered_after)

    orders = [
        make_order(n, None if n % 2 else 100 + n, n / 20) for n in range(2000)
    ] + [make_order(5000, 7, 3)] * 1000
    frame(COLUMNS["raw_orders"], orders).write.parquet(str(tmp_path / "export"))
    source_df = spark.read.parquet(str(tmp_path / "export"))
    instrumented_df = source_df.withColumn(
        "ordered_at", count_reads.asNondeterministic()("ordered_at")
    )
    with (
        settings(spark, {MIN_SLICE_SETTING: "100"}),
        mock.patch.object(loads, "order_facts", verify_and_build_facts),
    ):
        loads.update_order_facts(
            STAGING_MODELS["stg_orders"].apply(instrumented_df),
            read_table,
            table,
            full_refresh=True,
        )
    for customer_id in ("NULL", "7"):
        order_numbers = (
            table.read()
            .where(f"customer_id <=> {customer_id}")
            .select("customer_order_number")
        )
        assert sorted(values(order_numbers)) == list(range(1, 1001))


def test_does_not_rescan_intermediate_results_for_counts_when_customers_exceed_broadcast_limit(
    spark, run, table
):
    dataframe_cls = type(spark.range(0))
    history = [make_order(1, 2, 1), make_order(2, None, 40), make_order(2, None, 40)]
    run(history)
    with (
        mock.patch.object(
            joins, "is_broadcast_by_spark", lambda df: "buyer" not in df.columns
        ),
        mock.patch.object(
            dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
        ) as count_spy,
    ):
        run([*history, make_order(3, None, 35), make_order(4, 2, 41)])
    assert not any(
        "/step-" in file
        for call in count_spy.call_args_list
        for file in call.args[0].inputFiles()
    )
    assert sorted(
        collect_multiset(table.read(), "order_id", "customer_order_number")
    ) == [(1, 1), (2, 2), (2, 3), (3, 1), (4, 2)]


@pytest.mark.parametrize(
    "orders", [[], [make_order(1, 1, 1)]], ids=["no_orders", "one_order"]
)
def test_dimension_change_rewrites_no_partitions_when_facts_are_unaffected(
    run, table, orders
):
    read_table = run(orders)
    partition_dirs = table.folders()
    loads.update_order_facts(
        read_table("stg_orders"), read_table, table, labels="other"
    )
    assert table.folders() == partition_dirs and table.properties()["labels"] == "other"
