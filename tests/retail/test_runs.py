"""Test the warehouse output and failure recovery of the job entry points."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

import martwright
from martwright.retail import cli
from martwright.retail.marts.storefront import completed_order_revenue
from martwright.retail.raw import COLUMNS, LOOKUPS, raw_source
from martwright.retail.runs import preview
from martwright.retail.runs.seeds import SEEDS, load_seeds
from martwright.retail.statements import load_statement
from martwright.retail.streaming.jobs import (
    append_events,
    count_hourly_events,
    ingest_payments,
    merge_orders,
    repair_order_history,
    track_order_history,
)
from martwright.retail.upkeep.sharing import hash_pii
from martwright.sources.raw import MissingColumnsError
from martwright.sources.seeds import export_csv
from tests.expected import assert_matches_sql
from tests.retail.pinned import LOAD_TIMES, NOW, PINNED_JOBS
from tests.support import SimulatedCrash, collect_multiset, day, stopping, values

warehouse_build = PINNED_JOBS["warehouse_build"]
daily_production_run = PINNED_JOBS["daily_production_run"]
incremental_append = PINNED_JOBS["incremental_append"]
incremental_customer_metrics = PINNED_JOBS["incremental_customer_metrics"]


def test_warehouse_rebuild_overwrites_previous_build(
    spark, sample_dir, odd_dir, warehouse
):
    warehouse_build(spark, odd_dir, warehouse)
    assert_matches_sql(
        warehouse_build(spark, sample_dir, warehouse),
        load_statement("warehouse_build"),
        sample_dir,
    )

    check_results = warehouse.table("audit", "test_results").read()
    failures = warehouse.schema("test_failures")
    assert check_results.count() == len(failures.names()) == 85
    assert_matches_sql(
        check_results.where("table_name LIKE 'stg%'"),
        load_statement("staging_tests"),
        sample_dir,
    )
    assert {
        entry.tableType
        for entry in spark.catalog.listTables(warehouse.schema("staging").name)
    } == {"VIEW"}
    fact_table_name = warehouse.table("marts", "fct_orders").sql_name
    assert spark.catalog.getTable(fact_table_name).description and all(
        column.description for column in spark.catalog.listColumns(fact_table_name)
    )


def test_daily_run_retry_skips_completed_steps(spark, sample_dir, warehouse):
    with pytest.raises(SimulatedCrash), stopping(spark, on="`fct_orders`"):
        daily_production_run(spark, sample_dir, warehouse)
    runs = warehouse.table("audit", "runs")
    customers = warehouse.table("marts", "dim_customers")
    assert values(runs.read().select("status")) == ["failed"]
    files = customers.read().inputFiles()

    assert_matches_sql(
        daily_production_run(spark, sample_dir, warehouse),
        load_statement("daily_production_run"),
        sample_dir,
    )
    assert values(runs.read().where("completed_at >= started_at").select("status")) == [
        "completed"
    ]
    assert customers.read().inputFiles() == files


def test_stale_events_abort_daily_run_before_building_models(
    spark, sample_dir, warehouse
):
    steps = daily_production_run(
        spark, sample_dir, warehouse, as_of=datetime(2025, 1, 3)
    )
    assert Counter(values(steps.select("status"))) == {"error": 1, "skipped": 6}
    assert warehouse.schema("marts").names() == []


def test_preview_preserves_production_and_drops_its_schemas_even_on_failure(
    spark, sample_dir, warehouse
):
    PINNED_JOBS["ci_preview_build"](spark, sample_dir, warehouse)
    production_tables = [
        warehouse.table("marts", "dim_customers"),
        warehouse.table("lookups", "country_codes"),
    ]
    files = [table.read().inputFiles() for table in production_tables]
    assert warehouse.table("audit", "preview_test_results").read().count() == 8

    with mock.patch.object(
        preview, "run_checks", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        PINNED_JOBS["ci_preview_build"](spark, sample_dir, warehouse)
    assert [table.read().inputFiles() for table in production_tables] == files
    assert spark.catalog.listDatabases(f"{warehouse.name}_preview*") == []


def test_customer_metrics_recover_from_crash_between_table_writes(
    spark, odd_dir, warehouse
):
    with pytest.raises(SimulatedCrash), stopping(spark, after=1, on="`order_owners`"):
        incremental_customer_metrics(spark, odd_dir, warehouse)
    assert_matches_sql(
        incremental_customer_metrics(spark, odd_dir, warehouse),
        load_statement("incremental_customer_metrics"),
        odd_dir,
    )


@pytest.fixture
def catalog_source(spark, odd_dir, warehouse):
    """Register the marts' raw source tables in a catalog schema and return it."""
    raw_schema = warehouse.schema("raw")
    file_source = raw_source(spark, odd_dir)
    for name in ("raw_customers", "raw_products", "raw_orders", "raw_events", *LOOKUPS):
        raw_schema.table(name).attach(
            file_source.location(name), file_source.read(name).schema
        )
    return raw_schema


def test_daily_runs_use_current_time_and_merged_events_match_rebuild(
    spark, odd_dir, warehouse, catalog_source
):
    events = catalog_source.read("raw_events")
    for run_time in (LOAD_TIMES[1], NOW):
        catalog_source.table("raw_events").replace(
            events.where(f"loaded_at <= '{run_time}'")
        )
        with mock.patch("martwright.functions.dates.utc_now", return_value=run_time):
            steps = cli.discover_jobs()["daily_production_run"](
                spark, f"catalog:{catalog_source.name}", warehouse
            )
    assert_matches_sql(steps, load_statement("daily_production_run"), odd_dir)
    assert (
        values(warehouse.table("audit", "runs").read().select("status"))
        == ["completed"] * 2
    )
    latest_events_sql = "FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1"
    assert_matches_sql(
        warehouse.table("marts", "fct_events").read().drop("load_week"),
        latest_events_sql,
        odd_dir,
    )


def test_incremental_facts_apply_all_changes_and_skip_unaffected_partitions(
    spark, odd_dir, warehouse, catalog_source
):
    def run():
        return cli.discover_jobs()["fct_orders_incremental"](
            spark, f"catalog:{catalog_source.name}", warehouse
        )

    table = warehouse.table("marts", "fct_orders_current")
    orders, products = map(catalog_source.read, ("raw_orders", "raw_products"))
    catalog_source.table("raw_products").replace(products.where("product_id > 5"))
    catalog_source.table("raw_orders").replace(
        orders.where("order_id > 9").union(orders.where("order_id = 50"))
    )
    run()
    catalog_source.table("raw_products").replace(products)
    run()
    catalog_source.table("raw_orders").replace(orders)
    with pytest.raises(SimulatedCrash), stopping(spark, on="`fct_orders_current`"):
        run()
    dirs_before = table.folders()
    run()
    assert_matches_sql(
        table.read().drop("run_number", "order_month"),
        load_statement("fct_orders"),
        odd_dir,
    )
    assert 0 < len(dirs_before.items() & table.folders().items()) < len(dirs_before)


def test_renamed_source_column_raises_and_preserves_published_mart(
    spark, odd_dir, warehouse, catalog_source, tmp_path
):
    published_rows = collect_multiset(
        PINNED_JOBS["dim_products"](spark, odd_dir, warehouse)
    )
    renamed_df = catalog_source.read("raw_products").withColumnRenamed(
        "price_cents", "price"
    )
    renamed_df.write.parquet(str(tmp_path / "raw_products.parquet"))
    catalog_source.table("raw_products").replace(renamed_df)
    for source in (str(tmp_path), f"catalog:{catalog_source.name}"):
        with pytest.raises(MissingColumnsError, match="price_cents"):
            PINNED_JOBS["dim_products"](spark, source, warehouse)
    assert (
        collect_multiset(warehouse.table("marts", "dim_products").read())
        == published_rows
    )


@pytest.mark.parametrize("views", range(1, 5))
def test_table_swap_retry_matches_uninterrupted_run(spark, odd_dir, warehouse, views):
    with pytest.raises(SimulatedCrash), stopping(spark, after=views, on=" VIEW "):
        PINNED_JOBS["swap_tables"](spark, odd_dir, warehouse)
    assert_matches_sql(
        PINNED_JOBS["swap_tables"](spark, odd_dir, warehouse),
        load_statement("swap_tables"),
        odd_dir,
    )


def test_reported_refunds_reconcile_with_source(spark, frame, tmp_path):
    payments = [
        (f"p{n}", 1, "wallet", cents, "usd", "succeeded", day(40 * n), day(99))
        for n, cents in enumerate([90, -40])
    ]
    frame(COLUMNS["raw_payments"], payments).write.parquet(
        str(tmp_path / "raw_payments.parquet")
    )
    report = PINNED_JOBS["payment_method_performance"](spark, str(tmp_path))
    assert set(
        collect_multiset(report, "refunded_cents", "success_rate", "refund_rate")
    ) == {(None, 1, 0), (40, None, None)}


def test_job_options_toggle_pii_hashing_and_test_order_filter(spark, odd_dir):
    assert "email" in hash_pii(spark, odd_dir, hashing=False).columns
    with_test_orders = completed_order_revenue(
        spark, odd_dir, exclude_test_orders=False
    )
    assert with_test_orders.count() > completed_order_revenue(spark, odd_dir).count()


def test_load_seeds_is_idempotent(spark, odd_dir, warehouse, tmp_path):
    seed_dfs = {name: raw_source(spark, odd_dir).read(name) for name in SEEDS}
    for name, df in seed_dfs.items():
        export_csv(df, str(tmp_path / f"{name}.csv"))
    load_seeds(spark, str(tmp_path), warehouse)
    assert dict(load_seeds(spark, str(tmp_path), warehouse).collect()) == {
        name: df.count() for name, df in seed_dfs.items()
    }
    assert collect_multiset(
        warehouse.table("seeds", "payment_methods").read()
    ) == collect_multiset(seed_dfs["payment_methods"])


def test_streaming_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    raw_source(spark, odd_dir).read("shop_orders").repartition(3).write.parquet(
        str(tmp_path / "landing")
    )
    orders = merge_orders(spark, str(tmp_path / "landing"), files_per_batch=1)
    assert_matches_sql(orders, load_statement("newest_shop_orders"), odd_dir)


@pytest.fixture
def landed(frame, tmp_path):
    """Return a function that writes each batch of rows to its own Parquet file and returns the landing directory."""

    def write_batches(table: str, *batches: list[tuple]) -> str:
        for rows in batches:
            frame(COLUMNS[table], rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
        return str(tmp_path / "landing")

    return write_batches


def test_streamed_events_are_all_appended_but_deduplicated_in_hourly_counts(
    spark, landed
):
    on_time = (1, 7, "search", day(1), "{}", day(1))
    late = (2, 7, "search", day(1.01), "{}", day(3))
    null_timestamp = (3, None, None, None, None, day(3))
    landing_dir = landed("raw_events", [on_time], [on_time, late, null_timestamp])
    assert collect_multiset(
        append_events(spark, landing_dir, files_per_batch=1).drop("event_date")
    ) == Counter([on_time, on_time, late, null_timestamp])
    assert collect_multiset(
        count_hourly_events(spark, landing_dir, files_per_batch=1)
    ) == Counter([(day(1), "search", 2, 1, day(3))])


def test_late_order_change_is_ignored_by_history_tracking_and_applied_by_repair(
    spark, landed
):
    def make_change(status: str, updated_day: int, loaded_day: int) -> tuple:
        return 1, 7, None, None, status, *[None] * 6, day(updated_day), day(loaded_day)

    landing_dir = landed(
        "shop_orders",
        [make_change("pending", 1, 1), make_change("shipped", 3, 3)],
        [make_change("paid", 2, 4)],
    )
    tracked, repaired = (
        set(
            collect_multiset(
                job(spark, landing_dir, files_per_batch=1), "status", "valid_to"
            )
        )
        for job in (track_order_history, repair_order_history)
    )
    assert tracked == {("pending", day(3)), ("shipped", None)}
    assert repaired == {("pending", day(2)), ("paid", day(3)), ("shipped", None)}


def test_streamed_payments_are_routed_once(spark, frame, landed, tmp_path):
    frame(COLUMNS["raw_orders"], [(1, *[None] * 9)]).write.parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    valid, bad_status, unknown_order = (
        (payment_id, order_id, "wallet", 5, "usd", status, day(1), day(1))
        for payment_id, order_id, status in [
            ("a", 1, "failed"),
            ("b", 1, "lost"),
            ("c", 2, "failed"),
        ]
    )
    routed_df = ingest_payments(
        spark,
        landed("raw_payments", [valid, bad_status], [unknown_order, valid]),
        str(tmp_path),
        files_per_batch=1,
    )
    assert collect_multiset(routed_df, "payment_id", "reason") == Counter(
        [("a", None), ("b", "bad_status"), ("c", "unknown_order")]
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    assert count_hourly_events(spark, str(tmp_path)).isEmpty()


def test_exit_code_distinguishes_errors_from_warnings(spark, sample_dir, capsys):
    with mock.patch.object(cli, "build_session", return_value=spark):
        assert cli.main(["source_freshness", sample_dir, "--as-of", "2025-02-01"]) == 1
        assert (
            cli.main(["source_freshness", sample_dir, "--as-of", "2024-12-30T12:00Z"])
            == 0
        )
    assert "catalog_prices" in capsys.readouterr().out


def test_cli_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse(
        [
            "incremental_merge_lookback",
            "raw",
            "--lookback-hours",
            "5",
            "--full-refresh",
            "--earlier-loads",
        ]
    )
    assert (args.lookback_hours, args.full_refresh, args.earlier_loads) == (5, True, [])
    assert parse(
        ["ci_preview_build", "raw", "--segment-floors", "VIP=9", "Regular=3"]
    ).segment_floors == {"VIP": 9, "Regular": 3}


def test_incremental_load_resumes_in_new_process(spark, odd_dir, sample_dir, warehouse):
    incremental_append(spark, odd_dir, warehouse)
    arguments = [
        "incremental_append",
        sample_dir,
        "--target",
        warehouse.location,
        "--show",
        "999",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "martwright", *arguments],
        cwd=Path(martwright.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    run_numbers = {
        line.split("|")[-2].strip()
        for line in result.stdout.splitlines()
        if line.endswith("|")
    }
    assert run_numbers == {"run_number", "1", "2", "3", "4"}
