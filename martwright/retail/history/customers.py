"""Customer dimensions maintained from periodic full extracts of the CRM system.

Each job applies the extracts that have not yet been processed for its table, in chronological order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.history import (
    CheckColumnsStrategy,
    TimestampStrategy,
    find_gaps_and_overlaps,
)
from martwright.plans.snapshots import (
    OPEN_VERSIONS,
    VERSION_ID,
    Type0Dimension,
    Type1Dimension,
    Type3Dimension,
    Snapshot,
)
from martwright.quality.rules import NotNull, Unique
from martwright.quality.suite import Check, raise_on_error, run_checks
from martwright.retail.raw import raw_source
from martwright.sources.tables import Table
from martwright.sources.warehouse import Target, open_warehouse

KEY = "customer_id"
PROFILE_COLUMNS = ("customer_name", "email", "city", "segment")
VALIDITY_COLUMNS = ("valid_from", "valid_to")

VERSIONED_COLUMNS = (*PROFILE_COLUMNS, "updated_at AS scd_updated_at")
CUSTOMER_HISTORY = Snapshot(
    KEY, TimestampStrategy("scd_updated_at"), close_missing=True
)
VERSION_ID_CHECKS = (
    Check("unique_version_id", "history", Unique(VERSION_ID)),
    Check("not_null_version_id", "history", NotNull(VERSION_ID)),
)


def customer_history(
    spark: SparkSession, source_dir: str, target: Target = None
) -> Table:
    """Update and return the ``snap_customers`` table, backfilling it in one pass if it does not exist."""
    extracts = _read_extracts(spark, source_dir, *VERSIONED_COLUMNS)
    return CUSTOMER_HISTORY.backfill(
        extracts, "extracted_at", _get_snapshot_table(spark, target, "snap_customers")
    )


def snap_customers(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Maintain SCD Type 2 customer history by update timestamp, closing versions of customers missing from an extract."""
    extracts = _read_extracts(spark, source_dir, *VERSIONED_COLUMNS)
    history = CUSTOMER_HISTORY.catch_up(
        extracts, "extracted_at", _get_snapshot_table(spark, target, "snap_customers")
    ).read()
    raise_on_error(run_checks(spark, VERSION_ID_CHECKS, lambda _: history))
    return history.select(
        VERSION_ID, KEY, *PROFILE_COLUMNS, "scd_updated_at", *VALIDITY_COLUMNS
    )


def scd2_current(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Publish a view of each customer's current version. The view never scans superseded versions."""
    history = customer_history(spark, source_dir, target)
    query = f"SELECT customer_id, customer_name, email, city, valid_from FROM {history.sql_name} WHERE {OPEN_VERSIONS}"
    return history.schema.create_view(
        "current_customers", query, "The open version of each customer."
    )


def check_history_timeline(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Find gaps and overlaps in the customer history. An order placed during a gap matches no customer version."""
    return find_gaps_and_overlaps(
        customer_history(spark, source_dir, target).read(), KEY
    )


def scd2_check(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Track city and segment changes of non-deleted customers by comparing values, as update timestamps can be wrong."""
    snapshot = Snapshot(
        KEY, CheckColumnsStrategy(("city", "segment")), close_missing=True
    )
    extracts = _read_extracts(
        spark, source_dir, "email", "city", "segment", "is_deleted"
    )
    history = _get_snapshot_table(spark, target, "customer_moves")
    snapshot.catch_up(extracts, "extracted_at", history, where="is_deleted IS NOT TRUE")
    return history.read().select(KEY, "email", "city", "segment", *VALIDITY_COLUMNS)


def scd2_soft_deletes(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Maintain SCD Type 2 history of contact details, recording each soft delete or restore as a new version."""
    extracts = _read_extracts(spark, source_dir, "customer_name", "email", "is_deleted")
    history = Snapshot(KEY, CheckColumnsStrategy()).catch_up(
        extracts,
        "extracted_at",
        _get_snapshot_table(spark, target, "customer_contacts"),
    )
    return history.read().select(
        KEY, "customer_name", "email", "is_deleted", *VALIDITY_COLUMNS
    )


def scd0_keep_first(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Retain each customer's original attributes (SCD Type 0) for acquisition analysis."""
    extracts = _read_extracts(
        spark, source_dir, *PROFILE_COLUMNS, "extracted_at AS first_seen_at"
    )
    return (
        Type0Dimension(KEY)
        .catch_up(
            extracts,
            "extracted_at",
            _get_snapshot_table(spark, target, "customers_as_acquired"),
        )
        .read()
    )


def scd1_overwrite(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Upsert each customer's latest attributes (SCD Type 1), retaining customers missing from later extracts."""
    extracts = _read_extracts(
        spark,
        source_dir,
        *PROFILE_COLUMNS,
        "is_deleted",
        "extracted_at AS last_seen_at",
    )
    return (
        Type1Dimension(KEY)
        .catch_up(
            extracts,
            "extracted_at",
            _get_snapshot_table(spark, target, "customers_as_last_seen"),
        )
        .read()
    )


def scd3_previous_value(
    spark: SparkSession, source_dir: str, target: Target = None
) -> DataFrame:
    """Track each customer's current and previous city (SCD Type 3), and when the change was detected."""
    table = _get_snapshot_table(spark, target, "customer_cities")
    Type3Dimension(KEY, tracked="city").catch_up(
        _read_extracts(spark, source_dir, "city"), "extracted_at", table
    )
    return table.read().withColumnRenamed("city_changed_at", "changed_at")


def _read_extracts(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return (
        raw_source(spark, source_dir)
        .read("crm_customers")
        .selectExpr(KEY, *columns, "extracted_at")
    )


def _get_snapshot_table(spark: SparkSession, target: Target, name: str) -> Table:
    return open_warehouse(spark, target).table("snapshots", name)
