"""Value, key and table-level validation of the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions.dates import timestamp_literal, resolve_run_time
from martwright.quality import rules
from martwright.quality.contracts import Constraint, Contract, Field
from martwright.quality.suite import (
    Check,
    ChecksFailedError,
    raise_on_error,
    run_checks,
)
from martwright.retail.audits.declared import FAILURES_SCHEMA
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import current_catalog
from martwright.retail.staging.views import CUSTOMERS, ORDERS
from martwright.sources.warehouse import Target, open_warehouse

logger = logging.getLogger(__name__)

# The email address format accepted by the mailing system.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"

FOREIGN_KEYS = (
    ("raw_orders", rules.ForeignKey("customer_id", "raw_customers")),
    ("raw_orders", rules.ForeignKey("product_id", "raw_products")),
    ("raw_payments", rules.ForeignKey("order_id", "raw_orders")),
    ("raw_events", rules.ForeignKey("user_id", "crm_customers", fields="customer_id")),
    (
        "product_categories",
        rules.ForeignKey(
            "parent_category_id", "product_categories", fields="category_id"
        ),
    ),
)

ACCOUNT_EXPORT_CONTRACT = Contract(
    description="What the account system has agreed to deliver.",
    fields=(
        Field("customer_id", "bigint"),
        Field("first_name", "string"),
        Field("last_name", "varchar(100)"),
        Field("email", "string"),
        Field("country_code", "string"),
        Field("created_at", "timestamp_ntz"),
        Field("is_active", "boolean"),
    ),
    constraints=(
        Constraint("id_primary_key", rules.Key("customer_id", primary=True)),
        Constraint("first_name_not_null", rules.NotNull("first_name")),
        Constraint("is_active_not_null", rules.NotNull("is_active"), severity="warn"),
        Constraint("email_unique", rules.Key("email")),
        Constraint("email_check", rules.valid_email("email")),
        Constraint(
            "country_foreign_key", rules.ForeignKey("country_code", "country_codes")
        ),
    ),
)

_customer_check = partial(
    Check, table="raw_customers", store_limit=100, tags=("customers",)
)
_order_check = partial(Check, table="raw_orders", store_limit=100, tags=("orders",))

INTAKE_CHECKS = (
    _customer_check(
        "email_not_null", rule=rules.NotNull("email"), warn_above=5, error_above=10
    ),
    _customer_check(
        "active_country_not_null",
        rule=rules.NotNull("country_code"),
        where="is_active",
        severity="warn",
    ),
    _customer_check(
        "email_pattern", rule=rules.matches("email", EMAIL_PATTERN), enabled=False
    ),
    _order_check(
        "order_id_unique",
        rule=rules.Unique("order_id", ignore_nulls=True),
        where="ordered_at >= '2024-01-01'",
    ),
    _order_check("quantity_limit", rule=rules.InRange("quantity", high=1000)),
    _order_check(
        "delivered_needs_shipped",
        rule=rules.CustomQuery(
            "SELECT * FROM {model} WHERE delivered_at IS NOT NULL AND shipped_at IS NULL"
        ),
    ),
)


def check_suite_thresholds(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    tags: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the intake checks, optionally only those matching any of ``tags``, and return the status of each.

    Results are written to ``audit.intake_results``. An error fails the suite; a warning never does.
    The failure is logged, or raised if ``strict`` is set.
    """
    source = raw_source(spark, source_dir)
    warehouse = open_warehouse(spark, target)
    results = run_checks(
        spark, INTAKE_CHECKS, source.read, warehouse.schema(FAILURES_SCHEMA), tags
    )
    stored_results = warehouse.table("audit", "intake_results").replace(results).read()
    try:
        raise_on_error(stored_results)
    except ChecksFailedError as exc:
        if strict:
            raise
        logger.error("The intake checks failed: %s", exc)
    return stored_results


def contract_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the account export rows that violate each constraint of its data contract."""
    source = raw_source(spark, source_dir)
    return ACCOUNT_EXPORT_CONTRACT.constraint_report(
        source.read("raw_customers"), source.read
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign key values with their row counts."""
    read_table = cache(raw_source(spark, source_dir).read)
    return union_all(
        foreign_key.orphan_keys(read_table(child_table), read_table).selectExpr(
            f"'{child_table}.{foreign_key.columns}' AS relation",
            f"{foreign_key.columns} AS orphan_value",
            "row_count",
        )
        for child_table, foreign_key in FOREIGN_KEYS
    )


def check_products_have_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products whose current category is null or unknown."""
    source = raw_source(spark, source_dir)
    category_rule = rules.ForeignKey("category_id", "product_categories", required=True)
    return category_rule.violations(current_catalog(source), source.read)


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer email addresses that are duplicated within a region."""
    source = raw_source(spark, source_dir)
    customers = CUSTOMERS.read(source).join(
        source.read("country_codes"), "country_code", "left"
    )
    return rules.Unique(["email", "region"]).violations(
        customers.where("email IS NOT NULL")
    )


def check_text_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer text values that are malformed, too long or blank, with one row per violated rule."""
    text_rules = {
        "valid_email": rules.valid_email("email"),
        "email_pattern": rules.matches("email", EMAIL_PATTERN),
        "last_name_length": rules.length_between("last_name"),
        "first_name_blank": rules.not_blank("first_name"),
    }
    value_expr = "CASE rule WHEN 'last_name_length' THEN last_name WHEN 'first_name_blank' THEN first_name ELSE email END"
    violations = rules.find_row_violations(
        raw_source(spark, source_dir).read("raw_customers"), text_rules
    )
    return violations.selectExpr(
        "customer_id", "rule", f"{value_expr} AS failing_value"
    )


def check_value_rules(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return payments with an invalid status, currency, amount or timestamp.

    Redelivered payments are deduplicated after validation, so only failing rows are shuffled.
    """
    value_rules = {
        "accepted_status": rules.AcceptedValues(
            "payment_status", ("succeeded", "pending", "failed")
        ),
        "valid_currency": rules.valid_currency("currency"),
        "positive_amount": rules.positive("amount", allow_zero=False),
        "amount_range": rules.InRange("amount", 0, 1_000_000),
        "not_in_future": rules.NotInFuture("paid_at", resolve_run_time(as_of)),
        "paid_at_required": rules.NotNull(
            "paid_at", when="payment_status = 'succeeded'"
        ),
        "paid_before_load": rules.Satisfies("paid_at <= loaded_at"),
    }
    violations = rules.find_row_violations(
        raw_source(spark, source_dir).read("raw_payments"), value_rules
    )
    return violations.select("payment_id", "rule").distinct()


def check_table_rules(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime | None = None,
    most_rows: int = 1_000_000,
) -> DataFrame:
    """Check the event table's row count, cardinality, completeness and recency."""
    table_rules = {
        "row_count": rules.RowCount(1, most_rows),
        "not_constant": rules.NotConstant("user_id"),
        "at_least_one": rules.AtLeastOne("event_properties"),
        "distinct_count": rules.DistinctCount("event_type", expected=8),
        "recency": rules.Recent(
            "event_timestamp", timedelta(days=1), resolve_run_time(as_of)
        ),
    }
    return rules.evaluate_table_rules(
        raw_source(spark, source_dir).read("raw_events"), table_rules
    )


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose ship date is before their order date."""
    orders = ORDERS.read(raw_source(spark, source_dir))
    dates = orders.selectExpr("order_id", "order_date", "date(shipped_at) AS ship_date")
    return rules.in_order("order_date", "ship_date").violations(dates)


def assert_recent_orders_exist(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None, hours: int = 24
) -> DataFrame:
    """Check that an order was placed within ``hours`` before ``as_of``. A failure means the export has stopped."""
    as_of = resolve_run_time(as_of)
    past_orders = ORDERS.read(raw_source(spark, source_dir)).where(
        F.col("ordered_at") <= timestamp_literal(as_of)
    )
    recency_rule = rules.Recent("ordered_at", timedelta(hours=hours), as_of)
    return rules.evaluate_table_rules(
        past_orders, {"recent_orders_exist": recency_rule}
    )
