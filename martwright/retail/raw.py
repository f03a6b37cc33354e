"""Raw retail table schemas and helpers for replaying a feed as incremental loads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.plans.incremental import get_run_count
from martwright.sources.raw import CatalogSource, Source
from martwright.sources.tables import Table

LEDGER_START_DATE = date(2023, 1, 1)

CATALOG_PREFIX = "catalog:"
IDENTIFIERS = {"order_headers": "orders", "order_lines": "lineitem"}
LOOKUPS = ("country_codes", "order_status_mapping", "payment_methods")

COLUMNS = {
    "raw_customers": """customer_id bigint, first_name string, last_name string, email string, country_code string,
        created_at timestamp_ntz, is_active boolean""",
    "raw_products": """product_id bigint, product_name string, category string, price_cents bigint,
        currency_code string, is_available boolean""",
    "raw_orders": """order_id bigint, customer_id bigint, product_id bigint, quantity bigint, status_code string,
        payment_method_code string, order_total_cents bigint, ordered_at timestamp_ntz, shipped_at timestamp_ntz,
        delivered_at timestamp_ntz""",
    "raw_payments": """payment_id string, order_id bigint, payment_method string, amount bigint, currency string,
        payment_status string, paid_at timestamp_ntz, loaded_at timestamp_ntz""",
    "shop_orders": """id bigint, customer_id bigint, email string, currency string, status string,
        subtotal_price string, discount_amount string, total_price string, cancelled string, is_test boolean,
        created_at string, updated_at timestamp_ntz, loaded_at timestamp_ntz""",
    "raw_events": """event_id bigint, user_id bigint, event_type string, event_timestamp timestamp_ntz,
        event_properties string, loaded_at timestamp_ntz""",
    "crm_customers": """customer_id bigint, customer_name string, email string, phone string, city string,
        segment string, is_deleted boolean, updated_at timestamp_ntz, extracted_at timestamp_ntz""",
    "catalog_prices": """product_id bigint, product_name string, category_id bigint, price decimal(10,2),
        unit_cost decimal(10,2), price_updated_at timestamp_ntz, loaded_at timestamp_ntz""",
    "country_codes": """country_code string, country_name string, region string, currency_code string,
        language_code string""",
    "order_status_mapping": """status_code string, status_name string, status_category string, is_final boolean,
        display_order bigint""",
    "payment_methods": """payment_method_code string, payment_method_name string, payment_category string,
        is_active boolean""",
    "product_categories": "category_id bigint, category_name string, parent_category_id bigint",
    "currency_rates": """rate_id bigint, from_currency string, to_currency string, rate decimal(12,6),
        effective_date date""",
}


def raw_source(spark: SparkSession, source_dir: str) -> Source | CatalogSource:
    """Return a source for the raw tables in a directory, or in a catalog schema given as ``catalog:<schema>``."""
    if str(source_dir).startswith(CATALOG_PREFIX):
        return CatalogSource(
            spark, source_dir.removeprefix(CATALOG_PREFIX), IDENTIFIERS, COLUMNS
        )
    return Source(spark, source_dir, COLUMNS, IDENTIFIERS)


def loads_to_replay(
    earlier_loads: Sequence[datetime], table: Table, full_refresh: bool = False
) -> list[datetime]:
    """Return the pending load times: all for a new table, none once it is backfilled or on a full refresh."""
    return [] if full_refresh else sorted(earlier_loads)[get_run_count(table) :]


def iter_run_inputs(
    feed: DataFrame,
    earlier_loads: Sequence[datetime],
    table: Table,
    full_refresh: bool = False,
) -> Iterator[DataFrame]:
    """Yield the input for each pending run: the rows loaded before each cutoff, then the full feed.

    Without ``earlier_loads`` there is a single run. Otherwise, a new table is backfilled as if the job
    had run at those times, and an interrupted backfill resumes where it stopped.
    """
    for cutoff in loads_to_replay(earlier_loads, table, full_refresh):
        yield feed.where(F.col("loaded_at") < timestamp_literal(cutoff))
    yield feed


def load_feed(
    plan: Incremental,
    feed: DataFrame,
    table: Table,
    earlier_loads: Sequence[datetime],
    full_refresh: bool = False,
) -> DataFrame:
    """Run the incremental plan on each input from ``iter_run_inputs`` and return the table's rows."""
    for run_input in iter_run_inputs(feed, earlier_loads, table, full_refresh):
        plan.run(run_input, table, full_refresh)
    return table.read()
