"""Test the marts on fixed inputs against hand-calculated results. All names in the test data are fictional."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.operators.hot_keys import MIN_SLICE_SETTING
from martwright.retail.marts.core import STAGING_MODELS, publish_mart, staged_tables
from martwright.retail.marts.marketing import customer_segments
from martwright.retail.marts.models import (
    TierThresholds,
    customer_dimension,
    order_facts,
    product_dimension,
)
from martwright.retail.raw import COLUMNS
from martwright.session import settings
from martwright.sources.tables import Table
from tests.odd_tables import LOOKUPS
from tests.support import collect_multiset, get_query_plan

NOW = datetime(2025, 1, 1, 15, 30)
MIDNIGHT = datetime(2025, 1, 1)
INSTANT = timedelta(microseconds=1)


def make_order(number: int, **overrides) -> dict:
    return {
        "order_id": number,
        "ordered_at": MIDNIGHT,
        "status_code": "DLV",
        **overrides,
    }


def collect_by_id(df, *columns: str) -> dict:
    rows = df.select(*columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def get_operator_inputs(operator: str, df) -> list[str]:
    """Return the input columns and arguments of each matching operator in the DataFrame's query plan."""
    return re.findall(rf"\) {operator}\n(Input.*\nArguments.*)", get_query_plan(df))


@pytest.fixture
def given(spark):
    """Return a factory that builds a table reader from records. Omitted columns default to null."""

    def make_reader(**records: list[dict]):
        def read(name: str):
            if name in STAGING_MODELS:
                return STAGING_MODELS[name].apply(read(STAGING_MODELS[name].raw_table))
            schema = StructType.fromDDL(COLUMNS[name])
            rows = (
                pa.table(LOOKUPS[name]).to_pylist()
                if name in LOOKUPS
                else records.get(name, [])
            )
            return spark.createDataFrame(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
            )

        return read

    return make_reader


def test_customer_segments_change_exactly_at_thresholds(given):
    expected = {
        -1: "Prospect",
        0: "Prospect",
        1: "New",
        4999: "New",
        5000: "Occasional",
        19_999: "Occasional",
    }
    expected |= {20_000: "Regular", 49_999: "Regular", 50_000: "VIP"}
    read_table = given(
        raw_customers=[{"customer_id": cents} for cents in expected],
        raw_orders=[
            make_order(cents, customer_id=cents, order_total_cents=cents)
            for cents in expected
        ],
    )
    actual = collect_by_id(
        customer_dimension(read_table, NOW),
        "customer_id",
        "customer_segment",
        "is_high_value",
    )
    assert actual == {
        cents: (segment, segment == "VIP") for cents, segment in expected.items()
    }
    custom_tiers_df = customer_dimension(
        read_table, NOW, TierThresholds({"Gold": 50}, high_value_floor=200)
    )
    assert collect_by_id(
        custom_tiers_df, "customer_id", "customer_segment", "is_high_value"
    )[20_000] == ("Gold", True)


def test_engagement_counts_whole_days_back_from_midnight(given):
    thresholds = [
        (30, "Active", "At Risk"),
        (90, "At Risk", "Dormant"),
        (180, "Dormant", "Churned"),
    ]
    cases = [
        (MIDNIGHT - timedelta(days) - offset, status)
        for days, *statuses in thresholds
        for offset, status in zip((timedelta(0), INSTANT), statuses, strict=True)
    ]
    read_table = given(
        raw_customers=[{"customer_id": number} for number in range(7)],
        raw_orders=[
            make_order(n, customer_id=n, ordered_at=ts, status_code="VOI")
            for n, (ts, _) in enumerate(cases)
        ],
    )
    actual = collect_by_id(
        customer_dimension(read_table, NOW), "customer_id", "engagement_status"
    )
    assert actual == {
        n: (status,) for n, (_, status) in enumerate([*cases, (None, "Never Ordered")])
    }


def test_lifetime_value_sums_completed_orders_and_defaults_to_zero(given):
    read_table = given(
        raw_customers=[
            {"customer_id": 1, "country_code": " xa"},
            {"customer_id": 2, "country_code": "ZZ"},
        ],
        raw_orders=[
            make_order(
                1, customer_id=1, order_total_cents=1000, ordered_at=MIDNIGHT - INSTANT
            ),
            make_order(2, customer_id=1, order_total_cents=None),
            make_order(3, customer_id=1, order_total_cents=9000, status_code="VOI"),
            make_order(4, customer_id=1, order_total_cents=7000, status_code="???"),
        ],
    )
    measures = (
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "lifetime_value",
        "average_order_value",
    )
    customers = customer_dimension(read_table, NOW)
    assert collect_by_id(
        customers, "customer_id", "country_name", *measures, "customer_lifespan_days"
    ) == {
        1: ("Alpha", 4, 2, 1, 10.0, 10.0, 1),
        2: (None, 0, 0, 0, 0.0, None, None),
    }


def test_product_tiers_and_popularity(given):
    prices = {1: 10_000, 2: 9999, 3: 5000, 4: 4999, 5: None}
    sales = [(1, 2000)] * 5 + [(2, 2500)] * 3 + [(2, 2499), (3, 5000), (4, 4999)]
    read_table = given(
        raw_products=[
            {"product_id": product, "price_cents": cents}
            for product, cents in prices.items()
        ],
        raw_orders=[
            make_order(n, product_id=product, order_total_cents=cents)
            for n, (product, cents) in enumerate(sales)
        ],
    )
    columns = (
        "product_id",
        "price_tier",
        "product_performance_tier",
        "is_popular",
        "total_revenue",
    )
    assert collect_by_id(product_dimension(read_table), *columns) == {
        1: ("Premium", "Best Seller", True, 100.0),
        2: ("Mid-Range", "Popular", False, 99.99),
        3: ("Mid-Range", "Popular", False, 50.0),
        4: ("Budget", "Regular", False, 49.99),
        5: ("Budget", "New/No Sales", False, 0.0),
    }


def test_facts_preserve_unmatched_orders_and_recognize_revenue_only_when_completed(
    given,
):
    timestamps = {
        "shipped_at": MIDNIGHT + timedelta(minutes=59),
        "delivered_at": MIDNIGHT + timedelta(minutes=61),
    }
    read_table = given(
        raw_customers=[
            {
                "customer_id": 1,
                "first_name": " Ann ",
                "last_name": "Oak",
                "country_code": "XA",
            }
        ],
        raw_orders=[
            make_order(2, customer_id=1, order_total_cents=250, status_code="NEW"),
            make_order(1, customer_id=1, order_total_cents=150, **timestamps),
            make_order(3, customer_id=9, order_total_cents=None),
            make_order(4, order_total_cents=100, status_code=None),
            make_order(5, customer_id=1, ordered_at=None),
        ],
    )
    columns = (
        "customer_name",
        "customer_order_number",
        "is_completed",
        "net_revenue",
        "hours_to_ship",
        "hours_to_deliver",
    )
    assert collect_by_id(order_facts(read_table), "order_id", *columns) == {
        1: ("Ann Oak", 1, True, 1.5, 0, 1),
        2: ("Ann Oak", 2, False, 0.0, None, None),
        3: (None, 1, True, None, None, None),
        4: (None, 1, False, 0.0, None, None),
    }


def test_marketing_segments_include_all_order_statuses(spark, given, tmp_path):
    read_table = given(
        raw_customers=[{"customer_id": number} for number in (1, 2, 3)],
        raw_orders=[
            make_order(
                1,
                customer_id=1,
                order_total_cents=100_000,
                status_code="VOI",
                ordered_at=MIDNIGHT - timedelta(90),
            ),
            make_order(
                2,
                customer_id=2,
                order_total_cents=9999,
                ordered_at=MIDNIGHT - timedelta(90) - INSTANT,
            ),
        ],
    )
    for name in ("raw_customers", "raw_orders"):
        read_table(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    segments = customer_segments(spark, str(tmp_path), as_of=NOW)
    assert collect_by_id(
        segments, "customer_id", "customer_segment", "customer_status"
    ) == {1: ("VIP", "Active"), 2: ("New", "At Risk"), 3: ("New", "Churned")}


def test_publishing_facts_does_not_shuffle_or_sort_broadcast_lookup_or_derived_columns(
    spark, odd_dir, warehouse
):
    with mock.patch.object(
        Table, "draft", autospec=True, side_effect=Table.draft
    ) as draft_spy:
        table = publish_mart(
            "fct_orders", staged_tables(spark, odd_dir), warehouse.schema("marts")
        )
    _, facts, layout = draft_spy.call_args.args
    shuffles, sorts = (
        get_operator_inputs(operator, layout.arrange(facts))
        for operator in ("Exchange", "Sort")
    )
    assert sum("REBALANCE" in shuffle for shuffle in shuffles) == 1
    assert not re.search(
        "status_name|payment_method_name|hours_to_ship|net_revenue",
        "".join(shuffles + sorts),
    )
    assert len(table.read().inputFiles()) == len(table.partitions())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_published_facts_preserve_null_keys_duplicates_and_join_fanout(
    spark, given, warehouse, broadcast_limit
):
    orders = [
        make_order(n, customer_id=n % 3 or None, product_id=n % 4 or None)
        for n in range(30)
    ]
    orders += [
        make_order(
            30,
            customer_id=1,
            product_id=1,
            status_code=None,
            ordered_at=MIDNIGHT - INSTANT,
        )
    ] * 2
    read_table = given(
        raw_orders=orders,
        raw_customers=[{"customer_id": 1}] * 2,
        raw_products=[{"product_id": 1}] * 2,
    )
    expected = order_facts(read_table)
    marts = warehouse.schema("marts")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            MIN_SLICE_SETTING: "5",
        },
    ):
        actual = collect_multiset(
            publish_mart("fct_orders", read_table, marts).read(), *expected.columns
        )
        assert publish_mart("fct_orders", given(), marts).read().isEmpty()
    assert actual == collect_multiset(expected) and actual.total() == 59
