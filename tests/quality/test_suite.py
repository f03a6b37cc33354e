from __future__ import annotations

from collections import Counter

import pytest

from martwright.quality.rules import InRange, Key, NotNull, CustomQuery, Unique
from martwright.quality.suite import (
    Check,
    ChecksFailedError,
    raise_on_error,
    run_checks,
)
from tests.support import collect_multiset, get_query_plan, values

RULE_WITH_THREE_FAILURES = InRange("id", high=6)


@pytest.fixture
def tables(spark):
    return {"numbers": spark.range(10)}.get


def test_status_depends_on_thresholds_severity_and_filters(spark, tables):
    checks = [
        Check("plain", "numbers", RULE_WITH_THREE_FAILURES),
        Check("mild", "numbers", RULE_WITH_THREE_FAILURES, severity="warn"),
        Check(
            "on_error_limit",
            "numbers",
            RULE_WITH_THREE_FAILURES,
            warn_above=2,
            error_above=3,
        ),
        Check(
            "on_warning_limit",
            "numbers",
            RULE_WITH_THREE_FAILURES,
            warn_above=3,
            error_above=5,
        ),
        Check("filtered", "numbers", RULE_WITH_THREE_FAILURES, where="id < 8"),
        Check("own_sql", "numbers", CustomQuery("SELECT * FROM {model} WHERE id < 0")),
        Check("own_function", "numbers", CustomQuery(lambda df: df.where("id < 2"))),
        Check("switched_off", "missing", RULE_WITH_THREE_FAILURES, enabled=False),
    ]
    assert {
        row.check_name: (row.failures, row.status)
        for row in run_checks(spark, checks, tables).collect()
    } == {
        "plain": (3, "error"),
        "mild": (3, "warn"),
        "on_error_limit": (3, "warn"),
        "on_warning_limit": (3, "pass"),
        "filtered": (1, "error"),
        "own_sql": (0, "pass"),
        "own_function": (2, "error"),
    }


def test_tags_select_checks_and_only_errors_fail_the_run(spark, tables):
    checks = [
        Check(
            "soft", "numbers", RULE_WITH_THREE_FAILURES, severity="warn", tags=("a",)
        ),
        Check("hard", "numbers", RULE_WITH_THREE_FAILURES, tags=("b",)),
    ]
    raise_on_error(run_checks(spark, checks, tables, tags=["a"]))
    assert run_checks(spark, checks, tables, tags=["c"]).isEmpty()
    with pytest.raises(ChecksFailedError, match="hard"):
        raise_on_error(run_checks(spark, checks, tables))


def test_failures_are_stored_per_check_and_overwritten_by_next_run(
    spark, warehouse, tables
):
    schema = warehouse.schema("failures")
    checks = [
        Check("high", "numbers", RULE_WITH_THREE_FAILURES),
        Check("filled", "numbers", NotNull("id")),
        Check("once", "numbers", Unique("id")),
    ]
    run_checks(spark, checks, tables, schema)
    assert {name: sorted(values(schema.read(name))) for name in schema.names()} == {
        "high": [7, 8, 9],
        "filled": [],
        "once": [],
    }
    run_checks(spark, checks, lambda _: spark.range(2).union(spark.range(1)), schema)
    assert schema.read("high").isEmpty() and collect_multiset(
        schema.read("once")
    ) == Counter([(0, 2)])


def test_store_limit_does_not_affect_failure_count(spark, warehouse, tables):
    schema = warehouse.schema("failures")
    results = run_checks(
        spark,
        [Check("high", "numbers", RULE_WITH_THREE_FAILURES, store_limit=2)],
        tables,
        schema,
    )
    assert collect_multiset(results, "failures", "stored_rows") == Counter([(3, 2)])
    assert schema.read("high").count() == 2


def test_rejects_duplicate_check_names(spark, tables):
    with pytest.raises(ValueError, match="name of its own"):
        run_checks(
            spark, [Check("same", "numbers", RULE_WITH_THREE_FAILURES)] * 2, tables
        )


def test_row_checks_with_different_filters_share_one_scan(spark, table):
    numbers = table.replace(spark.range(10)).read()
    checks = [
        Check(
            f"below_{limit}", "numbers", RULE_WITH_THREE_FAILURES, where=f"id < {limit}"
        )
        for limit in (7, 8, 10)
    ]
    results = run_checks(spark, checks, lambda _: numbers)
    assert get_query_plan(results).count("Location:") == 1
    assert sorted(values(results.select("failures"))) == [0, 1, 3]


def test_key_check_applies_filter_before_detecting_duplicates(spark, frame):
    df = frame(
        "id int, live boolean", [(1, True), (1, False), (2, True), (2, True), (2, None)]
    )
    assert values(
        run_checks(
            spark, [Check("key", "t", Key("id"), where="live")], lambda _: df
        ).select("failures")
    ) == [2]
