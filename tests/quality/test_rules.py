from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from martwright.quality import reconcile, rules
from tests.support import collect_multiset, day, get_query_plan, values

# The email addresses are synthetic test data.
CASES = [
    (rules.AcceptedValues("x", ["a"]), "string", ["a"], ["A", "a "]),
    (rules.valid_currency("x"), "string", ["usd", "CHF"], ["usd ", "XXX"]),
    (rules.valid_status("x"), "string", ["pending"], ["Pending"]),
    (rules.positive("x"), "int", [0, 1], [-1]),
    (rules.positive("x", allow_zero=False), "int", [1], [0, -1]),
    (rules.percentage("x"), "int", [0, 100], [-1, 101]),
    (rules.InRange("x", 1, 3, inclusive=False), "int", [2], [1, 3]),
    (rules.InRange("x", high=day(1)), "timestamp_ntz", [day(1)], [day(1.01)]),
    (rules.length_between("x", 1, 2), "string", ["😀😀"], ["", "abc"]),
    (
        rules.NotInFuture("x", day(1)),
        "timestamp_ntz",
        [day(1)],
        [day(1) + timedelta(microseconds=1)],
    ),
    (rules.valid_email("x"), "string", ["a@b.test", "@."], ["a.b@c", ""]),
    (rules.matches("x", "ab|c"), "string", ["ab", "c"], ["abc", "c\n"]),
    (rules.not_blank("x"), "string", ["\t", " a"], ["", "  "]),
    (rules.Satisfies("x * 2 < 10"), "int", [4], [5]),
    (rules.in_order("x", "5"), "int", [5], [6]),
]


@pytest.mark.parametrize(
    ("rule", "kind", "passing", "failing"), CASES, ids=[repr(case[0]) for case in CASES]
)
def test_row_rule_returns_failing_rows_and_allows_nulls(
    frame, rule, kind, passing, failing
):
    df = frame(f"x {kind}", [(value,) for value in [None, *passing, *failing]])
    assert values(rule.violations(df)) == failing


def test_not_null_rule_can_be_conditional(frame):
    df = frame(
        "state string, at int",
        [("paid", None), ("paid", 1), ("open", None), (None, None)],
    )
    assert rules.NotNull("at").violations(df).count() == 3
    assert collect_multiset(
        rules.NotNull("at", when="state = 'paid'").violations(df)
    ) == Counter([("paid", None)])


def test_unique_rule_reports_duplicate_values_and_key_rule_reports_rows(frame):
    df = frame("id int", [(1,), (1,), (1,), (2,), (None,), (None,)])
    assert collect_multiset(rules.Unique("id").violations(df)) == Counter(
        [(1, 3), (None, 2)]
    )
    assert collect_multiset(
        rules.Unique("id", ignore_nulls=True).violations(df)
    ) == Counter([(1, 3)])
    assert rules.Key("id").violations(df).count() == 3
    assert rules.Key("id", primary=True).violations(df).count() == 5


def test_foreign_key_detects_orphans_despite_null_parent_key(frame):
    tree_df = frame("id int, parent int", [(1, None), (1, 1), (None, 9), (2, 9)])
    rule = rules.ForeignKey("parent", "tree", fields="id")
    assert collect_multiset(rule.violations(tree_df, {"tree": tree_df}.get)) == Counter(
        [(None, 9), (2, 9)]
    )
    assert collect_multiset(
        rule.orphan_keys(tree_df, {"tree": tree_df}.get)
    ) == Counter([(9, 2)])
    assert (
        rules.ForeignKey("parent", "tree", "id", required=True)
        .violations(tree_df, {"tree": tree_df}.get)
        .count()
        == 3
    )


def test_composite_foreign_key_must_match_on_all_columns(frame):
    parent_tables = {"lines": frame("id int, line int", [(1, 1), (2, 2)])}
    df = frame("id int, line int", [(1, 1), (1, 2), (9, None)])
    assert collect_multiset(
        rules.ForeignKey(["id", "line"], "lines").violations(df, parent_tables.get)
    ) == Counter([(1, 2)])


def test_row_rules_share_one_scan_with_pushed_filters(spark, table):
    df = table.replace(spark.range(10)).read()
    violations_df = rules.find_row_violations(
        df, {"small": rules.InRange("id", high=7), "tiny": rules.InRange("id", high=8)}
    )
    assert get_query_plan(violations_df).count(
        "PushedFilters"
    ) == 1 and "GreaterThan(id,7)" in get_query_plan(violations_df)
    assert collect_multiset(violations_df) == Counter(
        [(8, "small"), (9, "small"), (9, "tiny")]
    )


def test_table_rules_report_on_populated_and_empty_tables(frame):
    table_rules = {
        "size": rules.RowCount(1, 2),
        "varied": rules.NotConstant("x"),
        "filled": rules.AtLeastOne("x"),
        "kinds": rules.DistinctCount("x", 1),
        "recent": rules.Recent("x", timedelta(days=1), day(2)),
    }
    df = frame("x timestamp_ntz", [(day(1),), (day(1),), (None,)])
    assert set(
        values(rules.evaluate_table_rules(df, table_rules).where("NOT passed"))
    ) == {"size", "varied"}
    assert values(
        rules.evaluate_table_rules(df.limit(0), table_rules).where("passed")
    ) == ["varied"]
    assert values(table_rules["size"].violations(df)) == [3]


def test_reconciliation_tolerance_is_inclusive(frame):
    payments_df = frame(
        "paid bigint, due bigint",
        [(101, 100), (102, 100), (5, 0), (5, -1), (None, 1), (-(2**63), 2**63 - 1)],
    )
    assert values(
        reconcile.find_outside_tolerance(payments_df, "paid", "due").select("diff_pct")
    ) == [2, 200]
    ratios_df = frame("part int, whole int", [(5, 10), (6, 10), (1, 0), (-6, -10)])
    assert collect_multiset(
        reconcile.find_above_ratio(ratios_df, "part", "whole")
    ) == Counter([(6, 10, 60)])


def test_headers_without_lines_or_within_a_cent_pass(frame):
    headers_df = frame(
        "id int, total decimal(9,2)", [(key, Decimal("3.02")) for key in (1, 2, 3)]
    )
    lines_df = frame(
        "id int, amount decimal(9,2)",
        [(1, Decimal("3.01")), (2, Decimal("1.50")), (2, Decimal("1.50"))],
    )
    mismatches_df = reconcile.find_mismatched_totals(
        headers_df, lines_df, "id", "total", "amount"
    )
    assert collect_multiset(mismatches_df, "id", "difference") == Counter(
        [(2, Decimal("0.02"))]
    )


def test_only_posted_entries_must_balance(frame):
    journal_df = frame(
        "entry_type string, amount int, is_posted boolean",
        [("debit", 5, True), ("credit", 5, True), ("debit", 9, None)],
    )
    assert reconcile.ledger_imbalance(journal_df).isEmpty()
    assert collect_multiset(
        reconcile.ledger_imbalance(journal_df.where("entry_type = 'credit'"))
    ) == Counter([(0, 5, -5)])
