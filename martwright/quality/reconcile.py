"""Reconciliation of amounts. Comparisons use decimal arithmetic, so a value exactly at a threshold passes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.names import Names, as_list
from martwright.operators.joins import salted_join

ONE_CENT = Decimal("0.01")


def find_mismatched_totals(
    headers: DataFrame,
    lines: DataFrame,
    keys: Names,
    total_col: str,
    amount_col: str,
    tolerance: Decimal | int = ONE_CENT,
) -> DataFrame:
    """Return headers whose total differs from the sum of their line items by more than the tolerance.

    Adds ``calculated_total`` and ``difference``. Headers with no line items or a null total pass.
    """
    line_totals = lines.groupBy(*as_list(keys)).agg(
        F.expr(f"sum({_widen_to_decimal(lines, amount_col)}) AS calculated_total")
    )
    return (
        salted_join(headers, line_totals, keys)
        .selectExpr("*", f"{total_col} - calculated_total AS difference")
        .where(f"abs(difference) > {tolerance:f}")
    )


def find_outside_tolerance(
    df: DataFrame, actual_col: str, expected_col: str, percent: Decimal = Decimal(1)
) -> DataFrame:
    """Return rows that deviate from a positive expected value by more than ``percent``, adding ``diff_pct``."""
    actual, expected = (
        _widen_to_decimal(df, name) for name in (actual_col, expected_col)
    )
    abs_diff = f"abs({actual} - {expected})"
    violations = df.where(
        f"{expected_col} > 0 AND {actual_col} != {expected_col} AND {abs_diff} * 100 > {expected} * {percent:f}"
    )
    return violations.selectExpr(
        "*", f"double({abs_diff}) / double({expected_col}) * 100 AS diff_pct"
    )


def find_above_ratio(
    df: DataFrame, numerator: str, denominator: str, max_ratio: Decimal = Decimal("0.5")
) -> DataFrame:
    """Return rows where both values are positive and their ratio exceeds ``max_ratio``, adding ``share_pct``."""
    violations = df.where(
        f"{numerator} > 0 AND {denominator} > 0 AND {numerator} > {_widen_to_decimal(df, denominator)} * {max_ratio:f}"
    )
    return violations.selectExpr(
        "*", f"double({numerator}) / double({denominator}) * 100 AS share_pct"
    )


def ledger_imbalance(
    journal: DataFrame, tolerance: Decimal | int = ONE_CENT
) -> DataFrame:
    """Return one row with the posted debit and credit totals and their ``imbalance``, or no rows if within tolerance.

    The journal must have the columns ``entry_type`` (debit or credit), ``amount`` and ``is_posted``.
    """
    amount = _widen_to_decimal(journal, "amount")
    totals = journal.where("is_posted").selectExpr(
        f"zeroifnull(sum({amount}) FILTER (WHERE entry_type = 'debit')) AS total_debits",
        f"zeroifnull(sum({amount}) FILTER (WHERE entry_type = 'credit')) AS total_credits",
    )
    return totals.selectExpr("*", "total_debits - total_credits AS imbalance").where(
        f"abs(imbalance) > {tolerance:f}"
    )


def _widen_to_decimal(df: DataFrame, column: str) -> str:
    """Return SQL that casts an integer column to decimal to avoid overflow. Other types are left unchanged."""
    is_integral = dict(df.dtypes)[column] in ("tinyint", "smallint", "int", "bigint")
    return f"CAST({column} AS decimal(20,0))" if is_integral else column
