"""Currency arithmetic, safe division and conditional aggregation."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.names import ColumnOrName, as_column, as_expression


def exact_sum(cents: ColumnOrName) -> Column:
    """Sum 64-bit integers as decimals to avoid precision loss and overflow."""
    return F.sum(as_column(cents).cast("decimal(20,0)"))


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.zeroifnull(F.sum(value))


def cents_to_units(cents: ColumnOrName, digits: int = 2) -> Column:
    """Convert cents to a decimal currency amount, rounding half away from zero."""
    return F.round(as_column(cents).cast("decimal(31,0)") / 100, digits)


def units_to_cents(amount: ColumnOrName) -> Column:
    """Convert a floating-point currency amount to the nearest whole number of cents."""
    return F.rint(as_column(amount) * 100).cast("decimal(20,0)")


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: Any = 0
) -> Column:
    """Divide two columns, returning ``default`` when the denominator is zero or null."""
    denominator = as_column(denominator)
    return F.when(denominator != 0, F.try_divide(numerator, denominator)).otherwise(
        default
    )


def filtered_metric(
    agg_func: Callable[[Column], Column],
    value: ColumnOrName,
    condition: Column | str | None = None,
) -> Column:
    """Aggregate the rows that match a condition. If none match, a sum is null and a count is 0."""
    value = as_column(value)
    return agg_func(
        value if condition is None else F.when(as_expression(condition), value)
    )
