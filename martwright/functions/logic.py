"""Conditional expressions for flags, tiers and labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.dates import to_literal
from martwright.functions.names import ColumnOrName, as_column, as_expression


def to_flag(condition: Column | str) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return F.coalesce(as_expression(condition), F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def case_when(rules: Mapping[Any, Column | str], default: Any = None) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    case_expr = None
    for label, condition in rules.items():
        case_expr = (F.when if case_expr is None else case_expr.when)(
            as_expression(condition), label
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def tier(
    value: ColumnOrName, thresholds: Mapping[str, Any], default: Any = None
) -> Column:
    """Return the first label whose threshold the value meets or exceeds. List thresholds in descending order."""
    value = as_column(value)
    return case_when(
        {
            label: value >= to_literal(threshold)
            for label, threshold in thresholds.items()
        },
        default,
    )


def map_values(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map codes to labels, using ``default`` for nulls and unmapped codes. Join a lookup table for large mappings."""
    value = as_column(value)
    case_expr = None
    for code, label in mapping.items():
        case_expr = (F.when if case_expr is None else case_expr.when)(
            value == code, label
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)
