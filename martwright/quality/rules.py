"""Data quality rules. Each rule returns its violations as a DataFrame and passes if there are none.

Nulls pass unless a rule explicitly checks for them. Row rules are evaluated per row, so any number
of them can share one table scan. Table rules are evaluated on a single aggregate.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.functions import text
from martwright.functions.dates import timestamp_literal, is_recent, to_literal
from martwright.functions.logic import any_of
from martwright.functions.names import Names, as_expression, as_list, quoted, sql_text
from martwright.operators.joins import salted_join

# Accepted values for valid_currency and valid_status.
CURRENCY_CODES = ("USD", "EUR", "GBP", "JPY", "CAD", "AUD", "CHF")
RECORD_STATUSES = ("active", "inactive", "pending")

type Tables = Callable[[str], DataFrame]


def no_tables(name: str) -> DataFrame:
    raise LookupError(
        f"A rule needs the table {name!r}, but no way to read other tables was given."
    )


class Rule(ABC):
    @abstractmethod
    def violations(self, df: DataFrame, tables: Tables = no_tables) -> DataFrame:
        """Return the rule's violations. ``tables`` reads any other table that the rule references."""


class RowRule(Rule):
    """A rule whose violations are individual rows of the table."""

    @abstractmethod
    def evaluate(
        self, df: DataFrame, tables: Tables, match_col: str
    ) -> tuple[DataFrame | None, Column]:
        """Return the lookup keys, if any, and the condition under which a row fails.

        The keys are left-joined to the rows by column name, adding ``match_col``, which is null for unmatched rows.
        """

    def violations(self, df: DataFrame, tables: Tables = no_tables) -> DataFrame:
        return (
            with_violation_flags(df, [self], tables)
            .where(verdict_column(0))
            .select(*map(quoted, df.columns))
        )


class PredicateRule(RowRule):
    """A row rule that depends only on the row's own values."""

    @abstractmethod
    def fails(self) -> Column: ...

    def evaluate(
        self, df: DataFrame, tables: Tables, match_col: str
    ) -> tuple[None, Column]:
        return None, self.fails()


@dataclass(frozen=True)
class ConditionalRule(RowRule):
    """Apply a row rule only to rows that meet a condition. Unlike a filter, it can share a scan with other rules."""

    rule: RowRule
    condition: str

    def evaluate(
        self, df: DataFrame, tables: Tables, match_col: str
    ) -> tuple[DataFrame | None, Column]:
        lookup_keys, is_violation = self.rule.evaluate(
            df.where(self.condition), tables, match_col
        )
        return lookup_keys, F.when(F.expr(self.condition), is_violation)


class TableRule(Rule):
    """A rule on a table-level count. A violation is a single row with the ``observed`` count."""

    counts_distinct = False

    @abstractmethod
    def observed(self) -> Column: ...

    @abstractmethod
    def passes(self, observed: Column) -> Column: ...

    def violations(self, df: DataFrame, tables: Tables = no_tables) -> DataFrame:
        return df.agg(self.observed().alias("observed")).where(
            ~self.passes(F.col("observed"))
        )


def verdict_column(index: int) -> str:
    return f"_fails_{index}"


def with_violation_flags(
    df: DataFrame, rules: Sequence[RowRule], tables: Tables = no_tables
) -> DataFrame:
    """Add one flag column per rule, named by ``verdict_column``, that is true for rows violating the rule."""
    joined, flags = df, {}
    for index, rule in enumerate(rules):
        match_col = f"_found_{index}"
        lookup_keys, flags[verdict_column(index)] = rule.evaluate(df, tables, match_col)
        if lookup_keys is not None:
            joined = salted_join(
                joined,
                lookup_keys.withColumn(match_col, F.lit(True)),
                lookup_keys.columns,
                "left",
                like=df,
            )
    return joined.withColumns(flags)


def find_row_violations(
    df: DataFrame,
    rules: Mapping[str, RowRule],
    tables: Tables = no_tables,
    name: str = "rule",
) -> DataFrame:
    """Return each failing row once per violated rule, tagged with the rule's name, using a single scan."""
    name_exprs = ", ".join(
        f"if({verdict_column(index)}, {sql_text(rule_name)}, NULL)"
        for index, rule_name in enumerate(rules)
    )
    violations = with_violation_flags(df, list(rules.values()), tables).where(
        " OR ".join(map(verdict_column, range(len(rules))))
    )
    return violations.selectExpr(
        *map(quoted, df.columns), f"explode(array({name_exprs})) AS {name}"
    ).where(F.isnotnull(name))


def evaluate_table_rules(df: DataFrame, rules: Mapping[str, TableRule]) -> DataFrame:
    """Return one row per rule with the ``observed`` count and whether the rule ``passed``.

    Non-distinct counts share one aggregation. Each distinct count scans its column in a separate
    aggregation, because combining several would expand the rows before the shuffle.
    """
    non_distinct = {
        name: rule for name, rule in rules.items() if not rule.counts_distinct
    }
    groups = [{name: rule} for name, rule in rules.items() if rule.counts_distinct] + (
        [non_distinct] if non_distinct else []
    )

    def build_result(name: str, rule: TableRule) -> Column:
        observed = rule.observed()
        return F.struct(
            F.lit(name).alias("rule"),
            observed.alias("observed"),
            rule.passes(observed).alias("passed"),
        )

    aggregates = (
        df.agg(
            F.array(*(build_result(*entry) for entry in group.items())).alias("results")
        )
        for group in groups
    )
    return union_all(aggregates).select(F.inline("results"))


@dataclass(frozen=True)
class NotNull(PredicateRule):
    """Require a non-null value, either on every row or only ``when`` a condition holds."""

    column: str
    when: str = "true"

    def fails(self) -> Column:
        return F.expr(f"({self.when}) AND {self.column} IS NULL")


@dataclass(frozen=True)
class AcceptedValues(PredicateRule):
    column: str
    values: Sequence

    def fails(self) -> Column:
        return ~F.expr(self.column).isin(list(self.values))


def valid_currency(column: str) -> AcceptedValues:
    """Require one of the major currency codes (case-insensitive)."""
    return AcceptedValues(f"upper({column})", CURRENCY_CODES)


def valid_status(column: str) -> AcceptedValues:
    return AcceptedValues(column, RECORD_STATUSES)


@dataclass(frozen=True)
class InRange(PredicateRule):
    """Require values within a range. A bound of ``None`` leaves that side unbounded."""

    column: str
    low: Any = None
    high: Any = None
    inclusive: bool = True

    def fails(self) -> Column:
        value, out_of_range = F.expr(self.column), []
        if self.low is not None:
            out_of_range.append(
                value < to_literal(self.low)
                if self.inclusive
                else value <= to_literal(self.low)
            )
        if self.high is not None:
            out_of_range.append(
                value > to_literal(self.high)
                if self.inclusive
                else value >= to_literal(self.high)
            )
        return any_of(out_of_range)


def positive(column: str, allow_zero: bool = True) -> InRange:
    return InRange(column, low=0, inclusive=allow_zero)


def percentage(column: str) -> InRange:
    return InRange(column, 0, 100)


def length_between(column: str, min_length: int = 1, max_length: int = 255) -> InRange:
    """Require the string length, in code points, to be within the inclusive bounds."""
    return InRange(f"length({column})", min_length, max_length)


@dataclass(frozen=True)
class NotInFuture(PredicateRule):
    column: str
    as_of: datetime

    def fails(self) -> Column:
        return F.expr(self.column) > timestamp_literal(self.as_of)


@dataclass(frozen=True)
class Satisfies(PredicateRule):
    """Require an arbitrary row-level condition. A row fails if it is false, but not if it is null."""

    condition: Column | str

    def fails(self) -> Column:
        return ~as_expression(self.condition)


def valid_email(column: str) -> Satisfies:
    return Satisfies(text.looks_like_email(column))


def matches(column: str, pattern: str) -> Satisfies:
    """Require the entire string to match a regular expression."""
    return Satisfies(text.is_full_match(column, pattern))


def not_blank(column: str) -> Satisfies:
    return Satisfies(f"trim({column}) != ''")


def in_order(earlier: str, later: str) -> Satisfies:
    return Satisfies(f"{earlier} <= {later}")


def _all_not_null(columns: Names) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in as_list(columns))


@dataclass(frozen=True)
class ForeignKey(RowRule):
    """Require each key to exist in the ``parent`` table's ``fields``, which default to the same column names.

    Null or duplicate parent keys have no effect. A key containing a null passes unless ``required``.
    """

    columns: Names
    parent: str
    fields: Names | None = None
    required: bool = False

    def evaluate(
        self, df: DataFrame, tables: Tables, match_col: str
    ) -> tuple[DataFrame, Column]:
        return self._parent_keys(tables), F.expr(
            f"{match_col} IS NULL AND {self._applies}"
        )

    def orphan_keys(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return each orphan key with its ``row_count``. Aggregates first, so only distinct keys are joined."""
        columns = as_list(self.columns)
        counts = (
            df.where(self._applies)
            .groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
        )
        return counts.join(self._parent_keys(tables), columns, "left_anti")

    @property
    def _applies(self) -> str:
        return "true" if self.required else _all_not_null(self.columns)

    def _parent_keys(self, tables: Tables) -> DataFrame:
        keys = tables(self.parent).select(*as_list(self.fields or self.columns))
        return keys.toDF(*as_list(self.columns)).distinct()


@dataclass(frozen=True)
class Unique(Rule):
    """Require a column or column combination to be unique. Violations are the duplicate values with their ``row_count``.

    Duplicate nulls are also violations, unless ``ignore_nulls`` is set.
    """

    columns: Names
    ignore_nulls: bool = False

    def violations(self, df: DataFrame, tables: Tables = no_tables) -> DataFrame:
        columns = as_list(self.columns)
        if self.ignore_nulls:
            df = df.where(_all_not_null(columns))
        return (
            df.groupBy(*columns)
            .agg(F.expr("count(*) AS row_count"))
            .where("row_count > 1")
        )


@dataclass(frozen=True)
class Key(RowRule):
    """A unique key constraint: every row with a duplicate key fails. A ``primary`` key must also be non-null."""

    columns: Names
    primary: bool = False

    def evaluate(
        self, df: DataFrame, tables: Tables, match_col: str
    ) -> tuple[DataFrame, Column]:
        columns = as_list(self.columns)
        duplicate_keys = (
            Unique(columns, ignore_nulls=True).violations(df).select(*columns)
        )
        null_conditions = [f"{name} IS NULL" for name in columns if self.primary]
        return duplicate_keys, F.expr(
            " OR ".join([f"{match_col} IS NOT NULL", *null_conditions])
        )


@dataclass(frozen=True)
class CustomQuery(Rule):
    """A custom query for violations: a function of the DataFrame, or SQL that references it as ``{model}``."""

    query: Callable[[DataFrame], DataFrame] | str

    def violations(self, df: DataFrame, tables: Tables = no_tables) -> DataFrame:
        return (
            df.sparkSession.sql(self.query, model=df)
            if isinstance(self.query, str)
            else self.query(df)
        )


@dataclass(frozen=True)
class RowCount(TableRule):
    fewest: int
    most: int

    def observed(self) -> Column:
        return F.count("*")

    def passes(self, observed: Column) -> Column:
        return observed.between(self.fewest, self.most)


@dataclass(frozen=True)
class AtLeastOne(TableRule):
    """Require at least one non-null value in the column."""

    column: str

    def observed(self) -> Column:
        return F.count(self.column)

    def passes(self, observed: Column) -> Column:
        return observed >= 1


@dataclass(frozen=True)
class Recent(TableRule):
    """Require at least one row no older than ``period``. An empty table fails."""

    column: str
    period: timedelta
    as_of: datetime

    def observed(self) -> Column:
        return F.count_if(is_recent(self.column, self.period, self.as_of))

    def passes(self, observed: Column) -> Column:
        return observed >= 1


@dataclass(frozen=True)
class DistinctCount(TableRule):
    column: str
    expected: int
    counts_distinct = True

    def observed(self) -> Column:
        return F.count_distinct(self.column)

    def passes(self, observed: Column) -> Column:
        return observed == self.expected


@dataclass(frozen=True)
class NotConstant(TableRule):
    column: str
    counts_distinct = True

    def observed(self) -> Column:
        return F.count_distinct(self.column)

    def passes(self, observed: Column) -> Column:
        return observed != 1
