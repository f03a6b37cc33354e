"""Run a suite of data quality checks, store their failures and report a status for each."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import cached, create_literal_df, union_all
from martwright.quality.rules import (
    ConditionalRule,
    RowRule,
    Rule,
    Tables,
    find_row_violations,
)
from martwright.session import run_concurrently
from martwright.sources import files
from martwright.sources.layout import Layout
from martwright.sources.warehouse import Schema

SEVERITIES = ("warn", "error")

_CHECK = "failed_check"
_STATUS = """CASE WHEN severity = 'error' AND failures > error_above THEN 'error'
                  WHEN failures > warn_above THEN 'warn' ELSE 'pass' END"""


class ChecksFailedError(Exception):
    """Raised when at least one check has status ``error``."""


@dataclass(frozen=True)
class Check:
    """A rule applied to a named table.

    Attributes:
        name: The check's name, also used for the table that stores its failures.
        where: Only rows that meet this SQL condition are checked.
        severity: With ``warn``, the check never reports an error.
        warn_above: Warn when the failure count exceeds this threshold.
        error_above: Report an error when the failure count exceeds this threshold.
        store_limit: Store at most this many failures for inspection. All failures are still counted.
    """

    name: str
    table: str
    rule: Rule
    where: str | None = None
    severity: str = "error"
    warn_above: int = 0
    error_above: int = 0
    store_limit: int | None = None
    tags: tuple[str, ...] = ()
    enabled: bool = True

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"Unknown severity {self.severity!r}; choose from {SEVERITIES}."
            )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"A check's name must be usable as a lower-case table name: {self.name!r}."
            )


def select_checks(
    checks: Iterable[Check], tags: Collection[str] | None = None
) -> list[Check]:
    """Return the enabled checks, optionally filtered to those with any of the given tags."""
    return [
        check
        for check in checks
        if check.enabled and (tags is None or set(tags) & set(check.tags))
    ]


def run_checks(
    spark: SparkSession,
    checks: Iterable[Check],
    tables: Tables,
    store_in: Schema | None = None,
    tags: Collection[str] | None = None,
) -> DataFrame:
    """Run the selected checks and return one row each with ``severity``, ``failures``, ``stored_rows`` and ``status``.

    With ``store_in``, each check's failures overwrite the table named after it in that schema.
    Row rules on the same table share a single scan, regardless of their filters. With a ``store_limit``,
    only failed checks rescan the table, and each task stops once it reaches the limit.
    """
    checks = select_checks(checks, tags)
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("Every check needs a name of its own.")
    tables = cache(tables)
    failure_counts = run_concurrently(
        spark,
        [
            partial(_count_failures, group, tables, store_in)
            for group in _group_by_scan(checks)
        ],
    )
    settings = create_literal_df(
        spark,
        [
            (check.name, check.severity, check.warn_above, check.error_above)
            for check in checks
        ],
        f"{_CHECK} string, severity string, warn_above bigint, error_above bigint",
    )
    zero_counts = settings.selectExpr(_CHECK, "0L AS failures", "0L AS stored_rows")
    totals = (
        union_all([zero_counts, *failure_counts])
        .groupBy(_CHECK)
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )
    return totals.join(settings, _CHECK).selectExpr(
        f"{_CHECK} AS check_name",
        "severity",
        "failures",
        "stored_rows",
        f"{_STATUS} AS status",
    )


def raise_on_error(results: DataFrame) -> None:
    """Raise if any result row has status ``error``, identifying it by its first column. Warnings are ignored."""
    if errors := results.where("status = 'error'").collect():
        raise ChecksFailedError(", ".join(sorted(str(row[0]) for row in errors)))


def _group_by_scan(checks: Sequence[Check]) -> list[list[Check]]:
    groups = defaultdict(list)
    for check in checks:
        scan_key = (check.table, check.store_limit is None)
        groups[scan_key if isinstance(check.rule, RowRule) else check.name].append(
            check
        )
    return list(groups.values())


def _count_failures(
    group: Sequence[Check], tables: Tables, store_in: Schema | None
) -> DataFrame:
    """Return partial ``failures`` and ``stored_rows`` counts to sum per check, storing the failures if requested."""
    failures = _find_failures(group, tables)
    if not store_in:
        return failures.selectExpr(_CHECK, "1L AS failures", "0L AS stored_rows")
    if group[0].store_limit is None:
        return _store_all_failures(failures, group, store_in).selectExpr(
            _CHECK, "1L AS failures", "1L AS stored_rows"
        )
    if isinstance(group[0].rule, RowRule):
        counts = dict(failures.groupBy(_CHECK).count().collect())
        writers = [
            partial(
                _store_limited_failures,
                _find_failures([check], tables),
                check,
                counts.get(check.name, 0),
            )
            for check in group
        ]
        return union_all(
            run_concurrently(
                store_in.spark, [partial(writer, store_in) for writer in writers]
            )
        )
    with cached(failures):
        return _store_limited_failures(failures, group[0], failures.count(), store_in)


def _find_failures(group: Sequence[Check], tables: Tables) -> DataFrame:
    """Return the group's violations, each tagged with its check name."""
    first_check, df = group[0], tables(group[0].table)
    if isinstance(first_check.rule, RowRule):
        rules = {
            check.name: (
                ConditionalRule(check.rule, check.where) if check.where else check.rule
            )
            for check in group
        }
        return find_row_violations(df, rules, tables, _CHECK)
    return first_check.rule.violations(
        df.where(first_check.where or "true"), tables
    ).withColumn(_CHECK, F.lit(first_check.name))


def _store_limited_failures(
    failures: DataFrame, check: Check, count: int, schema: Schema
) -> DataFrame:
    stored_failures = (
        schema.table(check.name)
        .replace(failures.drop(_CHECK).limit(min(count, check.store_limit)))
        .read()
    )
    count_df = create_literal_df(
        schema.spark,
        [(check.name, count, 0)],
        f"{_CHECK} string, failures long, stored_rows long",
    )
    return count_df.union(stored_failures.selectExpr(f"'{check.name}'", "0L", "1L"))


def _store_all_failures(
    failures: DataFrame, group: Sequence[Check], schema: Schema
) -> DataFrame:
    """Write the failures once, partitioned by check, and register each partition directory as a table."""
    draft = schema.table(group[0].name).draft(
        failures, Layout(partition_by=_CHECK, distribution="even")
    )
    failure_schema = failures.drop(_CHECK).schema
    for check in group:
        partition_path = f"{draft.folder.path}/{_CHECK}={check.name}"
        files.make_folder(schema.spark, partition_path)
        schema.table(check.name).attach(partition_path, failure_schema)
    return draft.read()
