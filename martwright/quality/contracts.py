"""Table contracts: the columns, types and constraints enforced on a published table."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.functions.names import quoted, sql_text
from martwright.functions.types import to_spark_type
from martwright.operators.schema_change import SchemaDifference, reshape
from martwright.quality.rules import (
    RowRule,
    Tables,
    length_between,
    no_tables,
    verdict_column,
    with_violation_flags,
)
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table

logger = logging.getLogger(__name__)


class ContractViolationError(Exception):
    """Raised when a DataFrame violates its contract.

    ``kind`` is ``missing_column``, ``extra_column`` or ``wrong_type``, with the first offending ``column``,
    or ``constraint``, with the number of failing rows in ``violations``.
    """

    def __init__(
        self,
        kind: str,
        details: str,
        column: str | None = None,
        violations: int | None = None,
    ):
        super().__init__(f"The contract is not met: {details}.")
        self.kind = kind
        self.column = column
        self.violations = violations


@dataclass(frozen=True)
class Field:
    """A column and its type. ``varchar(n)`` is a string with a maximum length constraint."""

    name: str
    type: str
    description: str = ""

    @property
    def max_length(self) -> int | None:
        varchar_match = re.fullmatch(r"varchar\((\d+)\)", self.type, re.IGNORECASE)
        return int(varchar_match[1]) if varchar_match else None

    @property
    def ddl(self) -> str:
        comment = f" COMMENT {sql_text(self.description)}" if self.description else ""
        return f"{quoted(self.name)} {to_spark_type(self.type)}{comment}"


@dataclass(frozen=True)
class Constraint:
    """A row-level rule. With severity ``warn``, violations are reported but do not block publishing."""

    name: str
    rule: RowRule
    severity: str = "error"


@dataclass(frozen=True)
class Contract:
    fields: Sequence[Field]
    constraints: Sequence[Constraint] = ()
    description: str = ""

    @property
    def columns(self) -> StructType:
        return StructType.fromDDL(", ".join(field.ddl for field in self.fields))

    @property
    def all_constraints(self) -> list[Constraint]:
        length_constraints = [
            Constraint(
                f"{field.name}_length",
                length_between(quoted(field.name), 0, field.max_length),
            )
            for field in self.fields
            if field.max_length
        ]
        return [*self.constraints, *length_constraints]

    def verify_columns(self, df: DataFrame) -> None:
        """Raise on missing, extra or mistyped columns, without reading any data. Column order is ignored."""
        schema_diff = SchemaDifference.between(self.columns, df.schema)
        mismatches = {
            "missing_column": schema_diff.removed,
            "extra_column": schema_diff.added,
            "wrong_type": list(schema_diff.retyped),
        }
        for kind, names in mismatches.items():
            if names:
                raise ContractViolationError(kind, str(schema_diff), column=names[0])

    def verify_rows(self, df: DataFrame, tables: Tables = no_tables) -> None:
        """Raise if any row violates a blocking constraint; otherwise log any ``warn`` violations."""
        constraints = self.all_constraints
        if not constraints:
            return
        counts = _violation_counts(df, constraints, tables).first()
        summary = ", ".join(
            f"{name} on {row_count} rows"
            for name, row_count, _ in counts.each
            if row_count
        )
        if counts.blocking:
            raise ContractViolationError(
                "constraint", summary, violations=counts.blocking
            )
        if summary:
            logger.warning("Constraints that only warn are broken: %s.", summary)

    def constraint_report(self, df: DataFrame, tables: Tables = no_tables) -> DataFrame:
        """Return each constraint's violation count and a ``status`` of pass, warn or error."""
        counts = _violation_counts(df, self.all_constraints, tables).selectExpr(
            "inline(each)"
        )
        return counts.selectExpr(
            "constraint_name",
            "violations",
            "if(violations = 0, 'pass', severity) AS status",
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the contract's columns and cast them to its types. Values that cannot be cast become null."""
        if missing := [
            field.name for field in self.fields if field.name not in df.columns
        ]:
            raise ContractViolationError(
                "missing_column", f"{', '.join(missing)} missing", column=missing[0]
            )
        return reshape(df, self.columns, lenient=True)

    def publish(
        self,
        df: DataFrame,
        table: Table,
        layout: Layout = DEFAULT_LAYOUT,
        tables: Tables = no_tables,
    ) -> Table:
        """Replace a table and its descriptions if the data meets the contract. Otherwise raise and leave it unchanged.

        Constraints are validated against the written files, so the model is computed only once and
        the published rows are exactly those that were validated.
        """
        self.verify_columns(df)
        draft = table.draft(df.to(self.columns), layout)
        try:
            if self.all_constraints:
                self.verify_rows(draft.read(), tables)
        except ContractViolationError:
            draft.folder.remove()
            raise
        table.publish(draft, self.description)
        return table


def _violation_counts(
    df: DataFrame, constraints: Sequence[Constraint], tables: Tables
) -> DataFrame:
    """Return one row with per-constraint violation counts (``each``) and the number of ``blocking`` rows."""
    count_exprs = ", ".join(
        f"struct({sql_text(constraint.name)} AS constraint_name, count_if({verdict_column(index)}) AS violations,"
        f" {sql_text(constraint.severity)} AS severity)"
        for index, constraint in enumerate(constraints)
    )
    blocking_flags = [
        verdict_column(index)
        for index, constraint in enumerate(constraints)
        if constraint.severity != "warn"
    ]
    flagged = with_violation_flags(
        df, [constraint.rule for constraint in constraints], tables
    )
    return flagged.selectExpr(
        f"array({count_exprs}) AS each",
        f"count_if({' OR '.join(blocking_flags) or 'false'}) AS blocking",
    )
