from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from martwright.quality.contracts import (
    Constraint,
    Contract,
    ContractViolationError,
    Field,
)
from martwright.quality.rules import Key, NotNull
from martwright.sources.maintenance import find_unreferenced_folders
from tests.support import collect_multiset

COLUMNS = "id bigint, code string"
CODES_CONTRACT = Contract(
    fields=(Field("id", "bigint", "The item's number."), Field("code", "varchar(2)")),
    constraints=(
        Constraint("id_key", Key("id", primary=True)),
        Constraint("has_code", NotNull("code"), severity="warn"),
    ),
    description="Item codes.",
)


def test_publishing_orders_columns_stores_descriptions_and_only_logs_warnings(
    spark, frame, table, caplog
):
    CODES_CONTRACT.publish(frame("code string, id bigint", [(None, 1)]), table)
    assert collect_multiset(table.read()) == Counter([(1, None)])
    assert spark.catalog.getTable(table.sql_name).description == "Item codes."
    assert (
        spark.catalog.listColumns(table.sql_name)[0].description == "The item's number."
    )
    assert "has_code on 1 rows" in caplog.text


@pytest.mark.parametrize(
    ("columns", "rows", "expected"),
    [
        ("id bigint", [], ("missing_column", "code", None)),
        ("id bigint, code string, note string", [], ("extra_column", "note", None)),
        ("id int, code string", [], ("wrong_type", "id", None)),
        (
            COLUMNS,
            [(1, "too long"), (1, "ok"), (None, "ok"), (2, "abc"), (3, None)],
            ("constraint", None, 4),
        ),
    ],
)
def test_contract_violation_preserves_table_and_leaves_no_orphan_files(
    frame, table, columns, rows, expected
):
    CODES_CONTRACT.publish(frame(COLUMNS, [(9, "ok")]), table)
    with pytest.raises(ContractViolationError) as exc_info:
        CODES_CONTRACT.publish(frame(columns, rows), table)
    assert (
        exc_info.value.kind,
        exc_info.value.column,
        exc_info.value.violations,
    ) == expected
    assert collect_multiset(table.read()) == Counter(
        [(9, "ok")]
    ) and not find_unreferenced_folders(table.schema)


def test_report_covers_every_constraint(frame):
    report_df = CODES_CONTRACT.constraint_report(frame(COLUMNS, [(1, None), (1, "ok")]))
    assert collect_multiset(report_df) == Counter(
        [("id_key", 2, "error"), ("has_code", 1, "warn"), ("code_length", 0, "pass")]
    )


def test_contract_accepts_sql_warehouse_type_aliases(frame):
    declared_types = {
        "a": "NUMBER(12,2)",
        "b": "number",
        "c": "int64",
        "d": "text",
        "e": "varchar",
        "f": "array<int>",
    }
    contract = Contract(
        [Field(name, data_type) for name, data_type in declared_types.items()]
    )
    contract.verify_columns(
        frame(
            "a decimal(12,2), b decimal(38,0), c bigint, d string, e string, f array<int>",
            [],
        )
    )


def test_conform_casts_types_and_rejects_missing_columns(frame):
    contract = Contract([Field("amount", "decimal(4,2)")])
    conformed_df = contract.conform(
        frame("extra int, amount double", [(1, 12.5), (2, 100.0)])
    )
    assert collect_multiset(conformed_df) == Counter([(Decimal("12.50"),), (None,)])
    with pytest.raises(ContractViolationError, match="amount"):
        contract.conform(frame("extra int", []))
