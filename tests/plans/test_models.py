"""Tests for staging views, SQL models, environments and the audit log."""

from __future__ import annotations

from collections import Counter

import pytest

from martwright.plans.audit import RunLog, Step, summarize_runs
from martwright.plans.environments import Environment
from martwright.plans.sql_models import SAFE_DIVIDE, SqlFunction, SqlModel
from martwright.plans.views import StagingColumn, StagingModel
from martwright.quality.contracts import ContractViolationError
from martwright.sources.raw import CatalogSource, Source
from tests.support import SimulatedCrash, collect_multiset, day, get_query_plan, values

DOUBLING_MODEL = StagingModel(
    "stg_things",
    "things",
    "Doubled.",
    [StagingColumn("id", "bigint"), StagingColumn("twice", "bigint", "id * 2")],
    "id > 0",
)


def test_view_reflects_source_changes_and_pushes_down_filters(
    spark, warehouse, tmp_path
):
    spark.range(2).write.parquet(str(tmp_path / "things.parquet"))
    view_df = DOUBLING_MODEL.publish(
        Source(spark, str(tmp_path)), warehouse.schema("staging")
    )
    assert "GreaterThan(id,0)" in get_query_plan(view_df)
    spark.range(5, 6).write.mode("append").parquet(str(tmp_path / "things.parquet"))
    assert collect_multiset(warehouse.schema("staging").read("stg_things")) == Counter(
        [(1, 2), (5, 10)]
    )


def test_catalog_source_resolves_table_aliases(spark, warehouse):
    raw_table = warehouse.table("landing", "tbl_7").replace(spark.range(2))
    source = CatalogSource(spark, raw_table.schema.name, {"things": "tbl_7"})
    assert (
        collect_multiset(DOUBLING_MODEL.publish(source, warehouse.schema("staging")))
        == collect_multiset(DOUBLING_MODEL.read(source))
        == Counter([(1, 2)])
    )


def test_view_is_not_published_on_source_type_mismatch(spark, warehouse, tmp_path):
    spark.range(2).selectExpr("double(id) AS id").write.parquet(
        str(tmp_path / "things.parquet")
    )
    with pytest.raises(ContractViolationError, match="id is double instead of bigint"):
        DOUBLING_MODEL.publish(
            Source(spark, str(tmp_path)), warehouse.schema("staging")
        )
    assert warehouse.schema("staging").names() == []


def test_sql_functions_are_reusable_and_parameters_are_bound_as_literals(spark):
    SAFE_DIVIDE.define(spark)
    SqlFunction(
        "below(top int)", "TABLE (id bigint)", "SELECT id FROM range(9) WHERE id < top"
    ).define(spark)
    model = SqlModel(
        "SELECT safe_divide(6, id), :note, :since FROM {numbers} JOIN below(3) USING (id)"
    )
    result_df = model.run(
        spark, {"numbers": spark.range(5)}, {"note": "'; DROP", "since": day(1)}
    )
    assert collect_multiset(result_df) == Counter(
        (quotient, "'; DROP", day(1)) for quotient in (0, 6, 3)
    )
    assert values(SqlModel("SELECT safe_divide(1, 0, NULL)").run(spark, {})) == [None]


@pytest.mark.parametrize(
    ("environment", "schema", "rows"),
    [
        (Environment(), "marts", 50),
        (Environment("staging", dev_row_limit=3), "marts_staging", 50),
        (Environment("dev"), "marts_dev", 20),
        (Environment("dev", dev_row_limit=3), "marts_dev", 3),
        (Environment("dry_run"), "marts_dry_run", 0),
    ],
)
def test_environment_determines_schema_name_and_row_limit(
    spark, environment, schema, rows
):
    assert (
        environment.schema_name("marts"),
        environment.limit(spark.range(50), dev_rows=20).count(),
    ) == (schema, rows)


def test_retry_replaces_audit_entries_of_failed_run(warehouse):
    schema = warehouse.schema("audit")
    with pytest.raises(SimulatedCrash), RunLog(
        schema, "nightly", day(1)
    ).running() as log:
        log.record(Step("load", "error"))
        raise SimulatedCrash
    assert values(schema.read("runs").select("status")) == ["failed"]
    with RunLog(schema, "nightly", day(1)).running() as log:
        assert collect_multiset(
            schema.read("runs"), "status", "completed_at"
        ) == Counter([("running", None)])
        log.record(Step("load", "completed", 5))
        log.tests_failed = 2
    assert log.recorded() == {"load": Step("load", "completed", 5)}
    assert RunLog(schema, "nightly", day(2)).recorded() == {}
    assert collect_multiset(
        summarize_runs(schema.read("runs"), day(1)), "total_runs", "total_failed_tests"
    ) == Counter([(1, 2)])
