from __future__ import annotations

from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest

from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from martwright.sources.tables import Table
from martwright.sources.warehouse import Warehouse
from tests.support import SimulatedCrash, collect_multiset, day, stopping, values

COLUMNS = "id int, at timestamp_ntz"
BY_DAY = Layout(partition_by="day", date_field="at")
OLD = [(1, day(1)), (2, day(2)), (3, None)]
NEW = [(4, day(2)), (5, day(3)), (6, None)]


def ids(table) -> list[int]:
    """Return the table's sorted IDs, asserting that ``spark.table`` and ``Table.read`` agree."""
    catalog_ids = sorted(values(table.spark.table(table.sql_name).select("id")))
    assert catalog_ids == sorted(values(table.read().select("id")))
    return catalog_ids


def test_rebuild_from_same_table_preserves_reader_snapshot(frame, table):
    snapshot_df = table.replace(frame(COLUMNS, OLD), description="Things.").read()
    table.replace(snapshot_df.where("id > 1"))
    assert ids(table) == [2, 3] and snapshot_df.count() == 3
    assert table.spark.catalog.getTable(table.sql_name).description == "Things."


@pytest.mark.parametrize("statements", range(4))
def test_rebuild_is_atomic(spark, frame, table, statements):
    table.replace(frame(COLUMNS, OLD), BY_DAY, properties={"state": "old"})
    with suppress(SimulatedCrash), stopping(spark, after=statements):
        table.replace(frame(COLUMNS, NEW), BY_DAY, properties={"state": "new"})
    assert (ids(table), table.properties()["state"]) in [
        ([1, 2, 3], "old"),
        ([4, 5, 6], "new"),
    ]
    assert ids(table.replace(frame(COLUMNS, NEW), BY_DAY)) == [4, 5, 6]


@pytest.mark.parametrize("statements", range(4))
def test_interrupted_initial_build_leaves_no_partial_table(
    spark, frame, table, statements
):
    with suppress(SimulatedCrash), stopping(spark, after=statements):
        table.replace(frame(COLUMNS, OLD), BY_DAY)
    assert not table.exists() or ids(table) == [1, 2, 3]


@pytest.mark.parametrize("statements", range(4))
def test_partition_overwrite_is_atomic(spark, frame, table, statements):
    for _ in range(2):
        table.overwrite_partitions(frame(COLUMNS, OLD), BY_DAY, {"state": "old"})
    table.schema.create_view("on_top", f"SELECT id FROM {table.sql_name}")
    with suppress(SimulatedCrash), stopping(spark, after=statements):
        table.overwrite_partitions(frame(COLUMNS, NEW), BY_DAY, {"state": "new"})
    state = (ids(table), table.properties()["state"])
    assert state == (([1, 2, 3], "old") if statements < 3 else ([1, 4, 5, 6], "new"))
    assert ids(table.schema.table("on_top")) == state[0]
    table.patch(add=frame(COLUMNS, [(7, day(2))]))
    assert ids(table) == [*state[0], 7]


def test_catalog_read_prunes_partitions(spark, frame, table):
    table.replace(frame(COLUMNS, OLD), BY_DAY).overwrite_partitions(
        frame(COLUMNS, NEW), BY_DAY
    )
    filtered_df = spark.table(table.sql_name).where("day = '2024-01-03'")
    assert (
        filtered_df.columns == ["id", "at", "day"]
        and len(filtered_df.inputFiles()) == 1
    )


def test_rebuilds_do_not_accumulate_catalog_entries(spark, frame, table):
    for _ in range(4):
        table.replace(frame(COLUMNS, OLD))
    assert spark.sql(f"SHOW TABLES IN {table.schema.name}").count() == 3


def test_restores_current_tables_after_catalog_loss(spark, frame, warehouse, table):
    table.replace(frame(COLUMNS, OLD), BY_DAY).overwrite_partitions(
        frame(COLUMNS, NEW), BY_DAY, {"state": "new"}
    )
    table.schema.create_view("above", f"SELECT id FROM {table.sql_name} WHERE id > 4")
    warehouse.table("main", "gone").replace(frame(COLUMNS, OLD)).drop()
    spark.sql(
        f"ALTER DATABASE {table.schema.name} SET LOCATION '{warehouse.location}/nothing'"
    )
    spark.sql(f"DROP DATABASE {table.schema.name} CASCADE")
    schema = Warehouse(spark, warehouse.location).schema("main")
    assert {name: ids(schema.table(name)) for name in schema.names()} == {
        "above": [5, 6],
        "items": [1, 4, 5, 6],
    }
    schema.table("items").patch(add=frame(COLUMNS, [(7, None)]))
    assert (
        ids(schema.table("above")) == [5, 6, 7] and table.properties()["state"] == "new"
    )


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, BY_DAY])
def test_swap_is_metadata_only_and_reversible(frame, warehouse, layout):
    live, staging = (
        warehouse.table("main", name).replace(frame(COLUMNS, rows), layout)
        for name, rows in [("a", OLD), ("b", NEW)]
    )
    staging_files = set(staging.read().inputFiles())
    live.swap_with(staging)
    assert (ids(live), ids(staging)) == ([4, 5, 6], [1, 2, 3]) and set(
        live.read().inputFiles()
    ) == staging_files
    live.swap_with(staging)
    assert ids(live) == [1, 2, 3]


@pytest.mark.parametrize("statements", range(4))
def test_interrupted_swap_resumes_without_data_loss(
    spark, frame, warehouse, statements
):
    live, staging = (
        warehouse.table("main", name).replace(frame(COLUMNS, rows), BY_DAY)
        for name, rows in [("a", OLD), ("b", NEW)]
    )
    with pytest.raises(SimulatedCrash), stopping(spark, after=statements):
        live.swap_with(staging)
    existing_tables = [live, staging, *filter(Table.exists, [live.incoming])]
    assert {tuple(ids(table)) for table in existing_tables} == {(1, 2, 3), (4, 5, 6)}
    live.swap_with(staging)
    assert (ids(live), ids(staging), live.schema.names()) == (
        [4, 5, 6],
        [1, 2, 3],
        ["a", "b"],
    )


def test_partition_values_and_locations_support_special_characters(
    spark, frame, tmp_path
):
    table = Warehouse(spark, str(tmp_path / "a b%20c's")).table("main", "items")
    rows = list(enumerate(["a/b", "c=d", "it's", "50%", "é x", None]))
    table.replace(frame("id int, kind string", rows), Layout(partition_by="kind"))
    assert collect_multiset(table.read()) == Counter(rows)
    for partition in table.partitions():
        assert values(table.read([partition]).select("kind")) == [partition.value]


def test_properties_are_unaffected_by_spark_redaction(frame, table):
    layout = Layout(cluster_by=("page_url",))
    table.replace(
        frame("page_url string", []), layout, properties={"schedule": "hourly"}
    )
    assert (table.properties()["schedule"], table.layout()) == ("hourly", layout)


def test_properties_and_updated_description_preserve_special_characters(
    spark, frame, table
):
    special_text = "it's */ /*+ -- ${env:HOME} \\* é\n"
    table.replace(frame(COLUMNS, OLD)).replace(
        frame(COLUMNS, NEW), description=special_text, properties={"note": special_text}
    )
    assert (
        table.properties()["note"]
        == spark.catalog.getTable(table.sql_name).description
        == special_text
    )
    assert ids(table) == [4, 5, 6]


def test_rebuild_is_visible_across_sessions(spark, frame, warehouse, table):
    assert table.replace(frame(COLUMNS, OLD)).read().count() == 3
    other_warehouse = Warehouse(spark.newSession(), warehouse.location)
    other_warehouse.table("main", table.name).replace(other_warehouse.spark.range(7, 9))
    assert ids(table) == [7, 8]


def test_reopening_warehouse_under_different_name_raises(
    spark, frame, warehouse, table
):
    table.replace(frame(COLUMNS, OLD))
    with pytest.raises(ValueError, match=warehouse.name):
        Warehouse(spark, warehouse.location, name="another")


def test_appends_to_empty_partitioned_table(frame, table):
    table.replace(frame(COLUMNS, []), BY_DAY).patch(add=frame(COLUMNS, NEW))
    assert ids(table) == [4, 5, 6]


def test_patch_rejects_non_appendable_table(frame, table):
    with pytest.raises(ValueError, match="appendable"):
        table.replace(frame(COLUMNS, OLD)).patch(add=frame(COLUMNS, NEW))


def test_drop_preserves_data_files(frame, table):
    df = table.replace(frame(COLUMNS, OLD)).read()
    table.drop()
    assert not table.exists() and df.count() == 3


def test_temporary_schema_is_dropped_after_failure(spark, frame, warehouse):
    permanent_table = warehouse.table("preview", "kept").replace(frame(COLUMNS, OLD))
    with pytest.raises(SimulatedCrash), warehouse.temporary_schema("preview") as schema:
        schema.table("items").replace(frame(COLUMNS, NEW))
        raise SimulatedCrash
    assert not spark.catalog.databaseExists(schema.name)
    assert not Path(schema.location.removeprefix("file:")).exists()
    assert ids(permanent_table) == [1, 2, 3]
