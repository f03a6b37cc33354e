from __future__ import annotations

import os
from collections import Counter
from datetime import UTC, date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.sources import maintenance
from martwright.sources.layout import DEFAULT_LAYOUT, Layout
from tests.support import collect_multiset, day, values

COLUMNS = "id int, at timestamp_ntz"
ROWS = [(1, day(0)), (2, day(35)), (3, day(40)), (3, day(40)), (4, day(70)), (5, None)]
BY_MONTH = Layout(partition_by="month", date_field="at", granularity="month")


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, BY_MONTH, Layout(appendable=True)])
def test_retention_preserves_cutoff_rows_nulls_and_duplicates(frame, table, layout):
    table.replace(frame(COLUMNS, ROWS), layout)
    for _ in range(2):
        maintenance.delete_older_than(table, "at", days=10, as_of=day(50))
        assert collect_multiset(table.read(), "id", "at") == Counter(ROWS[2:])


def test_update_moves_row_without_rewriting_other_partitions(frame, table):
    files_before = set(
        table.replace(frame(COLUMNS, ROWS), BY_MONTH).read().inputFiles()
    )
    maintenance.update_where(table, "id = 1", {"at": timestamp_literal(day(71))})
    assert values(table.read().where("id = 1").select("month")) == [date(2024, 3, 1)]
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_expires_only_partitions_ending_before_cutoff(frame, table):
    files_before = set(
        table.replace(frame(COLUMNS, ROWS), BY_MONTH).read().inputFiles()
    )
    assert maintenance.expire_partitions(table, days=10, as_of=day(50)) == [
        date(2024, 1, 1)
    ]
    assert maintenance.expire_partitions(table, days=10, as_of=day(50)) == []
    assert (
        collect_multiset(table.read(), "id", "at") == Counter(ROWS[1:])
        and set(table.read().inputFiles()) < files_before
    )


def test_compaction_reduces_partitions_and_preserves_rows(frame, table):
    table.replace(frame(COLUMNS, ROWS), BY_MONTH).patch(add=frame(COLUMNS, ROWS[4:]))
    assert len(maintenance.compact(table)) == 4
    assert len(table.partitions()) == 4 and collect_multiset(
        table.read(), "id", "at"
    ) == Counter(ROWS + ROWS[4:])


def test_backups_are_deep_copies_and_never_overwritten(frame, warehouse, table):
    backups = warehouse.schema("backups")
    first_backup = maintenance.backup(
        table.replace(frame(COLUMNS, ROWS), BY_MONTH), backups, day(0.5)
    )
    assert not set(first_backup.read().inputFiles()) & set(table.read().inputFiles())
    maintenance.delete_where(table, F.lit(True))
    for backup_time in (day(0.5), day(1)):
        maintenance.backup(table, backups, backup_time)
    assert backups.names() == [
        "items_backup_20240101_120000",
        "items_backup_20240102_000000",
    ]
    assert collect_multiset(first_backup.read(), "id", "at") == Counter(ROWS)


def test_table_statistics_match_data_files(spark, warehouse):
    schema = warehouse.schema("main")
    tables = [
        schema.table(name).replace(spark.range(0, row_count, numPartitions=1))
        for name, row_count in [("a", 0), ("b", 9), ("c", 900)]
    ]
    schema.create_view("d", "SELECT 1 AS one")
    report = (
        maintenance.compute_table_statistics(maintenance.list_tables(schema))
        .orderBy("table_name")
        .collect()
    )
    assert [(row.table_name, row.row_count, row.size_rank) for row in report] == [
        ("a", 0, 3),
        ("b", 9, 2),
        ("c", 900, 1),
    ]
    for table, row in zip(tables, report, strict=True):
        file_stat = os.stat(table.read().inputFiles()[0].removeprefix("file://"))
        assert row.size_mb * maintenance.BYTES_PER_MB == file_stat.st_size
        assert row.last_altered.replace(tzinfo=UTC).timestamp() == pytest.approx(
            file_stat.st_mtime, abs=1
        )
    assert "900 rows" in str(
        spark.sql(f"DESCRIBE EXTENDED {tables[2].storage_name}").collect()
    )


def test_only_superseded_folders_are_unreferenced(frame, warehouse, table):
    (superseded_file,) = (
        table.replace(frame(COLUMNS, ROWS).coalesce(1)).read().inputFiles()
    )
    table.replace(frame(COLUMNS, ROWS), BY_MONTH).swap_with(
        warehouse.table("main", "spare").replace(frame(COLUMNS, []))
    )
    (unreferenced_folder,) = maintenance.find_unreferenced_folders(table.schema)
    assert unreferenced_folder.removeprefix("file:") in superseded_file


def test_unreferenced_folders_contain_all_orphan_files_and_no_active_files(
    frame, table
):
    table.replace(frame(COLUMNS, ROWS), BY_MONTH)
    maintenance.delete_older_than(table, "at", days=10, as_of=day(50))
    all_files = set(
        Path(table.schema.location.removeprefix("file:")).rglob("*.parquet")
    )
    active_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    folders = [
        Path(folder.removeprefix("file:"))
        for folder in maintenance.find_unreferenced_folders(table.schema)
    ]
    assert (
        {file for folder in folders for file in folder.rglob("*.parquet")}
        == all_files - active_files
        != set()
    )


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, BY_MONTH])
def test_update_without_matches_writes_nothing(frame, table, layout):
    folders_before = table.replace(frame(COLUMNS, ROWS), layout).folders()
    maintenance.update_where(table, "id = 99", {"at": timestamp_literal(day(71))})
    assert (
        table.folders() == folders_before
        and maintenance.find_unreferenced_folders(table.schema) == []
    )


def test_merges_small_loads_without_rewriting_large_load(spark, table):
    large_load_folders = table.replace(
        spark.range(100_000), Layout(appendable=True)
    ).folders()
    for _ in range(7):
        table.patch(add=spark.range(1))
        maintenance.merge_small_loads(table, max_loads=3)
        assert len(table.partitions()) <= 3
    assert (
        table.read().count() == 100_007
        and large_load_folders.items() < table.folders().items()
    )
