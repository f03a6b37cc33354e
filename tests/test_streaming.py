from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martwright.plans.incremental import IncrementalModel
from martwright.plans.snapshots import ChangeHistory
from martwright.plans.strategies import Append, Merge
from martwright.quality.rules import NotNull, positive
from martwright.session import settings
from martwright.sources.layout import Layout
from martwright.sources.maintenance import MAX_LOADS_PER_VALUE, compact
from martwright.sources.raw import MissingColumnsError
from martwright.streaming import loaders
from martwright.streaming.arrivals import FileStreamSource, start
from martwright.streaming.loaders import (
    ValidatingLoader,
    Scd2Loader,
    IncrementalLoader,
    Measure,
    IncrementalAggregator,
)
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    day,
    get_query_plan,
    stopping,
    values,
)

COLUMNS = "id int, amount int, loaded_at timestamp_ntz"
BY_DAY = Layout(partition_by="day", date_field="loaded_at")


@pytest.fixture
def stream(spark, frame, tmp_path):
    """Return a helper that streams one file per micro-batch, crashes after loading the second batch, then restarts."""

    def run_stream(loader, *batches):
        for rows in batches:
            frame(COLUMNS, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
        source = FileStreamSource(
            spark, str(tmp_path / "landing"), COLUMNS, files_per_batch=1
        )
        batch_ids = []

        def load_batch(batch_df, batch_id):
            loader(batch_df, batch_id)
            batch_ids.append(batch_id)
            if len(batch_ids) == 2:
                raise SimulatedCrash

        with pytest.raises(StreamingQueryException):
            start(
                source.read(), load_batch, str(tmp_path / "checkpoint")
            ).awaitTermination()
        start(
            source.read(), load_batch, str(tmp_path / "checkpoint")
        ).awaitTermination()
        assert batch_ids[1] == batch_ids[2] and len(batch_ids) == len(batches) + 1

    return run_stream


def test_append_ingests_each_file_exactly_once(stream, table):
    rows = [(1, 5, day(9)), (1, 5, day(9)), (2, 5, day(1)), (3, 5, None)]
    stream(
        IncrementalLoader(IncrementalModel(Append(), layout=BY_DAY), table),
        rows[:1],
        rows[1:3],
        rows[3:],
    )
    assert collect_multiset(table.read().drop("day")) == Counter(rows)


def test_new_checkpoint_is_not_treated_as_replay(spark, frame, table, tmp_path):
    for attempt in ("first", "second"):
        frame(COLUMNS, [(1, 5, day(1))]).write.parquet(str(tmp_path / attempt))
        stream_df = FileStreamSource(spark, str(tmp_path / attempt), COLUMNS).read()
        loader = IncrementalLoader(IncrementalModel(Append()), table)
        start(
            stream_df, loader, str(tmp_path / f"{attempt}_checkpoint")
        ).awaitTermination()
    assert table.read().count() == 2


def test_running_stream_ingests_file_with_old_mtime(spark, frame, table, tmp_path):
    for folder in ("landing", "archive"):
        frame(COLUMNS, [(1, 5, day(1))]).write.parquet(str(tmp_path / folder))
    (archived_file,) = (tmp_path / "archive").glob("*.parquet")
    os.utime(archived_file, (0, 0))

    stream_df = FileStreamSource(spark, str(tmp_path / "landing"), COLUMNS).read()
    query = start(
        stream_df,
        IncrementalLoader(IncrementalModel(Append()), table),
        str(tmp_path / "checkpoint"),
        every="0.1 seconds",
    )
    try:
        query.processAllAvailable()
        os.link(archived_file, tmp_path / "landing" / archived_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().count() == 2


def test_late_arriving_row_does_not_overwrite_newer_row(stream, table):
    model = IncrementalModel(
        Merge("id", order_by="loaded_at", keep_newer=True), layout=BY_DAY
    )
    stream(
        IncrementalLoader(model, table),
        [(1, None, day(5)), (2, 1, day(1))],
        [(1, 7, day(2)), (2, 2, day(3))],
    )
    assert collect_multiset(table.read(), "id", "amount") == Counter(
        [(1, None), (2, 2)]
    )


def test_scd2_creates_version_for_each_change_within_batch(stream, table):
    loader = Scd2Loader(ChangeHistory("id", changed_at="loaded_at"), table)
    stream(loader, [(1, 1, day(1))], [(1, 3, day(3)), (1, 2, day(2)), (1, 2, day(2))])
    assert collect_multiset(table.read(), "amount", "valid_to") == Counter(
        [(1, day(2)), (2, day(3)), (3, None)]
    )


@pytest.fixture
def ingest(warehouse):
    rules = {
        "missing": NotNull("amount"),
        "negative": positive("amount"),
        "small": positive("amount - 2"),
    }
    return ValidatingLoader(
        "id",
        rules,
        warehouse.table("main", "clean"),
        warehouse.table("main", "held"),
        BY_DAY,
    )


def test_deduplicates_rows_and_quarantines_with_first_failure_reason(stream, ingest):
    valid_row = (1, 5, day(1))
    negative_row = (2, -1, day(1))
    null_row = (3, None, day(2))
    stream(
        ingest,
        [valid_row, valid_row, negative_row],
        [null_row, valid_row],
        [negative_row, (4, 5, day(3))],
    )
    assert collect_multiset(ingest.accepted.read(), "id") == Counter([(1,), (4,)])
    assert collect_multiset(ingest.quarantine.read(), "id", "reason") == Counter(
        [(2, "negative"), (3, "missing")]
    )


def test_retry_after_crash_between_sinks_writes_rows_exactly_once(spark, frame, ingest):
    batch_df = frame(COLUMNS, [(1, 5, day(1)), (2, -1, day(1))])
    with pytest.raises(SimulatedCrash), stopping(spark, on="held"):
        ingest(batch_df, "0")
    ingest(batch_df, "0")
    assert (ingest.accepted.read().count(), ingest.quarantine.read().count()) == (1, 1)


@pytest.fixture
def totals(warehouse):
    measures = {
        "total": Measure(F.sum, "bigint(amount)"),
        "last": Measure(F.max, "loaded_at"),
    }
    ledger = warehouse.table("main", "ledger")
    summary = warehouse.table("main", "totals")
    return IncrementalAggregator(
        ["id", "loaded_at"], {"id": F.col("id")}, measures, ledger, BY_DAY, summary
    )


def test_summary_includes_late_rows_and_excludes_duplicates(stream, totals):
    stream(
        totals,
        [(1, 1, day(9))] * 2,
        [(1, 10, day(1)), (1, 1, day(9))],
        [(1, 100, day(2)), (2, 5, day(2))],
    )
    assert collect_multiset(totals.summary.read()) == Counter(
        [(1, 111, day(9)), (2, 5, day(2))]
    )


def test_summary_recovers_when_ledger_is_compacted_between_crash_and_retry(
    spark, frame, totals
):
    batches = [
        frame(COLUMNS, [(1, amount, day(1 + amount / 1000))]) for amount in (1, 10, 100)
    ]
    totals(batches[0], "0")
    with pytest.raises(SimulatedCrash), stopping(spark, on="`totals"):
        totals(batches[1], "1")
    compact(totals.ledger)
    totals(batches[1], "1")
    totals(batches[2], "2")
    assert collect_multiset(totals.summary.read(), "total") == Counter([(111,)])


def test_ingests_file_with_epoch_mtime_after_restart(spark, frame, table, tmp_path):
    for folder in ("recent", "ancient"):
        frame(COLUMNS, [(1, 5, day(1))]).write.parquet(
            str(tmp_path / "landing" / folder)
        )
        for file in (tmp_path / "landing" / "ancient").glob("*.parquet"):
            os.utime(file, (0, 0))
        stream_df = FileStreamSource(spark, str(tmp_path / "landing"), COLUMNS).read()
        start(
            stream_df,
            IncrementalLoader(IncrementalModel(Append()), table),
            str(tmp_path / "checkpoint"),
        ).awaitTermination()
    assert table.read().count() == 2


def test_rejects_files_missing_declared_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "landing"))
    with pytest.raises(MissingColumnsError, match="amount, loaded_at"):
        FileStreamSource(spark, str(tmp_path / "landing"), COLUMNS).read()


def test_partition_count_stays_bounded_across_batches(frame, table):
    loader = IncrementalLoader(IncrementalModel(Append(), layout=BY_DAY), table)
    num_batches = MAX_LOADS_PER_VALUE + 2
    for batch_id in range(num_batches):
        loader(frame(COLUMNS, [(batch_id, 5, day(1))]), str(batch_id))
    assert len(table.partitions()) == 2 and sorted(values(table.read())) == list(
        range(num_batches)
    )


def test_deduplicating_small_batch_does_not_shuffle_existing_keys(spark, frame, table):
    table.replace(frame(COLUMNS, [(i, 5, day(1)) for i in range(5000)]), BY_DAY)
    batch_df = frame(COLUMNS, [(4999, 5, day(1)), (5000, 5, day(1))])
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}),
        mock.patch.object(
            loaders, "materialized", wraps=loaders.materialized
        ) as materialized_spy,
    ):
        assert values(loaders.deduplicate_batch(batch_df, "id", BY_DAY, [table])) == [
            5000
        ]
        plan = get_query_plan(materialized_spy.call_args.args[0])
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(id,4999)" in plan


def test_summary_rewrites_only_affected_partitions(frame, totals):
    totals = replace(
        totals, groups={"at": F.col("loaded_at")}, summary_layout=Layout("day", "at")
    )
    totals(frame(COLUMNS, [(1, 1, day(1)), (2, 10, day(2))]), "0")
    folders_before = totals.summary.folders()
    totals(frame(COLUMNS, [(3, 100, day(2))]), "1")
    assert collect_multiset(totals.summary.read(), "at", "total") == Counter(
        [(day(1), 1), (day(2), 110)]
    )
    assert [
        partition.value
        for partition in folders_before.keys() & totals.summary.folders().keys()
    ] == ["2024-01-02"]
