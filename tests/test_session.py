from __future__ import annotations

import time
from pathlib import Path
from unittest import mock

import pytest

from martwright.frames import IterativeMaterializer, cached, materialized
from martwright.session import CHECKPOINT_SETTING, run_concurrently, get_checkpoint_dir
from tests.support import SimulatedCrash, values


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    materialized_df = materialized(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(
            spark,
            [
                mock.Mock(side_effect=SimulatedCrash),
                lambda: finished.append(time.sleep(0.2)),
            ],
        )
    assert finished


def test_concurrent_actions_inherit_local_properties(spark):
    spark.sparkContext.setLocalProperty("owner", "nightly")
    assert (
        run_concurrently(
            spark, [lambda: spark.sparkContext.getLocalProperty("owner")] * 2
        )
        == ["nightly"] * 2
    )


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(SimulatedCrash), cached(spark.range(7)) as df:
        raise SimulatedCrash
    assert not df.storageLevel.useMemory


def test_iterative_materializer_retains_only_latest_iteration(spark):
    materializer = IterativeMaterializer(spark)
    df = spark.range(3)
    for _ in range(3):
        df = materializer.next(df.selectExpr("id + 1 AS id"))
    folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
    assert sorted(values(df)) == [3, 4, 5] and list(folder.parent.iterdir()) == [folder]
