"""Validate jobs that have no exact reference SQL against brute-force results from the same tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from martwright.retail.analytics.activity import (
    active_users_approx,
    fulfillment_percentiles,
)
from martwright.retail.analytics.churn import churn_prediction, evaluate_predictions
from martwright.retail.audits.monitoring import column_statistics
from martwright.retail.upkeep.lifecycle import table_stats
from tests.expected import connect_duckdb


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / request.param)


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def area_under_roc(scores: pd.Series, churned: pd.Series) -> float:
    n_positive = churned.sum()
    n_negative = (~churned).sum()
    return (scores.rank()[churned].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_column_statistics(spark, folder):
    profiles = column_statistics(spark, folder).collect()
    conn = connect_duckdb(folder)
    assert len(profiles) == 16
    for table, column, *actual_stats in profiles:
        row_count, non_null_count, distinct_count = conn.execute(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        assert actual_stats == [
            row_count,
            row_count - non_null_count,
            close_to(distinct_count),
        ]


def test_active_users(spark, folder):
    events = connect_duckdb(folder).sql(
        "SELECT event_timestamp::DATE AS day, user_id FROM raw_events WHERE day NOTNULL AND user_id NOTNULL"
    )
    events = events.fetchall()

    def count_users(day, window_days):
        return close_to(
            len(
                {
                    user
                    for event_date, user in events
                    if 0 <= (day - event_date).days < window_days
                }
            )
        )

    assert {
        row[0]: row[1:] for row in active_users_approx(spark, folder).collect()
    } == {
        day: (
            sum(event_date == day for event_date, _ in events),
            count_users(day, 1),
            count_users(day, 7),
            count_users(day, 30),
        )
        for day in dict(events)
    }


def test_fulfillment_percentiles(spark, folder):
    monthly = connect_duckdb(folder).sql(
        """SELECT date_trunc('month', ordered_at)::DATE, list_sort(list(date_diff('hour', ordered_at, delivered_at)))
           FROM raw_orders WHERE order_id NOTNULL AND delivered_at >= ordered_at GROUP BY 1"""
    )
    hours_by_month = dict(monthly.fetchall())
    result = fulfillment_percentiles(spark, folder).collect()
    assert {month: count for month, count, *_ in result} == {
        month: len(hours) for month, hours in hours_by_month.items()
    }
    for month, count, *percentiles in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [
                rank
                for rank, hours in enumerate(hours_by_month[month], start=1)
                if hours == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_table_stats(spark, folder):
    report = table_stats(spark, folder).orderBy("size_rank").collect()
    sizes = [
        (Path(folder) / f"{row.table_name}.parquet").stat().st_size / 2**20
        for row in report
    ]
    assert [row.size_mb for row in report] == sizes == sorted(sizes, reverse=True)
    assert [row.row_count for row in report] == [
        len(connect_duckdb(folder).table(row.table_name)) for row in report
    ]


def test_churn_score_ranking_and_calibration_against_future_outcomes(
    spark, data_dir, warehouse, tmp_path
):
    conn = connect_duckdb(data_dir / "sf0.01")
    ground_truth = conn.sql(
        """SELECT customer_id, -epoch(max(ordered_at) FILTER (ordered_at < '2024-10-01')) AS idle,
                  NOT bool_or(ordered_at >= '2024-10-01' AND ordered_at < '2024-12-30') AS churned
           FROM raw_orders WHERE order_id NOTNULL AND customer_id NOTNULL GROUP BY 1 HAVING idle NOTNULL ORDER BY 1"""
    ).df()
    scores = (
        churn_prediction(spark, str(data_dir / "sf0.01"), warehouse)
        .orderBy("customer_id")
        .toPandas()
    )
    assert scores.customer_id.tolist() == ground_truth.customer_id.tolist()
    assert (
        area_under_roc(scores.churn_probability, ground_truth.churned)
        >= area_under_roc(ground_truth.idle, ground_truth.churned) - 0.03
    )
    assert scores.churn_probability.mean() == pytest.approx(
        ground_truth.churned.mean(), abs=0.15
    )

    metrics = warehouse.table("marketing", "churn_model_quality").read().first()
    assert metrics.customers > 50 and metrics.area_under_roc > 0.6
    assert LogisticRegressionModel.load(metrics.model).numClasses == 2

    conn.sql("FROM raw_orders WHERE ordered_at < '2024-10-01'").write_parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    pre_cutoff_scores = (
        churn_prediction(spark, str(tmp_path)).orderBy("customer_id").toPandas()
    )
    assert pre_cutoff_scores.churn_probability.tolist() == pytest.approx(
        scores.churn_probability.tolist(), abs=1e-9
    )


@pytest.mark.parametrize(
    "cutoff", [datetime(2024, 10, 1), datetime(1970, 2, 1), datetime(1971, 1, 1)]
)
def test_churn_prediction_handles_empty_or_single_class_training_data(
    spark, odd_dir, cutoff
):
    scores = churn_prediction(spark, odd_dir, cutoff=cutoff).collect()
    assert scores and all(0 <= probability <= 1 for _, probability in scores)


def test_reported_auc_counts_ties_as_half(frame):
    rows = [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)]
    assert tuple(
        evaluate_predictions(
            frame("churn_probability double, churned double", rows)
        ).first()
    ) == (4, 0.875, 0.5, 0.5)
