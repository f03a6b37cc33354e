from __future__ import annotations

import pytest

from martwright.operators.profiles import profile_columns, rolling_approx_distinct
from tests.support import collect_multiset


def test_profile_reports_exact_null_counts_and_approx_distinct_counts(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 10, '', NULL) AS blank", "CAST(NULL AS date) AS never"
    )
    profile = {row.column_name: row[1:] for row in profile_columns(df).collect()}
    assert profile["id"] == (200_000, 0, pytest.approx(200_000, rel=0.05))
    assert profile["blank"] == (200_000, 199_990, 1)
    assert profile["never"] == (200_000, 200_000, 0)


def test_rolling_approx_distinct_is_within_tolerance_and_ignores_duplicates(spark):
    visits_df = spark.range(150_000).selectExpr(
        "DATE '2024-01-01' + int(id DIV 50000) * 2 AS day", "id AS user"
    )
    windows = {"today": 1, "three_days": 3}
    estimates_df = rolling_approx_distinct(
        visits_df, "day", "user", windows, "visits"
    ).orderBy("day")
    assert [row.three_days for row in estimates_df.collect()] == pytest.approx(
        [50_000, 100_000, 100_000], rel=0.05
    )
    with_duplicates_df = rolling_approx_distinct(
        visits_df.union(visits_df.sample(0.5, 1)).repartition(7),
        "day",
        "user",
        windows,
        "visits",
    )
    assert collect_multiset(with_duplicates_df.drop("visits")) == collect_multiset(
        estimates_df.drop("visits")
    )
