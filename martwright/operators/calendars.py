"""Date spines and the calendar dimension."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    CALENDAR_UNITS,
    fiscal_periods,
    format_date,
    timestamp_literal,
    add_interval,
    truncate_to_period,
)
from martwright.functions.names import Names, as_list

_MIN_PERIOD_DURATION = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": timedelta(days=28),
    "quarter": timedelta(days=89),
    "year": timedelta(days=365),
}
_PERIODS_PER_TASK = 1_000_000


def build_date_spine(
    spark: SparkSession,
    start: date,
    end: date,
    unit: str = "day",
    output_column: str = "calendar_date",
) -> DataFrame:
    """Return one row per period from ``start`` (inclusive) to ``end`` (exclusive)."""
    max_periods = max(0, (end - start) // _MIN_PERIOD_DURATION[unit] + 1)
    periods = spark.range(
        0, max_periods, numPartitions=max_periods // _PERIODS_PER_TASK + 1
    )
    period = add_interval(timestamp_literal(start), F.col("id"), unit)
    typed_period = period.cast("date") if unit in CALENDAR_UNITS else period
    return periods.where(period < timestamp_literal(end)).select(
        typed_period.alias(output_column)
    )


def build_calendar(
    spark: SparkSession, first_day: date, last_day: date, fiscal_first_month: int = 1
) -> DataFrame:
    """Return one row per day in the inclusive range, with its week, month and fiscal periods. Monday is day 1."""
    return build_date_spine(spark, first_day, last_day + timedelta(days=1)).withColumns(
        {
            "date_text": format_date("calendar_date", "YYYY-MM-DD"),
            "day_of_week": F.expr("weekday(calendar_date) + 1L"),
            "week_start": truncate_to_period("calendar_date", "week"),
            "month_end": F.last_day("calendar_date"),
            **fiscal_periods("calendar_date", fiscal_first_month),
        }
    )


def fill_missing_days(
    df: DataFrame, keys: Names, date_column: str, start: date, end: date
) -> DataFrame:
    """Add zero-filled rows for each key's missing days from ``start`` (inclusive) to ``end`` (exclusive).

    ``df`` must have at most one row per key and day, all within that range, which bounds the window size. Each row
    is exploded to cover the gap after it, and a key's first row also covers the gap before it.
    """
    keys = as_list(keys)
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {date_column})"
    date_ranges = df.selectExpr(
        "*",
        f"if(lag({date_column}) {over_clause} IS NULL, DATE '{start}', {date_column}) AS _from",
        f"coalesce(lead({date_column}) {over_clause}, DATE '{end}') - 1 AS _through",
    )
    measures = [name for name in df.columns if name not in (*keys, date_column)]
    return date_ranges.withColumn(
        "_day", F.expr("explode(sequence(_from, _through))")
    ).selectExpr(
        f"_day AS {date_column}",
        *keys,
        *(f"if(_day = {date_column}, {name}, 0) AS {name}" for name in measures),
    )
