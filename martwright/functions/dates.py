"""Date arithmetic on timezone-naive UTC timestamps.

Spark's ``date_trunc`` and Python ``datetime`` literals convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, time, timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.names import ColumnOrName, as_column

TIME_UNITS = ("minute", "hour")
CALENDAR_UNITS = ("day", "week", "month", "quarter", "year")
# Without these options, Spark truncates JSON timestamps to milliseconds.
MICROSECOND_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DATE_TOKENS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "Month": "MMMM",
    "Mon": "MMM",
    "MM": "MM",
    "DD": "dd",
    "Dy": "EEE",
}
_TIME_TOKENS = {"HH24": F.hour, "MI": F.minute, "SS": F.second}


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return to_utc(datetime.now(UTC))


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return a job's logical run time in UTC, defaulting to the current time."""
    return utc_now() if run_time is None else to_utc(run_time)


def start_of_day(dt: date) -> datetime:
    return datetime.combine(dt, time.min)


def period_start(day: date, unit: str) -> date:
    """Return the first day of the calendar period containing ``day``."""
    if unit in ("day", "week"):
        return day - timedelta(days=day.weekday() if unit == "week" else 0)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    return day.replace(month=day.month - (day.month - 1) % months, day=1)


def timestamp_literal(dt: date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. Dates map to midnight; timezone-aware datetimes are converted to UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_utc(dt) if isinstance(dt, datetime) else dt}'")


def to_literal(value: Any) -> Column:
    """Build a literal like ``F.lit``, using ``timestamp_literal`` for ``datetime`` values."""
    return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)


def as_date(value: ColumnOrName) -> Column:
    return as_column(value).cast("date")


def truncate_to_period(value: ColumnOrName, unit: str) -> Column:
    """Truncate to ``unit``, returning a timestamp for time units and a date otherwise. Weeks start on Monday."""
    if unit not in TIME_UNITS + CALENDAR_UNITS:
        raise ValueError(
            f"Unknown unit {unit!r}; choose from {TIME_UNITS + CALENDAR_UNITS}."
        )
    day = as_date(value)
    if unit in CALENDAR_UNITS:
        return day if unit == "day" else F.trunc(day, unit)
    elapsed = F.hour(value) if unit == "hour" else F.hour(value) * 60 + F.minute(value)
    return add_interval(day, elapsed, unit)


def add_interval(value: ColumnOrName, amount: int | Column, unit: str) -> Column:
    """Add ``amount`` units to a timestamp. A negative amount subtracts."""
    return F.timestamp_add(unit, F.lit(amount), as_column(value).cast("timestamp_ntz"))


def count_period_boundaries(
    start: ColumnOrName, end: ColumnOrName, unit: str
) -> Column:
    """Count the period boundaries crossed between two timestamps, e.g. 10:59 to 11:01 counts as one hour."""
    if unit not in (*TIME_UNITS, "day"):
        start_period, end_period = (
            truncate_to_period(value, unit).cast("timestamp_ntz")
            for value in (start, end)
        )
        return F.timestamp_diff(unit, start_period, end_period)
    boundary_count = F.datediff(as_date(end), as_date(start)).cast("bigint")
    if unit != "day":
        boundary_count = boundary_count * 24 + F.hour(end) - F.hour(start)
    return (
        boundary_count * 60 + F.minute(end) - F.minute(start)
        if unit == "minute"
        else boundary_count
    )


def format_date(value: ColumnOrName, pattern: str) -> Column:
    """Format a date or timestamp using a SQL warehouse-style pattern such as ``YYYY-MM-DD HH24:MI``.

    Some tokens differ from Spark's native patterns, where ``DD`` means day of year, for example.
    """
    parts = []
    for token in re.split(f"({'|'.join([*_DATE_TOKENS, *_TIME_TOKENS])})", pattern):
        if token in _DATE_TOKENS:
            parts.append(F.date_format(as_date(value), _DATE_TOKENS[token]))
        elif token in _TIME_TOKENS:
            parts.append(F.lpad(_TIME_TOKENS[token](value).cast("string"), 2, "0"))
        elif token:
            parts.append(F.lit(token))
    return F.concat(*parts)


def is_recent(value: ColumnOrName, lookback: timedelta, as_of: datetime) -> Column:
    """Check whether a timestamp is at or after ``as_of - lookback``. Future timestamps count as recent."""
    return as_column(value) >= timestamp_literal(as_of - lookback)


def fiscal_periods(value: ColumnOrName, first_month: int) -> dict[str, Column]:
    """Return fiscal year, quarter, month and week columns for a year starting on day 1 of ``first_month``.

    A fiscal year is named for the calendar year in which it ends. Fiscal weeks are
    seven-day blocks counted from the first day of the fiscal year.
    """
    if not 1 <= first_month <= 12:
        raise ValueError("The first month of the fiscal year must be from 1 to 12.")
    offset = first_month - 1
    day = as_date(value)
    shifted_date = F.add_months(day, -offset)
    year_start = F.add_months(F.trunc(shifted_date, "year"), offset)
    periods = {
        "fiscal_year": F.year(F.add_months(year_start, 11)),
        "fiscal_quarter": F.quarter(shifted_date),
        "fiscal_month": F.month(shifted_date),
        "fiscal_week": F.floor(F.datediff(day, year_start) / 7) + 1,
    }
    return {name: period.cast("bigint") for name, period in periods.items()}
