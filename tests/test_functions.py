from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.functions import dates, logic, masks, numbers, text
from martwright.functions.keys import surrogate_key
from martwright.functions.names import quoted, sql_text
from tests.support import values


@pytest.fixture
def applied(frame):
    """Return a helper that evaluates an expression over column ``x`` and maps each input to its result."""

    def evaluate(expression, data_type, inputs):
        input_df = frame(f"x {data_type}", [(value,) for value in inputs])
        result_df = (
            input_df.selectExpr(expression)
            if isinstance(expression, str)
            else input_df.select(expression)
        )
        return dict(zip(inputs, values(result_df), strict=True))

    return evaluate


def test_tier_returns_first_match_and_default_for_null(applied):
    expected = {15: "gold", 10: "gold", 9: "silver", 4: "none", None: "none"}
    assert (
        applied(logic.tier("x", {"gold": 10, "silver": 5}, "none"), "int", expected)
        == expected
    )


def test_flags_are_never_null(applied):
    expected = {"true": True, "TRUE": False, None: False}
    assert applied(logic.to_flag("x = 'true'"), "string", expected) == expected


def test_map_values_supports_many_to_one_mapping(applied):
    expected = {"a": "open", "b": "open", "c": "?", None: "?"}
    assert (
        applied(
            logic.map_values("x", {"a": "open", "b": "open"}, "?"), "string", expected
        )
        == expected
    )


def test_safe_divide_returns_default_only_for_zero_or_null_denominator(frame):
    df = frame("a int, b int", [(90, 0), (90, None), (90, 4), (None, 4)])
    assert values(df.select(numbers.safe_divide("a", "b"))) == [0, 0, 22.5, None]
    assert values(df.select(numbers.safe_divide("a", "b", None))) == [
        None,
        None,
        22.5,
        None,
    ]


def test_cents_to_units_is_exact_and_rounds_half_away_from_zero(applied):
    precision_cases = {2**63 - 1: Decimal("92233720368547758.07"), None: None}
    assert (
        applied(numbers.cents_to_units("x"), "bigint", precision_cases)
        == precision_cases
    )
    rounding_cases = {105: Decimal("1.1"), -105: Decimal("-1.1")}
    assert (
        applied(numbers.cents_to_units("x", digits=1), "bigint", rounding_cases)
        == rounding_cases
    )


def test_exact_sum_avoids_bigint_overflow(frame):
    assert values(
        frame("x bigint", [(2**63 - 1,)] * 3).agg(numbers.exact_sum("x"))
    ) == [3 * (2**63 - 1)]


def test_filtered_metric_without_matches_returns_null_sum_and_zero_count(frame):
    metrics = [
        numbers.filtered_metric(aggregate, "x", "x > 5")
        for aggregate in (F.sum, F.count)
    ]
    assert tuple(frame("x int", [(1,)]).agg(*metrics).first()) == (None, 0)


@pytest.mark.parametrize(
    ("unit", "crossed"),
    [
        ("minute", 2),
        ("hour", 1),
        ("day", 1),
        ("week", 1),
        ("month", 1),
        ("quarter", 1),
        ("year", 1),
    ],
)
def test_counts_boundaries_rather_than_full_periods(frame, unit, crossed):
    start = datetime(2023, 12, 31, 23, 59, 59)
    end = datetime(2024, 1, 1, 0, 1)
    df = frame(
        "a timestamp_ntz, b timestamp_ntz", [(start, end), (end, start), (start, None)]
    )
    assert values(df.select(dates.count_period_boundaries("a", "b", unit))) == [
        crossed,
        -crossed,
        None,
    ]


def test_truncation_ignores_session_dst_gap(applied):
    expected = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 5): datetime(1969, 12, 31, 23),
    }
    assert (
        applied(dates.truncate_to_period("x", "hour"), "timestamp_ntz", expected)
        == expected
    )


@pytest.mark.parametrize("unit", dates.CALENDAR_UNITS)
def test_period_starts_agree_between_python_and_spark(applied, unit):
    days = [date(2023, 12, 20) + timedelta(days=offset) for offset in range(400)]
    assert applied(dates.truncate_to_period("x", unit), "date", days) == {
        day: dates.period_start(day, unit) for day in days
    }


def test_format_date_supports_warehouse_patterns(applied):
    expected = {
        datetime(2024, 3, 10, 2, 5, 9): "Sun 10 Mar 2024 (24-03) 02:05:09",
        None: None,
    }
    assert (
        applied(
            dates.format_date("x", "Dy DD Mon YYYY (YY-MM) HH24:MI:SS"),
            "timestamp_ntz",
            expected,
        )
        == expected
    )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    aware_timestamp = datetime(2024, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert values(spark.range(1).select(dates.timestamp_literal(aware_timestamp))) == [
        datetime(2024, 6, 1, 10)
    ]


@pytest.mark.parametrize(
    ("day", "first_month", "periods"),
    [
        (date(2024, 1, 1), 7, (2024, 3, 7, 27)),
        (date(2024, 6, 30), 7, (2024, 4, 12, 53)),
        (date(2024, 7, 1), 7, (2025, 1, 1, 1)),
        (date(2024, 12, 31), 1, (2024, 4, 12, 53)),
        (date(2024, 3, 31), 2, (2025, 1, 2, 9)),
    ],
)
def test_fiscal_periods(frame, day, first_month, periods):
    assert (
        tuple(
            frame("x date", [(day,)])
            .select(*dates.fiscal_periods("x", first_month).values())
            .first()
        )
        == periods
    )


def test_money_is_parsed_strictly(applied):
    expected = {" 12.5 ": Decimal("12.50"), "-99999999.99": Decimal("-99999999.99")}
    expected |= dict.fromkeys(
        ["1.234", "1e3", "+1", ".5", "5.", "7\n", "\t7", "123456789", "12,50", "", None]
    )
    assert applied(text.parse_money("x"), "string", expected) == expected


def test_timestamps_are_parsed_strictly_into_utc(applied):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:10:00+05:45": datetime(2023, 12, 31, 18, 25),
    }
    expected |= {"2024-01-01T00:10:00-00:30": datetime(2024, 1, 1, 0, 40)}
    expected |= dict.fromkeys(
        [
            "2023-02-29T00:00:00Z",
            "2024-01-01T00:00:60Z",
            "2024-01-01T00:00:00+25:00",
            "2024-01-01",
        ]
    )
    assert applied(text.parse_utc_time("x"), "string", expected) == expected


def test_surrogate_keys_distinguish_field_boundaries_nulls_and_empty_strings(frame):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("-", "-"),
        ("1:a", ""),
    ]
    keys = values(
        frame("a string, b string", pairs * 2).select(surrogate_key("a", "b"))
    )
    assert len(set(keys)) == len(pairs) and None not in keys


# The email addresses and phone numbers are synthetic test data.
@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        (
            masks.mask_email,
            {
                "a@b@c.test": "***@c.test",
                "x\ny@z\n": "***@z\n",
                "plain": "***",
                "": "***",
                None: None,
            },
        ),
        (
            masks.mask_phone,
            {
                "+999 (01) 23-45": "+*** (**) 23-45",
                "x204": "x204",
                "1\n2345": "*\n2345",
                None: None,
            },
        ),
    ],
)
def test_masks_are_idempotent(applied, mask, expected):
    assert applied(mask("x"), "string", expected) == expected
    assert applied(mask(mask("x")), "string", expected) == expected


@pytest.mark.parametrize(
    "awkward", ["it's", "back\\slash", "a`b.c", "${spark.app.name}", "two\nlines"]
)
def test_quoting_preserves_special_characters_in_identifiers_and_literals(
    spark, awkward
):
    result_df = spark.sql(f"SELECT {sql_text(awkward)}")
    assert values(result_df.toDF(awkward).select(quoted(awkward))) == [awkward]
