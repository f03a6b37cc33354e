"""Currency conversion for payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.functions.logic import case_when
from martwright.functions.text import normalize_code
from martwright.operators.joins import salted_join
from martwright.retail.raw import raw_source
from martwright.retail.staging.intermediate import distinct_payments

_DAY_AND_CURRENCY = ["currency_code", "day"]


def currency_conversion(
    spark: SparkSession, source_dir: str, currency: str = "USD"
) -> DataFrame:
    """Convert each payment at the exchange rate effective on its payment date. Rates are never inverted or chained.

    The ``outcome`` column is ``converted`` on success, otherwise ``no_amount`` or ``no_rate``.
    """
    source = raw_source(spark, source_dir)
    currency = currency.strip(" ").upper()
    join_keys = {
        "currency_code": F.expr(normalize_code("currency")),
        "day": F.expr("date(paid_at)"),
    }
    currency_days = (
        source.read("raw_payments")
        .withColumns(join_keys)
        .select(*join_keys)
        .dropna()
        .distinct()
    )
    rates = materialized(
        get_effective_rates(source.read("currency_rates"), currency_days, currency)
    )
    payments = distinct_payments(source, "paid_at", "amount", "currency").withColumns(
        join_keys
    )
    payments_with_rates = salted_join(
        payments, rates, _DAY_AND_CURRENCY, "left", spread_by="payment_id"
    )

    rate = (
        F.when(F.col("currency_code") == currency, 1)
        .otherwise(F.col("rate"))
        .cast("decimal(12,6)")
    )
    return payments_with_rates.withColumn("rate", rate).select(
        "payment_id",
        "paid_at",
        "amount",
        "currency_code",
        "rate",
        "rate_date",
        F.expr(
            "CAST(round(amount * rate * 0.01, 2) AS decimal(26,2)) AS converted_amount"
        ),
        case_when(
            {"no_amount": "amount IS NULL", "no_rate": "rate IS NULL"}, "converted"
        ).alias("outcome"),
    )


def get_effective_rates(
    quotes: DataFrame, currency_days: DataFrame, currency: str
) -> DataFrame:
    """Return the as-of ``rate`` to ``currency`` and its ``rate_date`` for each ``currency_code`` and ``day``.

    Uses the latest positive quote on or before each day, breaking ties by highest ``rate_id``. The result has
    at most one row per currency and day, and can be matched to payments with a plain equi-join.
    """
    quotes = quotes.where(
        (F.expr(normalize_code("to_currency")) == currency) & (F.col("rate") > 0)
    ).selectExpr(
        f"{normalize_code('from_currency')} AS currency_code",
        "effective_date AS day",
        "struct(effective_date AS rate_date, rate_id, rate) AS quote",
    )
    valid_quotes = quotes.where(
        F.isnotnull("day") & (F.col("currency_code") != currency)
    )
    timeline = valid_quotes.unionByName(currency_days, allowMissingColumns=True)
    forward_filled = timeline.selectExpr(
        "*", "max(quote) OVER (PARTITION BY currency_code ORDER BY day) AS latest"
    )
    return forward_filled.where("quote IS NULL").select(
        *_DAY_AND_CURRENCY, "latest.rate", "latest.rate_date"
    )
