"""Monthly financial close: the journal of orders and payments, and month-end receivable and prepaid balances."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.functions.dates import resolve_run_time, period_start
from martwright.functions.logic import case_when
from martwright.functions.numbers import sum_or_zero
from martwright.operators.calendars import build_date_spine
from martwright.quality.contracts import Constraint, Contract, Field
from martwright.quality.rules import Satisfies
from martwright.retail.raw import LEDGER_START_DATE, raw_source
from martwright.retail.staging.intermediate import completed_orders, distinct_payments
from martwright.session import run_concurrently
from martwright.sources.layout import Layout
from martwright.sources.raw import Source
from martwright.sources.warehouse import Target, open_warehouse

BY_POSTING_MONTH = Layout(
    partition_by="close_month", date_field="posted_at", granularity="month"
)
REJECTION_RULES = {
    "no_order": "order_id IS NULL",
    "no_amount": "cents IS NULL",
    "no_time": "posted_at IS NULL",
}

MONTHLY_CLOSE = Contract(
    description="The balances of all orders at the end of each month.",
    fields=(
        Field("close_month", "date", "The first day of the month."),
        Field("debit_cents", "bigint", "The completed orders posted in the month."),
        Field(
            "credit_cents",
            "bigint",
            "The successful payments posted in the month, less refunds.",
        ),
        Field("receivable_cents", "bigint", "The sum of the positive order balances."),
        Field("open_orders", "bigint", "The orders with a positive balance."),
        Field(
            "prepaid_cents",
            "bigint",
            "The sum of the negative order balances, without its sign.",
        ),
        Field("prepaid_orders", "bigint", "The orders with a negative balance."),
        Field(
            "closing_cents",
            "bigint",
            "All debits less all credits so far, straight from the journal.",
        ),
    ),
    constraints=(
        Constraint(
            "balances_add_up_to_journal",
            Satisfies("receivable_cents - prepaid_cents = closing_cents"),
        ),
    ),
)

# SQL templates for an order's contribution to each metric, given its balance.
_BALANCE_METRICS = {
    "receivable_cents": "greatest({balance}, 0)",
    "open_orders": "bigint({balance} > 0)",
    "prepaid_cents": "greatest(-{balance}, 0)",
    "prepaid_orders": "bigint({balance} < 0)",
}


def finance_monthly_close(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    start: date = LEDGER_START_DATE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Post the journal, quarantine invalid entries, and close each completed month from ``start`` onward.

    The close is published only if the order balances reconcile with the journal. A rerun overwrites all three tables.
    """
    schema = open_warehouse(spark, target).schema("finance")
    entries = materialized(
        _build_journal_entries(raw_source(spark, source_dir)).withColumn(
            "reason", case_when(REJECTION_RULES)
        )
    )
    journal, _ = run_concurrently(
        spark,
        [
            partial(
                schema.table("journal").replace,
                entries.where("reason IS NULL").drop("reason"),
                BY_POSTING_MONTH,
            ),
            partial(
                schema.table("unposted_entries").replace,
                entries.where("reason IS NOT NULL"),
            ),
        ],
    )
    balances = monthly_balances(
        journal.read(),
        period_start(start, "month"),
        period_start(resolve_run_time(as_of).date(), "month"),
    )
    return MONTHLY_CLOSE.publish(balances, schema.table("monthly_close")).read()


def monthly_balances(journal: DataFrame, first_month: date, end: date) -> DataFrame:
    """Return one row of balances per month from ``first_month`` (inclusive) to ``end`` (exclusive).

    Deltas are computed per order only for the months in which it has journal entries. Running totals of those deltas
    give the balances for every month, which avoids a cross join of orders and months.
    """
    debit_credit_sums = [
        sum_or_zero(F.expr(f"if(side = '{side}', cents, 0)")).alias(f"{side}_cents")
        for side in ("debit", "credit")
    ]
    order_activity = (
        journal.where(F.col("close_month") < end)
        .groupBy("order_id", "close_month")
        .agg(*debit_credit_sums)
    )
    order_activity = order_activity.withColumn(
        "closing_cents", F.expr("debit_cents - credit_cents")
    )
    order_activity = order_activity.withColumn(
        "after",
        F.sum("closing_cents").over(
            Window.partitionBy("order_id").orderBy("close_month")
        ),
    )
    deltas = order_activity.selectExpr(
        "close_month",
        "debit_cents",
        "credit_cents",
        *(
            f"{template.format(balance='after')} - {template.format(balance='(after - closing_cents)')} AS {name}"
            for name, template in _BALANCE_METRICS.items()
        ),
        "closing_cents",
    )
    month_spine = build_date_spine(
        journal.sparkSession, first_month, end, "month", "close_month"
    )
    gap_filled_deltas = deltas.unionByName(month_spine, allowMissingColumns=True)
    monthly = gap_filled_deltas.groupBy("close_month").agg(
        *(sum_or_zero(name).alias(name) for name in deltas.columns[1:])
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy("close_month"))
        for name in [*_BALANCE_METRICS, "closing_cents"]
    }
    return monthly.withColumns(running_totals).where(
        F.col("close_month") >= first_month
    )


def _build_journal_entries(source: Source) -> DataFrame:
    debits = completed_orders(source).selectExpr(
        "'debit' AS side",
        "order_id",
        "string(NULL) AS payment_id",
        "order_total_cents AS cents",
        "ordered_at AS posted_at",
    )
    payments = distinct_payments(
        source, "order_id", "amount", "paid_at", "payment_status"
    )
    credits = payments.where("payment_status = 'succeeded'")
    return debits.union(
        credits.selectExpr("'credit'", "order_id", "payment_id", "amount", "paid_at")
    )
