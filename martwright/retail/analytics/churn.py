"""Customer churn prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import materialized
from martwright.functions.dates import timestamp_literal
from martwright.retail.analytics.retention import LAST_QUARTER_START
from martwright.retail.raw import raw_source
from martwright.retail.staging.views import ORDERS
from martwright.session import run_concurrently
from martwright.sources.files import ManagedFolder
from martwright.sources.warehouse import Target, open_warehouse

HOLDOUT_FRACTION = 0.2
SCORE_BINS = 1_000
MICROSECONDS_PER_DAY = 86_400_000_000

# Log transforms keep outliers, such as a shared account with millions of orders, from dominating the fit.
FEATURES = {
    "idle": "ln(1 + idle_days)",
    "idle_years": "least(idle_days / 365, 3)",
    "tenure": "ln(1 + tenure_days)",
    "frequency": "ln(least(orders, 1000))",
    "recent_frequency": "ln(1 + least(recent_orders, 1000))",
    "overdue": "ln(1 + least(idle_days * orders / (tenure_days - idle_days + 30), 1000))",
}


def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    target: Target = None,
    cutoff: datetime = LAST_QUARTER_START,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's probability of placing no order within ``horizon_days`` after the cutoff.

    The model is trained on the period just before the cutoff, so later orders never leak into a score.
    It is saved in the warehouse, and its holdout metrics are written to ``churn_model_quality``.
    """
    warehouse = open_warehouse(spark, target)
    horizon = timedelta(days=horizon_days)
    orders = ORDERS.read(raw_source(spark, source_dir))
    past_orders = orders.where("customer_id IS NOT NULL").where(
        F.col("ordered_at") < timestamp_literal(cutoff)
    )

    is_holdout = F.expr(
        f"xxhash64(customer_id) / pow(2, 64) + 0.5 < {HOLDOUT_FRACTION}"
    )
    examples = materialized(
        build_churn_examples(past_orders, cutoff - horizon, horizon).withColumn(
            "held_out", is_holdout
        )
    )
    model = train(examples.where("NOT held_out"))

    model_path = ManagedFolder(spark, f"{warehouse.location}/models/churn").path
    metrics = evaluate_predictions(score(model, examples.where("held_out")))
    report = metrics.withColumns(
        {"cutoff": timestamp_literal(cutoff), "model": F.lit(model_path)}
    )
    report_table = warehouse.table("marketing", "churn_model_quality")
    run_concurrently(
        spark, [lambda: model.save(model_path), lambda: report_table.replace(report)]
    )

    predictions = score(
        LogisticRegressionModel.load(model_path),
        build_churn_examples(past_orders, cutoff, horizon),
    )
    return predictions.select("customer_id", "churn_probability")


def build_churn_examples(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build customer features from orders before the cutoff, labeled churned if no order follows within the horizon."""
    days_before_cutoff = (
        F.timestamp_diff("MICROSECOND", "ordered_at", timestamp_literal(cutoff))
        / MICROSECONDS_PER_DAY
    )
    return (
        orders.select("customer_id", days_before_cutoff.alias("age"))
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age > 0) AS orders"),
            F.expr(f"count_if(age > 0 AND age <= {horizon.days}) AS recent_orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr(f"double(NOT any(age <= 0 AND age > -{horizon.days})) AS churned"),
        )
        .where("orders > 0")
        .selectExpr(
            "customer_id",
            "churned",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression. A low-weight synthetic example per class keeps the fit defined with little data."""
    labels = examples.sparkSession.range(0, 2, numPartitions=1)
    prior = labels.selectExpr(
        "double(id) AS churned",
        "0.01D AS weight",
        *(f"0D AS {name}" for name in FEATURES),
    )
    weighted_examples = examples.selectExpr(
        "churned", "1D AS weight", *FEATURES
    ).unionByName(prior)
    estimator = LogisticRegression(
        labelCol="churned", weightCol="weight", regParam=0.01, maxIter=20, tol=1e-4
    )
    return estimator.fit(_assemble_features(weighted_examples))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add ``churn_probability``, rounded to six decimals as further digits depend on summation order in training."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(_assemble_features(examples)).select(
        *examples.columns, probability.alias("churn_probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with ROC AUC and calibration metrics. The AUC is computed from binned scores."""
    bins = predictions.groupBy(
        F.expr(f"floor(churn_probability * {SCORE_BINS}) AS bin")
    ).agg(
        F.expr("sum(churned) AS gone"),
        F.expr("sum(1 - churned) AS stayed"),
        F.expr("sum(churn_probability) AS expected"),
    )
    return bins.selectExpr(
        "*", "sum(stayed) OVER (ORDER BY bin) - stayed / 2 AS stayed_below"
    ).selectExpr(
        "bigint(zeroifnull(sum(gone + stayed))) AS customers",
        "try_divide(sum(gone * stayed_below), sum(gone) * sum(stayed)) AS area_under_roc",
        "sum(gone) / sum(gone + stayed) AS churn_share",
        "sum(expected) / sum(gone + stayed) AS mean_probability",
    )


def _assemble_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
