"""Churn prediction: score how likely each subscriber is to become inactive."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, exp, lit, log, log1p, when

from airtally.functions.utc import in_date_range, utc_date
from airtally.plans.inputs import read_usage_history
from airtally.plans.models.reporting import log_model_metrics
from airtally.scratch import materialize

_FEATURES = ("log_records", "log_idle_days", "mean_age_days", "missed_records")


def _build_churn_features(usage: DataFrame, as_of: date, days: int) -> DataFrame:
    """Build features and churn labels for customers active in the ``days`` before ``as_of``."""
    period = timedelta(days=days)
    age_days = datediff(lit(as_of), utc_date())
    lookback_age_days = when(age_days > 0, age_days)
    record_count = count(lookback_age_days)
    idle_days = F.min(lookback_age_days)
    return (
        usage.where(in_date_range(as_of - period, as_of + period - timedelta(days=1)))
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            record_count.alias("recent_records"),
            (F.min(age_days) > 0).alias("churned"),
            log1p(record_count).alias("log_records"),
            log(idle_days).alias("log_idle_days"),
            avg(lookback_age_days).alias("mean_age_days"),
            log1p((idle_days - 1) * record_count / (days + 1 - idle_days)).alias(
                "missed_records"
            ),
        )
        .where(col("recent_records") > 0)
        .withColumn("label", col("churned").cast("double"))
    )


def score_churn(usage: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Compute a ``churn_score`` for each customer active in the ``days`` before ``as_of``.

    A logistic regression is trained on features and labels from one period earlier, so no data dated
    ``as_of`` or later leaks into the scores. Features cover usage volume, declining activity and the
    estimated records missed during the current idle period. ``churned`` is the observed outcome.
    """
    training_df = materialize(
        _build_churn_features(usage, as_of - timedelta(days=days), days),
        "churn-examples",
    )
    scoring_df = materialize(
        _build_churn_features(usage, as_of, days), "churn-features"
    )
    churn_rate = training_df.agg(avg("label")).first()[0] or 0.0
    if 0 < churn_rate < 1:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            assembler.transform(training_df)
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(_FEATURES, model.coefficients)
        )
        score = 1 / (1 + exp(-(sum(terms) + model.intercept)))
    else:
        # Training needs both classes, so fall back to an inactivity heuristic.
        score = 1 - exp(-col("missed_records"))
    return scoring_df.select(
        "customer_id", "recent_records", "churned", score.alias("churn_score")
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``churn_score``, or ``None`` if either class is missing."""
    if scores.select("churned").distinct().count() < 2:
        return None
    labelled = scores.withColumn("label", col("churned").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="churn_score").evaluate(
        labelled
    )


def predict_churn(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 12, 6)
) -> DataFrame:
    """Predict four-week churn for recently active customers and log the ROC AUC."""
    scores = score_churn(read_usage_history(spark, data_dir), as_of)
    log_model_metrics(
        "Area under the ROC curve of the churn score", area_under_roc(scores)
    )
    return scores
