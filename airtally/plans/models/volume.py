"""Regression model for imputing data volumes more accurately than the customer's mean."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    expm1,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    transform,
    when,
)

from airtally.functions.records import is_type
from airtally.functions.utc import midnight
from airtally.operators.skew import join_lookup
from airtally.plans.models.reporting import log_model_metrics
from airtally.scratch import materialize
from airtally.sources.dataset import read_table

# Shrink each customer's effect towards zero, as if they had this many extra zero-residual records.
_PRIOR_RECORDS = 1


@dataclass(frozen=True)
class FeatureResolution:
    """Feature hashing and binning settings. Every training record contributes at any resolution.

    Products and technologies are each hashed into ``slots`` buckets, so misspellings cannot add
    features. Records are binned by log session duration, rounded to ``length_decimals``. Estimates
    are capped at ``exp(max_log_mb)`` megabytes.
    """

    slots: int = 128
    length_decimals: int = 1
    max_log_mb: float = 25.0


def _fit_log_volume_model(training: DataFrame, resolution: FeatureResolution) -> Column:
    """Regress log volume on product, technology and session duration.

    Records with similar features are averaged first, so the regression runs on a few weighted rows.
    The model is returned as a column expression, so scoring needs no feature vectors.
    """
    duration_sec = col("session_duration_sec")
    hashed_features = {
        "product": pmod(F.hash("product_code"), lit(resolution.slots)),
        "generation": pmod(F.hash("technology"), lit(resolution.slots))
        + resolution.slots,
    }
    numeric_features = {
        "log_seconds": when(duration_sec > 0, log(duration_sec)).otherwise(0.0),
        "timed": when(duration_sec > 0, 1.0).otherwise(0.0),
    }
    one_hot = transform(
        sequence(lit(0), lit(2 * resolution.slots - 1)),
        lambda index: index.isin(*map(col, hashed_features)).cast("double"),
    )
    examples = (
        training.withColumns(hashed_features | numeric_features)
        .groupBy(
            *hashed_features,
            "timed",
            F.round("log_seconds", resolution.length_decimals),
        )
        .agg(
            avg("log_seconds").alias("log_seconds"),
            avg("log_mb").alias("label"),
            count("*").alias("weight"),
        )
        .select(
            "label",
            "weight",
            array_to_vector(concat(one_hot, array(*numeric_features))).alias(
                "features"
            ),
        )
    )
    examples = materialize(examples, "volume-examples")
    if examples.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=0.001, weightCol="weight").fit(
        examples
    )
    *hashed_coefs, log_seconds_coef, timed_coef = model.coefficients.toArray().tolist()
    coef_array = lit(hashed_coefs)
    duration_effect = (
        log_seconds_coef * numeric_features["log_seconds"]
        + timed_coef * numeric_features["timed"]
    )
    return (
        sum(get(coef_array, index) for index in hashed_features.values())
        + duration_effect
        + model.intercept
    )


def estimate_volumes(
    cleaned: DataFrame,
    train_before: date,
    resolution: FeatureResolution = FeatureResolution(),
) -> DataFrame:
    """Return ``predicted_mb`` and the customer-mean ``baseline_mb`` for non-training data records.

    The model is trained on valid volumes dated before ``train_before``; later ones are ``held_out``.
    Volume is multiplicative: a product rate, times a power of the session duration, times a customer
    effect. Log volume is therefore regressed on the record's features, and each customer's mean
    residual is added. The estimate is thus a median, which minimises absolute error and avoids
    overcharging because of the long tail.
    """
    volume = col("data_volume_mb")
    has_valid_volume = ((volume >= 0) & (volume < float("inf"))).eqNullSafe(True)
    records = cleaned.where(is_type("data")).withColumns(
        {"usable": has_valid_volume, "log_mb": log1p(volume)}
    )
    is_training = col("usable") & (col("event_ts") < midnight(train_before))
    scored = records.withColumn(
        "typical", _fit_log_volume_model(records.where(is_training), resolution)
    )

    residual = col("log_mb") - col("typical")
    customer_stats = (
        scored.where(is_training)
        .groupBy("user_id")
        .agg(
            avg(volume).alias("mean_mb"),
            (F.sum(residual) / (count("*") + _PRIOR_RECORDS)).alias("appetite"),
        )
    )
    customer_stats = materialize(customer_stats, "appetites")
    log_mb = greatest(col("typical") + coalesce("appetite", lit(0.0)), lit(0.0))
    return join_lookup(
        scored.where(~is_training), customer_stats, ["user_id"], "left"
    ).select(
        *("record_id", "user_id", "event_ts", "data_volume_mb"),
        col("usable").alias("held_out"),
        coalesce("mean_mb", lit(0.0)).alias("baseline_mb"),
        expm1(least(log_mb, lit(resolution.max_log_mb))).alias("predicted_mb"),
    )


def evaluate_volume_estimates(estimates: DataFrame) -> Row:
    """Compute the mean absolute error of the ``model`` and the ``baseline`` on held-out ``records``."""
    actual = col("data_volume_mb")
    return (
        estimates.where("held_out")
        .agg(
            count("*").alias("records"),
            avg(F.abs(col("predicted_mb") - actual)).alias("model"),
            avg(F.abs(col("baseline_mb") - actual)).alias("baseline"),
        )
        .first()
    )


def learn_missing_volume(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 12, 15)
) -> DataFrame:
    """Estimate unknown and held-out data volumes in the usage history; log model and baseline MAE."""
    history = read_table(spark, data_dir, "cdr_history")
    estimates = materialize(estimate_volumes(history, train_before), "volume-estimates")
    log_model_metrics(
        "Mean absolute error in MB", evaluate_volume_estimates(estimates).asDict()
    )
    return estimates
