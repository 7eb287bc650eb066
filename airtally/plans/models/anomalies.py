"""Anomaly detection on subscriber-days, to surface fraud that fixed rules miss."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from airtally.functions.aggregates import sum_or_zero
from airtally.functions.pricing import clean_volume
from airtally.functions.records import (
    INTERNATIONAL_CALL,
    call_seconds,
    counterparty,
    is_type,
    null_if_unknown,
)
from airtally.functions.utc import is_night, utc_date
from airtally.operators.running import with_preceding_sum
from airtally.plans.inputs import read_usage_history
from airtally.scratch import materialize

MEASURES = (
    "calls",
    "texts",
    "contacts",
    "call_sec",
    "international_calls",
    "data_mb",
    "night_records",
)
# Weight of the population prior, in days of the subscriber's own history.
_PRIOR_DAYS = 5
# Log-scale variance floor, so one SMS from a subscriber who never texts is not a top anomaly.
_MIN_VARIANCE = 0.1


def daily_behaviour(usage: DataFrame) -> DataFrame:
    """Aggregate ``MEASURES`` per customer and active day."""
    volume = when(is_type("data") & (col("data_volume_mb") > 0), clean_volume())
    return (
        usage.dropna(subset="customer_id")
        .groupBy("customer_id", utc_date().alias("usage_date"))
        .agg(
            count_if(is_type("voice")).alias("calls"),
            count_if(is_type("sms")).alias("texts"),
            count_distinct(null_if_unknown(counterparty())).alias("contacts"),
            sum_or_zero(call_seconds()).alias("call_sec"),
            count_if(col("product_code") == INTERNATIONAL_CALL).alias(
                "international_calls"
            ),
            sum_or_zero(volume).cast("double").alias("data_mb"),
            count_if(is_night()).alias("night_records"),
        )
    )


def _with_z_scores(days: DataFrame) -> DataFrame:
    """Add ``signals``: each measure's z-score against the customer's other days, floored at zero."""
    moments = {
        f"{name}_{power}": log1p(name) ** power for name in MEASURES for power in (1, 2)
    }
    log_features = days.withColumns(moments)
    population_moments = (
        log_features.agg(*(avg(name).alias(name) for name in moments))
        .fillna(0.0)
        .first()
    )

    customer_window = Window.partitionBy("customer_id")
    total_weight = count("*").over(customer_window) - 1 + _PRIOR_DAYS
    baseline_moments = {
        name: (
            F.sum(name).over(customer_window)
            - col(name)
            + _PRIOR_DAYS * population_moments[name]
        )
        / total_weight
        for name in moments
    }

    def build_signal(measure: str) -> Column:
        mean = col(f"{measure}_1")
        mean_square = col(f"{measure}_2")
        stddev = sqrt(greatest(mean_square - mean * mean, lit(_MIN_VARIANCE)))
        z_score = greatest((log1p(measure) - mean) / stddev, lit(0.0))
        return struct(z_score.alias("excess"), lit(measure).alias("measure"))

    signals = array(*map(build_signal, MEASURES)).alias("signals")
    return log_features.withColumns(baseline_moments).select(*days.columns, signals)


def rank_anomalous_days(usage: DataFrame) -> DataFrame:
    """Return each subscriber-day's measures, ``anomaly_score``, ``main_signal`` and ``anomaly_rank``.

    Each subscriber has a log-scale, leave-one-out baseline, so a spike cannot inflate its own baseline
    and a consistently busy gateway is not flagged. Baselines with little history shrink toward the
    population average. Only positive deviations count, since low usage does not indicate fraud.
    The score is the L2 norm of the positive z-scores, and rank 1 is the most anomalous day.
    """
    days = materialize(daily_behaviour(usage), "daily-behaviour")
    sum_of_squares = sum(
        col("signals")[index]["excess"] ** 2 for index in range(len(MEASURES))
    )
    top_signal = array_max("signals")
    scored = _with_z_scores(days).select(
        *days.columns,
        # Round so that floating-point summation order cannot reorder tied days.
        F.round(sqrt(sum_of_squares), 6).alias("anomaly_score"),
        when(top_signal["excess"] > 0, top_signal["measure"]).alias("main_signal"),
    )
    order_by = [desc("anomaly_score"), "customer_id", "usage_date"]
    ranked = with_preceding_sum(
        materialize(scored, "anomaly-scores"), "ahead", lit(1), [], order_by
    )
    return ranked.withColumn("anomaly_rank", col("ahead") + 1).drop("ahead")


def score_usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subscriber-days in the usage history by descending anomaly score."""
    return rank_anomalous_days(read_usage_history(spark, data_dir))
