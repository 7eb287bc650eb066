"""Data quality checks on the raw feed, before mediation masks its defects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType, StructField

from airtally.functions.aggregates import sum_or_zero
from airtally.functions.phone import valid_msisdn
from airtally.functions.utc import HOUR, seconds_between, utc_date
from airtally.operators.quantiles import exact_percentiles
from airtally.schemas import TIMESTAMP, RECORD_SCHEMA
from airtally.scratch import materialize
from airtally.sources.dataset import read_table

PHONE_FIELDS = ("caller_id", "callee_id", "sender_id", "receiver_id", "user_id")


def _build_field_profile_struct(field: StructField) -> Column:
    """Build a struct of a field's name, its value as a canonical string, and an invalid flag.

    The strings are equal only when the original values are equal.
    """
    value = col(field.name)
    if field.dataType == TIMESTAMP:
        canonical = unix_micros(value)
        is_invalid = value > col("received_ts")
    elif isinstance(field.dataType, NumericType):
        # Adding zero turns -0.0 into 0.0.
        canonical, is_invalid = value + 0, value < 0
    else:
        canonical = value
        is_invalid = ~valid_msisdn(value) if field.name in PHONE_FIELDS else lit(False)
    return struct(
        lit(field.name).alias("field_name"),
        canonical.cast("string").alias("value"),
        is_invalid.alias("invalid"),
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute exact null, empty, distinct and invalid value counts per record type and field.

    Invalid values are phone numbers outside the numbering plan, negative measures, and event times
    later than the arrival time. All fields are counted by value in one pass and one large shuffle.
    """
    field_structs = [
        _build_field_profile_struct(field)
        for field in RECORD_SCHEMA
        if field.name != "record_type"
    ]

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return (
        raw.select("record_type", inline(array(*field_structs)))
        .groupBy("record_type", "field_name", "value")
        .agg(count("*").alias("count"), count_if("invalid").alias("invalid"))
        .groupBy("record_type", "field_name")
        .agg(
            F.sum("count").alias("records"),
            count_rows_where(col("value").isNull()).alias("null_values"),
            count_rows_where(col("value") == "").alias("empty_values"),
            count("value").alias("distinct_values"),
            F.sum("invalid").alias("invalid_values"),
        )
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, empty and invalid values of each field in the dataset's raw feed."""
    return profile_fields(read_table(spark, data_dir, "raw_cdrs"))


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Compute lag statistics per arrival date and count the records a same-day cutoff would drop.

    ``past_cutoff`` counts records with an earlier event date, and ``just_missed`` counts the subset
    with a lag of under an hour. The percentiles are exact.
    """
    lag, record_count = col("lag"), col("records")
    lag_histogram = (
        raw.dropna(subset="event_ts")
        .groupBy(
            utc_date("received_ts").alias("received_date"),
            seconds_between("event_ts", "received_ts").alias("lag"),
        )
        .agg(
            count("*").alias("records"),
            count_if(utc_date("event_ts") < utc_date("received_ts")).alias("late"),
        )
    )
    lag_histogram = materialize(lag_histogram, "arrival-lags")
    counts = lag_histogram.groupBy("received_date").agg(
        F.sum(record_count).alias("records"),
        sum_or_zero(when(lag < 0, record_count)).alias("future_dated"),
        F.sum("late").alias("past_cutoff"),
        sum_or_zero(when(lag < HOUR, col("late"))).alias("just_missed"),
    )
    percentiles = {"median_lag_sec": 50, "p95_lag_sec": 95, "max_lag_sec": 100}
    return counts.join(
        exact_percentiles(
            lag_histogram, "received_date", "lag", "records", percentiles
        ),
        "received_date",
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival lag statistics for the dataset's raw feed."""
    return arrival_lags(read_table(spark, data_dir, "raw_cdrs"))
