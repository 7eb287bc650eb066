"""Voice load metrics for capacity planning. Exact duplicate records count as one call."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    timestamp_micros,
    timestamp_seconds,
)

from airtally.config import UNKNOWN
from airtally.functions.records import is_type
from airtally.functions.utc import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    micros_to_seconds,
    utc_date,
    utc_hour,
)
from airtally.operators.intervals import (
    time_bucket_from_micros,
    split_by_time_bucket,
    with_span,
)
from airtally.sources.dataset import read_table


def _get_call_intervals(cleaned: DataFrame) -> DataFrame:
    calls = cleaned.where(is_type("voice") & (col("duration_sec") > 0)).distinct()
    return with_span(calls, col("duration_sec"))


def find_busy_hours(cleaned: DataFrame) -> DataFrame:
    """Find the hour with the most call time, and its load in erlangs, per known cell and day.

    A call's duration is split across the hours it overlaps. Ties go to the earliest hour.
    """
    hour_start = timestamp_seconds(col("slot") * HOUR)
    hourly_load = (
        split_by_time_bucket(
            _get_call_intervals(cleaned.where(col("cell_id") != UNKNOWN)), HOUR
        )
        .groupBy("cell_id", "slot")
        .agg(
            count("*").alias("calls"),
            F.sum(col("until_us") - col("from_us"))
            .cast("decimal(20,0)")
            .alias("micros"),
        )
        .withColumns(
            {"traffic_date": utc_date(hour_start), "busy_hour": utc_hour(hour_start)}
        )
    )
    sort_key = struct("micros", -col("busy_hour"))
    return hourly_load.groupBy("cell_id", "traffic_date").agg(
        max_by("busy_hour", sort_key).alias("busy_hour"),
        max_by("calls", sort_key).alias("calls"),
        (F.max("micros").cast("double") / (HOUR * MICROS)).alias("erlangs"),
        micros_to_seconds(F.sum("micros")).alias("day_sec"),
    )


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's busy hour for each day of the usage history."""
    return find_busy_hours(read_table(spark, data_dir, "cdr_history"))


def compute_daily_peak_concurrency(cleaned: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent calls and when it was first reached.

    Calls are split at midnight, so each day starts from zero, and converted to +1 and -1 deltas.
    The running sum is partitioned by minute, so the daily window only has to combine each minute's
    net change and peak.
    """
    started_today = (col("from_us") == col("start_us")).cast("int")
    deltas = stack(
        lit(2), col("from_us"), lit(1), started_today, col("until_us"), lit(-1), lit(0)
    )
    net_deltas = (
        split_by_time_bucket(_get_call_intervals(cleaned), DAY)
        .select(col("slot").alias("day"), deltas.alias("at_us", "change", "started"))
        .groupBy("day", "at_us")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumn("minute", time_bucket_from_micros(col("at_us"), MINUTE))
    )
    peak_exprs = [
        F.max("level").alias("level"),
        min_by("at_us", struct(-col("level"), "at_us")).alias("at_us"),
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
    ]
    running_sum = F.sum("change").over(
        Window.partitionBy("day", "minute").orderBy("at_us")
    )
    minute_peaks = (
        net_deltas.withColumn("level", running_sum)
        .groupBy("day", "minute")
        .agg(*peak_exprs)
    )
    carryover = F.sum("change").over(Window.partitionBy("day").orderBy("minute")) - col(
        "change"
    )
    daily_peaks = (
        minute_peaks.withColumn("level", col("level") + carryover)
        .groupBy("day")
        .agg(*peak_exprs)
    )
    return daily_peaks.select(
        date_from_unix_date(col("day").cast("int")).alias("traffic_date"),
        col("level").alias("peak_calls"),
        timestamp_micros("at_us").alias("peak_ts"),
        col("started").alias("calls_started"),
    )


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide peak call concurrency for each day of the usage history."""
    return compute_daily_peak_concurrency(read_table(spark, data_dir, "cdr_history"))
