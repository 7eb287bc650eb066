"""Data quality checks and repairs for the usage history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, struct, when

from airtally.config import HISTORY_END, HISTORY_START, UNKNOWN
from airtally.functions.records import originator
from airtally.functions.utc import (
    DAY,
    HOUR,
    MICROS,
    in_date_range,
    micros_between,
    seconds_between,
    time_bucket,
)
from airtally.operators.groups import find_duplicate_candidates
from airtally.operators.running import with_last_preceding_value
from airtally.plans.inputs import read_usage_history
from airtally.schemas import CLEANED_SCHEMA
from airtally.sources.dataset import read_table


def find_cell_activity_gaps(cleaned: DataFrame, min_gap_sec: int = DAY) -> DataFrame:
    """Find gaps of at least ``min_gap_sec`` between consecutive records of each known cell.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed. The window thus processes one row per bucket, even for the busiest cell.
    """
    cell_window = Window.partitionBy("cell_id").orderBy("silent_until")
    return (
        cleaned.where(col("cell_id") != UNKNOWN)
        .groupBy("cell_id", time_bucket("event_ts", min_gap_sec))
        .agg(
            F.min("event_ts").alias("silent_until"), F.max("event_ts").alias("last_ts")
        )
        .select(
            "cell_id",
            lag("last_ts").over(cell_window).alias("silent_from"),
            "silent_until",
        )
        .withColumn("gap_sec", seconds_between("silent_from", "silent_until"))
        .where(col("gap_sec") >= min_gap_sec)
    )


def cell_silence_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Find cell activity gaps of a day or more, which may indicate an outage or data loss."""
    history = read_table(spark, data_dir, "cdr_history")
    return find_cell_activity_gaps(history.where(in_date_range(first_day, last_day)))


def forward_fill_unknown_cells(
    usage: DataFrame, max_age_sec: int = 6 * HOUR
) -> DataFrame:
    """Return unknown-cell records with the customer's last known cell within ``max_age_sec``.

    Timestamp ties go to the smallest cell ID, which also fills unknown cells at that same
    timestamp. Filled values are never used to fill other records.
    """
    is_unknown = col("cell_id") == UNKNOWN
    is_fill_source = ~is_unknown & col("customer_id").isNotNull()
    timeline = with_last_preceding_value(
        usage.select(
            when(is_unknown, col("record_id")).alias("record_id"),
            *("customer_id", "event_ts", "cell_id"),
        ),
        "seen",
        when(is_fill_source, struct("cell_id", "event_ts")),
        keys=["customer_id"],
        order_by=["event_ts", is_unknown, desc("cell_id")],
    )
    is_recent = micros_between("seen.event_ts", "event_ts") <= max_age_sec * MICROS
    return timeline.where(is_unknown).select(
        *("record_id", "customer_id", "event_ts"),
        when(is_recent, col("seen.cell_id")).alias("filled_cell_id"),
        when(is_recent, col("seen.event_ts")).alias("source_ts"),
    )


def fill_unknown_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical unknown-cell records, forward-filled with the customer's last known cell."""
    return forward_fill_unknown_cells(read_usage_history(spark, data_dir))


def find_reissued_records(cleaned: DataFrame) -> DataFrame:
    """Find groups of records with identical content but different record IDs."""
    content_columns = [name for name in CLEANED_SCHEMA.names if name != "record_id"]
    return (
        find_duplicate_candidates(cleaned, content_columns)
        .groupBy(*content_columns, "record_id")
        .count()
        .groupBy(content_columns)
        .agg(
            F.sum("count").alias("records"),
            count("record_id").alias("record_ids"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .where(col("record_ids") >= 2)
        .select(
            originator().alias("customer_id"),
            *(
                "record_type",
                "event_ts",
                "records",
                "record_ids",
                "first_record_id",
                "last_record_id",
            ),
        )
    )


def reissued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage duplicated under different record IDs, which deduplication by ID misses."""
    return find_reissued_records(read_table(spark, data_dir, "cdr_history"))
