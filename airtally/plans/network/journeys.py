"""Subscriber activity over time: data sessionization and cell transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    struct,
    timestamp_micros,
)

from airtally.config import UNKNOWN
from airtally.functions.pricing import clamp_duration, clean_volume
from airtally.functions.records import is_type
from airtally.functions.utc import HOUR, MICROS, MINUTE, micros_between
from airtally.operators.intervals import merge_spans, with_span
from airtally.operators.running import with_last_preceding_value
from airtally.plans.inputs import read_usage_history
from airtally.schemas import TOTAL
from airtally.sources.dataset import read_table


def sessionize_data_records(cleaned: DataFrame, max_gap_sec: int = MINUTE) -> DataFrame:
    """Merge each user's data records into sessions, allowing gaps of up to ``max_gap_sec``.

    Exact duplicates are dropped. Unknown volumes are counted, not imputed.
    """
    records = cleaned.where(is_type("data")).dropna(subset="user_id")
    measures = {
        "records": lit(1),
        "unknown_volumes": clean_volume().isNull().cast("int"),
        "volume_mb": clean_volume(),
    }
    spans = with_span(records.distinct(), clamp_duration(col("session_duration_sec")))
    sessions = merge_spans(
        spans.withColumns(measures),
        "user_id",
        max_gap_sec * MICROS,
        list(measures),
        profile=records,
    )
    return sessions.select(
        "user_id",
        timestamp_micros("start_us").alias("session_start"),
        timestamp_micros("end_us").alias("session_end"),
        "records",
        "unknown_volumes",
        col("volume_mb").cast(TOTAL),
    )


def stitch_data_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct complete data sessions from the partial records in the usage history."""
    return sessionize_data_records(read_table(spark, data_dir, "cdr_history"))


def count_cell_transitions(usage: DataFrame, max_gap_sec: int = 2 * HOUR) -> DataFrame:
    """Count transitions per cell pair between a customer's consecutive events within ``max_gap_sec``.

    No deduplication is needed: duplicate events sort next to each other and produce no transition.
    """
    events = usage.where(col("cell_id") != UNKNOWN).dropna(subset="customer_id")
    events_with_previous = with_last_preceding_value(
        events.select("customer_id", "event_ts", "cell_id"),
        "previous",
        struct("event_ts", "cell_id"),
        keys=["customer_id"],
        order_by=["event_ts", "cell_id"],
    )
    from_cell = col("previous.cell_id")
    gap_us = micros_between("previous.event_ts", "event_ts")
    return (
        events_with_previous.where(
            (from_cell != col("cell_id")) & (gap_us <= max_gap_sec * MICROS)
        )
        .groupBy(from_cell.alias("from_cell"), col("cell_id").alias("to_cell"))
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("movers"),
            (avg(gap_us) / MICROS).alias("mean_gap_sec"),
        )
    )


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cell transitions in the usage history, to show which cells hand over to each other."""
    return count_cell_transitions(read_usage_history(spark, data_dir))
