"""Time-window aggregations on the live feed: traffic per cell and call bursts.

Both jobs write a window whenever it changes. Their tables therefore show the current hour immediately,
instead of a day later when the window stops accepting late records. Changes are appended, and each
date partition is compacted to one row per key and window once it closes.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.config import FEED_START
from airtally.functions.aggregates import counts_by_service, sum_or_zero, total
from airtally.functions.pricing import clean_volume
from airtally.functions.records import INTERNATIONAL_CALL, is_type
from airtally.functions.utc import utc_date
from airtally.operators.mediation import mediate
from airtally.schemas import DATE, TIMESTAMP, LONG, STRING, TOTAL, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.folder import is_visible
from airtally.sources.journal import Journal
from airtally.sources.table import ParquetTable
from airtally.streaming.lateness import MAX_DELAY, filter_on_time, with_watermark
from airtally.streaming.ordering import OrderedQuery
from airtally.streaming.replay import replay_raw_feed
from airtally.streaming.runner import (
    DISABLE_NO_DATA_BATCHES_CONF,
    StreamRun,
    with_cached_batch,
)

CELL_TRAFFIC_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    cell_id=STRING,
    calls=LONG,
    texts=LONG,
    data_sessions=LONG,
    call_sec=LONG,
    data_mb=TOTAL,
)
CALL_BURST_SCHEMA = build_schema(
    caller_id=STRING,
    window_start=TIMESTAMP,
    calls=LONG,
    international_calls=LONG,
    call_sec=LONG,
)


def _date_partitioned_journal(
    spark: SparkSession,
    path: str,
    schema: StructType,
    combine: Callable[[DataFrame], DataFrame],
) -> Journal:
    return Journal(
        ParquetTable(
            spark, path, build_schema(schema, window_date=DATE), ["window_date"]
        ),
        combine,
    )


def _append_and_compact_windows(
    table: Journal, windows: DataFrame, batch_id: str
) -> None:
    """Append updated windows and compact the date partitions that are now past the allowed lateness."""
    window_start = col("window.start")
    dated_df = windows.withColumns(
        {"window_start": window_start, "window_date": utc_date(window_start)}
    )
    if updated_partitions := table.add(dated_df, batch_id):
        latest_date = date.fromisoformat(
            max(updated_partitions).removeprefix("window_date=")
        )
        partitions = sorted(
            filter(is_visible, table.entries.folder.sizes("")), reverse=True
        )
        closed_partitions = [
            name
            for name in partitions
            if name < f"window_date={latest_date - MAX_DELAY}"
        ]
        table.fold(
            takewhile(
                lambda name: name in updated_partitions or not table.is_folded(name),
                closed_partitions,
            )
        )


def traffic_table(spark: SparkSession, path: str) -> Journal:
    """Return the journal of hourly totals per cell, which sums the increments from each batch."""
    sums = [F.sum(name).alias(name) for name in CELL_TRAFFIC_SCHEMA.names[2:]]
    keys = ["window_date", *CELL_TRAFFIC_SCHEMA.names[:2]]
    return _date_partitioned_journal(
        spark, path, CELL_TRAFFIC_SCHEMA, lambda df: df.groupBy(keys).agg(*sums)
    )


def start_cell_traffic(
    raw: DataFrame, path: str, run: StreamRun, cutoff: date | None = None
) -> StreamingQuery:
    """Aggregate record counts, call duration and data volume by the cell and hour each record starts in.

    The totals are additive, so the job is stateless and its batches may arrive in any order.
    """
    table = traffic_table(raw.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        hourly_df = batch_df.groupBy(window("event_ts", "1 hour"), "cell_id").agg(
            *counts_by_service(),
            sum_or_zero("duration_sec").alias("call_sec"),
            total(clean_volume()).alias("data_mb"),
        )
        _append_and_compact_windows(table, hourly_df, batch_id)

    input_columns = (
        "event_ts",
        "cell_id",
        "record_type",
        "duration_sec",
        "data_volume_mb",
    )
    return run.for_each_batch(
        filter_on_time(mediate(raw, cutoff)).select(*input_columns), write_batch
    )


def stream_cell_traffic(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Return hourly traffic per cell from the dataset's raw feed, including records up to a day late."""
    path = new_scratch_path(spark, "cell-traffic")
    replay_raw_feed(
        spark,
        data_dir,
        lambda stream_df, run: start_cell_traffic(stream_df, path, run, cutoff),
    )
    return traffic_table(spark, path).read().select(CELL_TRAFFIC_SCHEMA.names)


def burst_table(spark: SparkSession, path: str) -> Journal:
    """Return the journal of flagged windows. Call counts only grow, so the highest marks the latest entry."""
    keys = ["window_date", *CALL_BURST_SCHEMA.names[:2]]

    def get_latest_entries(entries_df: DataFrame) -> DataFrame:
        latest_metrics = F.max(struct(*CALL_BURST_SCHEMA.names[2:])).alias("fullest")
        return entries_df.groupBy(keys).agg(latest_metrics).select(*keys, "fullest.*")

    return _date_partitioned_journal(spark, path, CALL_BURST_SCHEMA, get_latest_entries)


def start_call_bursts(
    raw: DataFrame,
    path: str,
    run: StreamRun,
    cutoff: date | None = None,
    min_calls: int = 6,
) -> OrderedQuery:
    """Flag callers with at least ``min_calls`` calls in a ten-minute window that slides every five minutes."""
    write_batch = with_cached_batch(
        partial(_append_and_compact_windows, burst_table(raw.sparkSession, path))
    )

    def start_job(calls_df: DataFrame, job_run: StreamRun) -> StreamingQuery:
        bursts_df = (
            with_watermark(calls_df)
            .groupBy(window("event_ts", "10 minutes", "5 minutes"), "caller_id")
            .agg(
                count("*").alias("calls"),
                count_if(col("product_code") == INTERNATIONAL_CALL).alias(
                    "international_calls"
                ),
                F.sum("duration_sec").alias("call_sec"),
            )
            .where(col("calls") >= min_calls)
        )
        return job_run.for_each_batch(
            bursts_df, write_batch, "update", DISABLE_NO_DATA_BATCHES_CONF
        )

    on_time_df = filter_on_time(mediate(raw.where(is_type("voice")), cutoff))
    input_columns = (
        "received_ts",
        "event_ts",
        "caller_id",
        "product_code",
        "duration_sec",
    )
    return OrderedQuery(on_time_df.select(*input_columns), run, start_job)


def stream_call_bursts(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START, batches: int = 1
) -> DataFrame:
    """Return the call bursts in the dataset's raw feed, one row per caller and ten-minute window."""
    path = new_scratch_path(spark, "call-bursts")
    replay_raw_feed(
        spark,
        data_dir,
        lambda stream_df, run: start_call_bursts(stream_df, path, run, cutoff),
        batches,
    )
    return burst_table(spark, path).read().select(CALL_BURST_SCHEMA.names)
