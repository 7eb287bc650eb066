"""Sessionize each subscriber's records, across all record types, with a 30-minute inactivity gap."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from airtally.config import FEED_START
from airtally.functions.aggregates import counts_by_service
from airtally.operators.mediation import mediate
from airtally.operators.rating import with_customer_id
from airtally.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.folder import Folder
from airtally.sources.table import ParquetTable
from airtally.streaming.lateness import filter_on_time, with_watermark
from airtally.streaming.ordering import OrderedQuery
from airtally.streaming.replay import replay_raw_feed
from airtally.streaming.runner import StreamRun, with_cached_batch

SESSION_GAP = "30 minutes"
_OPEN_SESSIONS_PARTITION = "still_open=true"
_ACTIVITY_SCHEMA = build_schema(
    first_ts=TIMESTAMP, last_ts=TIMESTAMP, calls=LONG, texts=LONG, data_sessions=LONG
)
SESSION_SCHEMA = build_schema(build_schema(customer_id=STRING), _ACTIVITY_SCHEMA)
# State store layout of a session: the grouping keys, then the aggregates in query order.
_SESSION_STATE_SCHEMA = build_schema(
    build_schema(
        customer_id=STRING, window=build_schema(start=TIMESTAMP, end=TIMESTAMP)
    ),
    _ACTIVITY_SCHEMA,
)

# Also merge sessions before the shuffle, so a hot key such as a gateway does not overload one task.
_MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def session_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the session table, partitioned by ``still_open`` into closed sessions and a snapshot of open ones."""
    return ParquetTable(
        spark, path, build_schema(SESSION_SCHEMA, still_open=BOOLEAN), ["still_open"]
    )


def start_activity_sessions(
    raw: DataFrame, path: str, run: StreamRun, cutoff: date | None = None
) -> OrderedQuery:
    """Write each session once no late record can extend it or merge it with another.

    Open sessions stay in the state store; ``snapshot_open_sessions`` copies them to the table.
    Writing closed sessions removes that snapshot, so no record is counted twice.
    """
    table = session_table(raw.sparkSession, path)

    def write_closed_sessions(batch_df: DataFrame, batch_id: str) -> None:
        if table.needs(batch_id):
            table.commit(
                table.stage(batch_df),
                list(table.file_sizes(_OPEN_SESSIONS_PARTITION)),
                batch_id,
            )

    def start_job(records_df: DataFrame, job_run: StreamRun) -> StreamingQuery:
        sessions_df = (
            with_watermark(records_df)
            .groupBy("customer_id", session_window("event_ts", SESSION_GAP))
            .agg(
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
                *counts_by_service(),
            )
            .select(*SESSION_SCHEMA.names, lit(False).alias("still_open"))
        )
        return job_run.for_each_batch(
            sessions_df,
            with_cached_batch(write_closed_sessions),
            settings=_MERGE_BEFORE_SHUFFLE_CONF,
        )

    on_time_df = filter_on_time(with_customer_id(mediate(raw, cutoff)))
    return OrderedQuery(
        on_time_df.select("received_ts", "customer_id", "record_type", "event_ts"),
        run,
        start_job,
    )


def snapshot_open_sessions(spark: SparkSession, path: str, run: StreamRun) -> None:
    """Copy open sessions from a finished run's checkpoint to the table."""
    if not Folder(spark, run.checkpoint).sizes("commits"):
        return
    state_df = spark.read.format("statestore").load(run.checkpoint)
    sessions_df = state_df.select(
        col("value").cast(_SESSION_STATE_SCHEMA).alias("session")
    ).select("session.*")
    table = session_table(spark, path)
    table.recover()
    staged = table.stage(sessions_df.withColumn("still_open", lit(True)))
    table.commit(staged, list(table.file_sizes(_OPEN_SESSIONS_PARTITION)))


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START, batches: int = 1
) -> DataFrame:
    """Return all activity sessions in the dataset's raw feed, including those still open when it ends."""
    path = new_scratch_path(spark, "sessions")
    run = replay_raw_feed(
        spark,
        data_dir,
        lambda stream_df, run: start_activity_sessions(stream_df, path, run, cutoff),
        batches,
    )
    snapshot_open_sessions(spark, path, run)
    return session_table(spark, path).read().select(SESSION_SCHEMA.names)
