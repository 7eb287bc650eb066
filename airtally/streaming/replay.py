"""Backfills that replay an archived feed, unchanged, through a streaming job."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from airtally.functions.utc import utc_week
from airtally.sources.dataset import open_message_archive, read_table, stream_table
from airtally.streaming.ordering import BatchQueue, JobStarter
from airtally.streaming.runner import StreamRun, await_termination


def replay_messages(
    spark: SparkSession, data_dir: str, start_job: JobStarter, min_batches: int = 1
) -> None:
    """Stream a dataset's messages through a job. Ordered jobs use at least ``min_batches`` batches."""
    run = StreamRun.for_archive(read_table(spark, data_dir, "cdr_messages"))
    await_termination(
        start_job(
            open_message_archive(data_dir).read_stream(spark),
            replace(run, min_batches=min_batches),
        )
    )


def replay_raw_feed(
    spark: SparkSession, data_dir: str, start_job: JobStarter, min_batches: int = 1
) -> StreamRun:
    """Stream a dataset's raw records as in ``replay_messages`` and return the run configuration."""
    run = StreamRun.for_archive(read_table(spark, data_dir, "raw_cdrs"))
    await_termination(
        start_job(
            stream_table(spark, data_dir, "raw_cdrs"),
            replace(run, min_batches=min_batches),
        )
    )
    return run


def replay_weeks(archive_df: DataFrame, start_job: JobStarter) -> Iterator[date]:
    """Stream ``archive_df`` in one batch per UTC arrival week, yielding the week's Monday after each batch."""
    queue = BatchQueue(
        archive_df.sparkSession,
        archive_df.schema,
        StreamRun.for_archive(archive_df),
        start_job,
    )
    try:
        queue.waiting.append(
            archive_df.withColumn("turn", unix_date(utc_week("received_ts")))
        )
        for epoch_day in queue.turns():
            queue.work_off(epoch_day)
            yield date(1970, 1, 1) + timedelta(days=epoch_day)
    finally:
        queue.job.stop()
