"""Streaming mediation of JSON messages into the cleaned store."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.config import DEFAULT_RULES, FEED_START, NetworkRules
from airtally.functions.aggregates import sum_or_zero
from airtally.functions.records import NEEDS_REVIEW, is_type
from airtally.operators.groups import top_n_per_group
from airtally.operators.mediation import mediate_with_flags
from airtally.operators.messages import decode_messages
from airtally.operators.metrics import PREVIEW_ROWS
from airtally.schemas import CLEANED_SCHEMA, DATE, INT, LONG, RECORD_TYPES, build_schema
from airtally.scratch import cached, materialize, new_scratch_path
from airtally.session import session_settings
from airtally.sources.dataset import read_table
from airtally.sources.store import open_cleaned_store
from airtally.sources.table import ParquetTable
from airtally.streaming.replay import replay_weeks, replay_messages
from airtally.streaming.runner import StreamRun

log = logging.getLogger(__name__)

SAMPLE_SCHEMA = build_schema(
    build_schema(row_no=INT, batch_records=LONG), CLEANED_SCHEMA
)
# If a batch keeps no records, AQE would prune its stage from the plan and lose the observed metrics.
_DISABLE_EMPTY_RELATION_PROPAGATION = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


def _build_counter_conditions() -> dict[str, Column]:
    is_kept = col("kept")
    return {
        "messages": lit(True),
        "accepted": col("accepted"),
        **{record_type: is_kept & is_type(record_type) for record_type in RECORD_TYPES},
        NEEDS_REVIEW: is_kept & (col("rating_status") == NEEDS_REVIEW),
    }


def _sample_batch(cleaned_df: DataFrame, counters: Mapping[str, int]) -> DataFrame:
    """Return up to ``PREVIEW_ROWS`` numbered records per type, with the batch's count for that type."""
    samples_by_type = (
        cleaned_df.where(is_type(name))
        .limit(PREVIEW_ROWS)
        .withColumn("batch_records", lit(counters[name]))
        for name in RECORD_TYPES
    )
    sample_df = reduce(DataFrame.union, samples_by_type)
    return top_n_per_group(
        sample_df, ["record_type"], ["event_ts"], PREVIEW_ROWS, "row_no"
    ).to(SAMPLE_SCHEMA)


def print_sample(sample: DataFrame) -> None:
    """Print a batch's sample, untruncated, as one table per record type."""
    for record_type, record_count in sorted(
        set(sample.select("record_type", "batch_records").collect())
    ):
        print(f"{record_type}: {record_count} cleaned record(s) in this batch")
        type_sample_df = (
            sample.where(is_type(record_type))
            .orderBy("row_no")
            .select(CLEANED_SCHEMA.names)
        )
        type_sample_df.show(PREVIEW_ROWS, truncate=False)


def start_mediation(
    messages: DataFrame,
    store_path: str,
    run: StreamRun,
    cutoff: date | None = None,
    rules: NetworkRules = DEFAULT_RULES,
    show: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Decode, clean and append a stream of messages to the store, each exactly once.

    Without a ``cutoff``, records dated before the day of their batch are dropped. Each batch's counters
    are collected during the write, logged, and committed together with its files.
    Spark's file sink is not used because it would hide files that batch jobs add to the same store.

    The ``show`` callback, such as ``print_sample``, receives a sample of each batch in ``SAMPLE_SCHEMA``,
    valid only during the call. It is read from the staged files, so the source is still read only once.
    """
    store = open_cleaned_store(messages.sparkSession, store_path)
    store.recover()
    count_exprs = [
        count_if(condition).alias(name)
        for name, condition in _build_counter_conditions().items()
    ]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if store.needs(batch_id):
            observation = Observation()
            with session_settings(
                batch_df.sparkSession, _DISABLE_EMPTY_RELATION_PROPAGATION
            ):
                staging_dir = store.stage(
                    batch_df.observe(observation, *count_exprs).where("kept")
                )
            counters = observation.get | {
                "missing_files": len(run.missing_files(store.spark, batch_id))
            }
            if show:
                with cached(
                    _sample_batch(store.read_folder(staging_dir), counters)
                ) as sample:
                    show(sample)
            store.commit(staging_dir, change_id=batch_id, counters=counters)
            log.info("Batch %s: %s", batch_id, counters)

    flagged_df = mediate_with_flags(
        decode_messages(messages.select("msg_value")), cutoff, rules
    )
    return run.for_each_batch(flagged_df.drop("msg_value"), process_batch)


def read_intake_totals(store: ParquetTable) -> DataFrame:
    """Sum the counters of all batches streamed into a store, returning one row per ``metric``."""
    sum_exprs = [
        sum_or_zero(col("counters")[name]).alias(name)
        for name in _build_counter_conditions()
    ]
    return store.counters().agg(*sum_exprs).unpivot([], None, "metric", "records")


def _mediate_archive(spark: SparkSession, data_dir: str, cutoff: date) -> ParquetTable:
    path = new_scratch_path(spark, "cleaned")
    replay_messages(
        spark, data_dir, lambda stream, run: start_mediation(stream, path, run, cutoff)
    )
    return open_cleaned_store(spark, path)


def mediate_stream(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Replay the dataset's messages into a new cleaned store and return its records."""
    return _mediate_archive(spark, data_dir, cutoff).read()


def stream_intake_counts(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Replay the dataset's messages and return counts of messages read, records accepted and records stored."""
    return read_intake_totals(_mediate_archive(spark, data_dir, cutoff))


def stream_batch_samples(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Mediate the dataset's messages in weekly batches and return all the samples printed."""
    store_path = new_scratch_path(spark, "cleaned")
    pending_samples = []
    samples_table = ParquetTable(
        spark,
        new_scratch_path(spark, "shown"),
        build_schema(build_schema(batch_week=DATE), SAMPLE_SCHEMA),
    )

    def show(sample: DataFrame) -> None:
        pending_samples.append(materialize(sample, "sample"))
        print_sample(pending_samples[-1])

    def start_query(stream: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_mediation(stream, store_path, run, cutoff, show=show)

    for week in replay_weeks(read_table(spark, data_dir, "cdr_messages"), start_query):
        samples_table.append(pending_samples.pop().withColumn("batch_week", lit(week)))
    return samples_table.read()
