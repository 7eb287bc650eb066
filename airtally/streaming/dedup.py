"""Streaming mediation that deduplicates by record id, so resent records are not billed twice."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from airtally.config import FEED_START
from airtally.operators.mediation import mediate
from airtally.operators.messages import decode_messages
from airtally.schemas import CLEANED_SCHEMA, LONG, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.table import ParquetTable
from airtally.streaming.ordering import OrderedQuery
from airtally.streaming.replay import replay_messages
from airtally.streaming.runner import StreamRun, with_cached_batch

DEDUPLICATED_SCHEMA = build_schema(build_schema(message_id=LONG), CLEANED_SCHEMA)


def first_copy_store(spark: SparkSession, path: str) -> ParquetTable:
    """Open the deduplicated store, which holds cleaned records with their source ``message_id``."""
    return ParquetTable(spark, path, DEDUPLICATED_SCHEMA, ["record_type"])


def start_dedup(
    messages: DataFrame, store_path: str, run: StreamRun, cutoff: date | None = None
) -> OrderedQuery:
    """Store the first valid message for each record id, however late its duplicates arrive.

    Messages are ordered by ``received_ts``, then ``message_id``. All records with a null id are kept.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all rows for an id to
    one task. The state here is a count per id instead, which Spark pre-aggregates before the shuffle. An
    id is new exactly when its cumulative count equals its count in the current batch.
    """
    store = first_copy_store(messages.sparkSession, store_path)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        arrival_order = when(col("ever").isNull(), struct("received_ts", "message_id"))
        deduplicated_df = (
            batch_df.dropna(subset="record_id")
            .groupBy("record_id")
            .agg(
                min_by(struct(*DEDUPLICATED_SCHEMA.names), arrival_order).alias(
                    "first"
                ),
                (count(arrival_order) == F.max("ever")).alias("is_new"),
            )
            .where("is_new")
            .select("first.*")
        )
        null_id_df = batch_df.where(col("record_id").isNull()).select(
            DEDUPLICATED_SCHEMA.names
        )
        store.append(deduplicated_df.union(null_id_df), batch_id)

    def start_query(records_df: DataFrame, query_run: StreamRun) -> StreamingQuery:
        counts_df = (
            records_df.dropna(subset="record_id")
            .groupBy("record_id")
            .agg(count("*").alias("ever"))
        )
        combined_df = records_df.unionByName(counts_df, allowMissingColumns=True)
        return query_run.for_each_batch(
            combined_df, with_cached_batch(process_batch), "update"
        )

    cleaned_df = mediate(decode_messages(messages), cutoff).select(
        "received_ts", *DEDUPLICATED_SCHEMA.names
    )
    return OrderedQuery(cleaned_df, run, start_query)


def stream_dedup_cdrs(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START, batches: int = 1
) -> DataFrame:
    """Mediate the dataset's messages in arrival order and return the records deduplicated by record id."""
    path = new_scratch_path(spark, "first-copies")
    replay_messages(
        spark,
        data_dir,
        lambda stream, run: start_dedup(stream, path, run, cutoff),
        batches,
    )
    return first_copy_store(spark, path).read()
