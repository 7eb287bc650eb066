"""Jobs that decode archived messages, quarantine rejects and publish records as messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from airtally.config import FEED_START
from airtally.operators.mediation import rejection_reason
from airtally.operators.messages import decode_messages, encode_records
from airtally.schemas import TIMESTAMP, LONG, RECORD_SCHEMA, STRING, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.channels import Channel, MessageFolder
from airtally.sources.dataset import open_message_archive, read_table
from airtally.sources.table import ParquetTable
from airtally.streaming.runner import StreamRun, await_termination

QUARANTINE_SCHEMA = build_schema(
    message_id=LONG,
    received_ts=TIMESTAMP,
    record_id=STRING,
    reason=STRING,
    msg_value=STRING,
)


def decode_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archived message into a typed raw record, without filtering or cleaning."""
    decoded = decode_messages(read_table(spark, data_dir, "cdr_messages"))
    return decoded.select("message_id", *RECORD_SCHEMA.names)


def quarantine(
    spark: SparkSession, source: Channel, path: str, cutoff: date | None = None
) -> DataFrame:
    """Append messages rejected by mediation to the table at ``path`` and return its contents.

    The table is partitioned by ``reason`` and retains the original payload, so messages rejected
    for a given reason can be inspected and replayed once the cause is fixed. The table has its own
    checkpoint, so each run processes only messages received since the previous run.
    """
    decoded = decode_messages(source.read_stream(spark))
    reason = when(~col("decodable"), "undecodable").otherwise(rejection_reason(cutoff))
    rejects = (
        decoded.withColumn("reason", reason)
        .dropna(subset="reason")
        .select(QUARANTINE_SCHEMA.names)
    )
    table = ParquetTable(spark, path, QUARANTINE_SCHEMA, ["reason"])
    await_termination(
        StreamRun(f"{table.folder.path}/_checkpoint").for_each_batch(
            rejects, table.append
        )
    )
    return table.read()


def quarantine_rejects(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Quarantine and return the dataset's rejected messages, each with its first failed check."""
    return quarantine(
        spark,
        open_message_archive(data_dir),
        new_scratch_path(spark, "quarantine"),
        cutoff,
    )


def _encode_messages(records: DataFrame, key: str) -> DataFrame:
    return encode_records(
        records, key, keep=[name for name in records.columns if name == "received_ts"]
    )


def publish(records: DataFrame, sink: Channel, key: str = "record_id") -> None:
    """Publish a batch of records as JSON messages keyed by the ``key`` column.

    Blocks until every message is delivered and raises if any delivery fails. A Parquet sink also
    retains ``received_ts``, which the streaming jobs use to detect late records.
    """
    sink.write(_encode_messages(records, key))


def start_publishing(
    records: DataFrame, sink: Channel, run: StreamRun, key: str = "record_id"
) -> StreamingQuery:
    """Start the streaming equivalent of ``publish``. A failed delivery fails the query."""
    return run.start(
        records.sparkSession, sink.stream_writer(_encode_messages(records, key))
    )


def publish_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset's raw records to a new message folder and read the messages back."""
    sink = MessageFolder(new_scratch_path(spark, "messages"))
    publish(read_table(spark, data_dir, "raw_cdrs"), sink)
    return sink.read(spark).select("msg_key", "msg_value")
