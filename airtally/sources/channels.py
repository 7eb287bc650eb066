"""Message sources and sinks: a Kafka topic or a directory of message files.

Both channel types read rows of ``schemas.MESSAGE_SCHEMA`` and write rows with ``msg_key`` and
``msg_value``, so jobs can use them interchangeably.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from airtally.schemas import MESSAGE_SCHEMA

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka-0-10`` package must be on the classpath.

    A job without a checkpoint starts at ``starting_offsets``: "earliest", "latest" or JSON offsets.
    """

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    max_messages_per_batch: int = 50_000_000
    max_messages_per_task: int = 250_000

    def source_options(self) -> dict[str, str]:
        """Return reader options that skip lost offsets and split large partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.max_messages_per_task),
        }

    def sink_options(self) -> dict[str, str]:
        """Return writer options. A task fails unless all in-sync replicas acknowledge its messages."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. A checkpoint takes precedence over ``starting_offsets``."""
        reader = spark.readStream.format("kafka").options(
            startingOffsets=self.starting_offsets,
            maxOffsetsPerTrigger=self.max_messages_per_batch,
            **self.source_options(),
        )
        return from_kafka_rows(reader.load())

    def write(self, messages: DataFrame) -> None:
        """Publish all messages with at-least-once delivery, raising on failure."""
        to_kafka_rows(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that publishes messages to the topic."""
        return (
            to_kafka_rows(messages)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages, deriving the message ID from the offset and partition."""
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to key/value rows for Spark's Kafka sink."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


@dataclass(frozen=True)
class MessageFolder:
    """A directory of message files. Message columns missing from the files are read as null.

    The ``file_format`` is ``parquet``, or ``text`` for one message value per line.
    """

    path: str
    file_format: str = "parquet"
    max_bytes_per_batch: int = 16 * 2**30

    def __post_init__(self):
        if self.file_format not in ("parquet", "text"):
            raise ValueError(
                f"Message files are parquet or text, not {self.file_format}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the directory as a batch."""
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as files arrive. Files that expire unread are skipped, like lost offsets."""
        options = {
            "maxBytesPerTrigger": self.max_bytes_per_batch,
            "ignoreMissingFiles": True,
        }
        return self._load(spark.readStream.options(**options))

    def write(self, messages: DataFrame) -> None:
        """Append all messages to the directory, raising on failure."""
        self._payload(messages).write.save(self.path, self.file_format, mode="append")

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer. It needs a dedicated output directory."""
        return (
            self._payload(messages)
            .writeStream.format(self.file_format)
            .options(path=self.path)
        )

    def _load(self, reader) -> DataFrame:
        if self.file_format == "text":
            return reader.text(self.path).toDF("msg_value").to(MESSAGE_SCHEMA)
        return reader.schema(MESSAGE_SCHEMA).parquet(self.path)

    def _payload(self, messages: DataFrame) -> DataFrame:
        if self.file_format == "text":
            return messages.select("msg_value")
        return messages.select(
            [name for name in MESSAGE_SCHEMA.names if name in messages.columns]
        )


Channel = KafkaTopic | MessageFolder


def open_channel(
    address: str, file_format: str = "parquet", starting_offsets: str = "earliest"
) -> Channel:
    """Return the channel for ``kafka://host:port[,host:port]/topic`` or a directory path."""
    if not address.startswith(_KAFKA_SCHEME):
        return MessageFolder(address, file_format)
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaTopic(servers, topic, starting_offsets)
