"""Utilities for starting and stopping streaming queries."""

import json
import logging
import signal
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.operators.skew import estimate_size_bytes, get_shuffle_partitions
from airtally.scratch import cached, new_scratch_path
from airtally.session import session_settings
from airtally.sources.folder import Folder, find_missing_files

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]

_BYTES_PER_PARTITION = 8 * 2**20
_POLL_INTERVAL_SEC = 0.1
_QUERY_START_LOCK = threading.Lock()

# State grows with traffic, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For jobs whose output does not wait for the watermark: state eviction can wait for the next data batch.
DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one it
    processes the available data and exits, to be restarted by a scheduler. ``partitions`` defaults
    to the session's shuffle partitions and cannot change once the checkpoint is created. A job that
    requires arrival order splits its backlog into at least ``min_batches`` batches, with a target
    size of ``batch_bytes``; neither setting affects its result.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None
    batch_bytes: int = 16 * 2**30
    min_batches: int = 1

    @classmethod
    def for_archive(cls, archive_df: DataFrame) -> "StreamRun":
        """Create a run with a scratch checkpoint, limiting state partitions based on the archive's size."""
        spark = archive_df.sparkSession
        max_partitions = max(
            spark.sparkContext.defaultParallelism,
            estimate_size_bytes(archive_df) // _BYTES_PER_PARTITION,
        )
        return cls(
            new_scratch_path(spark, "checkpoint"),
            partitions=min(get_shuffle_partitions(spark), max_partitions),
        )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start ``writer``, using ``settings`` as defaults for keys not set on the session."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {**_STATE_STORE_CONF, **(settings or {})}
        # A query copies the session config at startup, so the overrides can be reverted right after.
        with _QUERY_START_LOCK:
            overrides = {
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            }
            if self.partitions:
                overrides["spark.sql.shuffle.partitions"] = str(self.partitions)
            with session_settings(spark, overrides):
                return (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger)
                    .start()
                )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` per micro-batch. An ID repeats only if its batch is replayed."""
        checkpoint_dir = Folder(stream_df.sparkSession, self.checkpoint)

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
            batch_id = f"{query_id}-{batch_number}"
            handler(batch_df, batch_id)
            if missing := self.missing_files(stream_df.sparkSession, batch_id):
                log.warning(
                    "Batch %s: %d file(s) are gone, such as %s",
                    batch_id,
                    len(missing),
                    missing[0],
                )

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return self.start(stream_df.sparkSession, writer, settings)

    def missing_files(self, spark: SparkSession, batch_id: str) -> list[str]:
        """Return a batch's checkpointed source files that no longer exist. Empty for topic sources."""
        checkpoint_dir = Folder(spark, self.checkpoint)
        offset = json.loads(
            checkpoint_dir.read_text(
                f"offsets/{batch_id.rpartition('-')[2]}"
            ).splitlines()[-1]
        )
        if not isinstance(offset, dict) or not isinstance(
            log_offset := offset.get("logOffset"), int
        ):
            return []
        log_path = next(
            filter(
                checkpoint_dir.exists,
                (f"sources/0/{log_offset}", f"sources/0/{log_offset}.compact"),
            )
        )
        entries = map(json.loads, checkpoint_dir.read_text(log_path).splitlines()[1:])
        return find_missing_files(
            spark,
            (
                unquote(entry["path"])
                for entry in entries
                if entry["batchId"] == log_offset
            ),
        )


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so that each batch is fully materialized and cached, and empty batches are skipped.

    Stateful operators commit their state only when their output is consumed, so a replayed batch
    must be computed even if the target table no longer needs it.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return process_cached_batch


def await_termination(query: StreamingQuery) -> None:
    """Block until a query terminates, and raise its error if it failed."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_until_interrupted(query: StreamingQuery) -> None:
    """Block the main thread until the query terminates or SIGINT or SIGTERM arrives, then stop the query.

    The in-flight batch is allowed to finish. A second signal interrupts it, and the next run replays it.
    """
    received_signals = []
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress["batchId"] if progress else None

    try:
        while not received_signals:
            if query.awaitTermination(_POLL_INTERVAL_SEC):
                return
        last_batch_id = get_last_batch_id()
        while (
            len(received_signals) == 1
            and query.status["isTriggerActive"]
            and get_last_batch_id() == last_batch_id
        ):
            if query.awaitTermination(_POLL_INTERVAL_SEC):
                return
    finally:
        query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
