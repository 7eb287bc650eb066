"""Deliver records to a job in arrival order, regardless of how the source batches them.

Sources split a backlog by file or by offset, so one batch may hold a week of one topic partition and the
next the same week of another. A watermark would then drop the second, and "first" would be undefined.
To avoid this, the whole backlog is first decoded into a queue of narrow Parquet files in the checkpoint
directory. The job reads that queue one arrival-time range at a time.
"""

import logging
import math
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    percentile_approx,
    size,
    timestamp_seconds,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.schemas import INT, build_schema
from airtally.sources.folder import Folder, is_visible
from airtally.sources.table import ParquetTable
from airtally.streaming.runner import StreamRun, await_termination

log = logging.getLogger(__name__)

JobStarter = Callable[[DataFrame, StreamRun], StreamingQuery]

# The ``turn`` partition for rows that are ingested but not yet split by arrival time.
_UNSPLIT = 0


class LateArrivalError(RuntimeError):
    """Raised when records arrive behind a job's watermark and are dropped from its output."""


class BatchQueue:
    """Run a job on the ``waiting`` table, processing one ``turn`` partition per micro-batch."""

    def __init__(
        self, spark: SparkSession, schema: StructType, run: StreamRun, start: JobStarter
    ):
        self._folder = Folder(spark, f"{run.checkpoint}/queue")
        schema = schema.toNullable()
        path = self._folder.path
        self.waiting = ParquetTable(
            spark, f"{path}/waiting", build_schema(schema, turn=INT), ["turn"]
        )
        polling_run = replace(run, interval="1 second" if run.interval else "0 seconds")
        self.job = start(
            spark.readStream.schema(schema).parquet(f"{path}/inbox/*"), polling_run
        )

    def turns(self) -> list[int]:
        """Return the pending batch numbers (``turn`` values) in ascending order."""
        self.waiting.recover()
        partitions = filter(
            self.waiting.folder.any_visible,
            filter(is_visible, self.waiting.folder.sizes("")),
        )
        return sorted(int(partition.removeprefix("turn=")) for partition in partitions)

    def work_off(self, batch_number: int) -> None:
        """Move a whole batch into the job's inbox at once and block until it is processed."""
        previous_batches = self._folder.sizes("inbox")
        self._folder.move(f"waiting/turn={batch_number}", f"inbox/{uuid.uuid4().hex}")
        self.drain()
        if self.job.isActive:
            self._folder.move_all(
                {f"inbox/{name}": f"done/{name}" for name in previous_batches}
            )

    def drain(self) -> None:
        """Block until the job is idle. Raise ``LateArrivalError`` if its watermark dropped rows."""
        # The first call may return based on an inbox listing that started before the last move.
        self.job.processAllAvailable()
        self.job.processAllAvailable()
        operators = (
            operator
            for progress in self.job.recentProgress
            for operator in progress.stateOperators
        )
        if dropped := sum(operator.numRowsDroppedByWatermark for operator in operators):
            raise LateArrivalError(
                f"{dropped} rows were left out because later arrivals had been processed before them. "
                f"They are kept under {self._folder.path}; a restart goes on without them"
            )


class OrderedQuery:
    """Run a job on the ``records`` stream with micro-batches ordered by arrival time.

    Ordering is guaranteed across all data available when a trigger fires. Rows with a null ``received_ts``
    come first. The source is read once, however many branches the job has. The job and its ingestion
    query are awaited and stopped together, like a single ``StreamingQuery``.
    """

    def __init__(self, records: DataFrame, run: StreamRun, start: JobStarter):
        self._records, self._run = records, run
        self._queue = BatchQueue(records.sparkSession, records.schema, run, start)
        self._busy = self._queue.job
        self._stopping = threading.Event()
        pool = ThreadPoolExecutor(1)
        self._outcome = pool.submit(self._work)
        pool.shutdown(wait=False)

    def __getattr__(self, name: str):
        """Delegate attributes such as status and progress to the query that is currently processing."""
        return getattr(self._busy, name)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Return whether the run terminated within ``timeout`` seconds. Re-raise its error if it failed."""
        terminated = bool(wait([self._outcome], timeout).done)
        if terminated:
            self._outcome.result()
        return terminated

    def stop(self) -> None:
        """Stop both queries. An interrupted batch is replayed by the next run."""
        self._stopping.set()
        self._busy.stop()
        wait([self._outcome])

    def _work(self) -> None:
        try:
            self._queue.drain()
            self._work_off(
                [number for number in self._queue.turns() if number != _UNSPLIT]
            )
            while self._take_in():
                self._cut_into_periods()
                self._work_off(self._queue.turns())
                if not self._run.interval or self._stopping.wait(self._pause_sec()):
                    return
        finally:
            self._queue.job.stop()

    def _pause_sec(self) -> float:
        interval_end = timestamp_seconds(lit(0)) + lit(self._run.interval).cast(
            "interval"
        )
        return (
            self._records.sparkSession.range(1)
            .select(unix_millis(interval_end) / 1000)
            .first()[0]
        )

    def _take_in(self) -> bool:
        """Enqueue all available source data. Return False if stopped, since unread rows may be older."""
        if not self._stopping.is_set():
            incoming_df = self._records.withColumn("turn", lit(_UNSPLIT))
            ingestion_run = StreamRun(f"{self._run.checkpoint}/intake")
            self._busy = ingestion_run.for_each_batch(
                incoming_df, self._queue.waiting.append
            )
            await_termination(self._busy)
            self._busy = self._queue.job
        return not self._stopping.is_set()

    def _cut_into_periods(self) -> None:
        """Split a backlog that needs multiple batches into arrival-time ranges with similar row counts."""
        pending_table = self._queue.waiting
        file_sizes = pending_table.file_sizes(f"turn={_UNSPLIT}")
        num_batches = max(
            self._run.min_batches,
            math.ceil(sum(file_sizes.values()) / self._run.batch_bytes),
        )
        if num_batches > 1 and file_sizes:
            backlog_df = pending_table.read_files(list(file_sizes))
            arrival_micros = unix_micros("received_ts")
            quantiles = [index / num_batches for index in range(1, num_batches)]
            upper_bounds = lit(
                backlog_df.agg(percentile_approx(arrival_micros, quantiles)).first()[0]
                or [0]
            )
            batch_number = 1 + size(
                F.filter(upper_bounds, lambda bound: bound < arrival_micros)
            )
            batched_df = backlog_df.withColumn("turn", batch_number).hint(
                "rebalance", "turn"
            )
            pending_table.commit(pending_table.stage(batched_df), list(file_sizes))
            log.info("Working off a backlog in %d periods", num_batches)

    def _work_off(self, batch_numbers: list[int]) -> None:
        for batch_number in batch_numbers:
            if not self._queue.job.isActive:
                self._stopping.set()
            if not self._stopping.is_set():
                self._queue.work_off(batch_number)
