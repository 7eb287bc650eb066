"""Compact the small files produced by continuous appends into fewer, larger files."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, pmod, xxhash64

from airtally.functions.utc import utc_month
from airtally.operators.skew import join_lookup, get_shuffle_partitions
from airtally.scratch import materialize
from airtally.sources.store import CleanedStore

TARGET_FILE_BYTES = 128 * 2**20


class ControlTotalsError(RuntimeError):
    """Raised when the control totals of rewritten files do not match those of the original files."""


def _compute_control_totals(df: DataFrame) -> Row:
    """Compute the row count and a sum of row hashes to detect lost, duplicated or modified rows."""
    row_hash = xxhash64(*df.columns).cast("decimal(20,0)")
    return df.agg(
        count("*").alias("records"), F.sum(row_hash).alias("checksum")
    ).first()


def _plan_merges(
    store: CleanedStore, small_file_rows: DataFrame, target_file_bytes: int
) -> DataFrame:
    """Return each small ``_file`` with its ``_size`` and merge ``_task``, skipping single-file groups."""
    size = col("_size")
    files = small_file_rows.select(*store.partition_by, "_file", size)
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy(*store.partition_by).orderBy("_file"))
        - size
    )
    # Use consecutive task ids within a partition so that no two output files are combined into one.
    task_id = pmod(F.hash(*store.partition_by), lit(1 << 30)) + floor(
        preceding_bytes / target_file_bytes
    )
    files_per_task = count("*").over(Window.partitionBy(*store.partition_by, "_task"))
    assignments = (
        files.distinct()
        .withColumn("_task", task_id.cast("int"))
        .withColumn("together", files_per_task)
    )
    return materialize(
        assignments.where(col("together") > 1).select("_file", size, "_task"), "merges"
    )


def compact(store: CleanedStore, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Apply pending corrections and merge each partition's small files to about ``target_file_bytes``.

    Files at or above 75% of the target size are not merged. The old files are replaced only after
    the new ones have been read back and their control totals match.
    """
    if target_file_bytes <= 0:
        raise ValueError("The target file size must be positive")
    store.recover()
    store.fold_corrections()
    small_file_rows = store.read_located().where(
        col("_size") < 0.75 * target_file_bytes
    )
    merge_plan = _plan_merges(store, small_file_rows, target_file_bytes)
    bytes_to_merge = merge_plan.agg(F.sum("_size")).first()[0]
    if not bytes_to_merge:
        return
    rows_to_merge = join_lookup(small_file_rows, merge_plan.drop("_size"), ["_file"])
    num_tasks = max(
        get_shuffle_partitions(store.spark), bytes_to_merge // target_file_bytes + 1
    )
    staged = store.stage(
        rows_to_merge.repartitionById(num_tasks, "_task"), rebalance=False
    )
    expected = _compute_control_totals(rows_to_merge.select(store.schema.names))
    actual = _compute_control_totals(store.read_folder(staged))
    if actual != expected:
        raise ControlTotalsError(
            f"Expected {expected} but wrote {actual}; no file was merged"
        )
    store.commit(staged, store.files_of(merge_plan))


def compact_with_report(
    store: CleanedStore, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a cleaned store and return control totals and file counts per record type and month."""
    keys = ["record_type", "usage_month"]

    def read_with_usage_month() -> DataFrame:
        return store.read_located().withColumn("usage_month", utc_month())

    def count_files(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy(keys).agg(count_distinct("_file").alias(output_column))

    store.recover()
    store.fold_corrections()
    files_before = materialize(
        count_files(read_with_usage_month(), "files_before"), "file-counts"
    )
    compact(store, target_file_bytes)
    compacted = read_with_usage_month()
    totals = compacted.groupBy(keys).agg(
        count("*").alias("records"),
        count_distinct("record_id").alias("record_ids"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return totals.join(files_before, keys).join(
        count_files(compacted, "files_after"), keys
    )
