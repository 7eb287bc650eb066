"""Plain Parquet tables that support safe updates without a table format.

Spark's overwrite modes delete old files before the new ones are in place, and cannot read what they
overwrite. Here Spark first writes the new files to a staging directory. A manifest then records the
files to add and remove, and the files are renamed. A change with a manifest is always completed, by
the next writer if necessary; one without has not modified the table. Replaced files are retained under
``_changes/replaced`` for auditing and rollback. Concurrent writers are not supported.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct
from pyspark.sql.types import MapType, StructType

from airtally.operators.skew import join_lookup
from airtally.schemas import DATE, LONG, STRING, build_schema
from airtally.session import session_settings
from airtally.sources.folder import Folder, is_visible

_STAGED_DIR = "_changes/staged"
_PENDING_DIR = "_changes/pending"
_APPLIED_DIR = "_changes/applied"
_REPLACED_DIR = "_changes/replaced"
_COUNTERS_SCHEMA = build_schema(change_id=STRING, counters=MapType(STRING, LONG))
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# On a local disk, listing thousands of directories on the driver is faster than starting a Spark job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"
}
# AQE splits large date partitions across tasks. For small ones, file count drives the cost, not size.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


class PartitionLayoutError(ValueError):
    """Raised when a directory's partition layout does not match the table's partition columns."""


@dataclass(frozen=True)
class _Change:
    change_id: str
    staged: str
    replaces: Sequence[str]
    counters: Mapping[str, int]


def _manifest_file_name(change_id: str) -> str:
    return f"change-{quote(change_id, safe='')}.json"


class ParquetTable:
    """A directory of Parquet files with a declared schema, readable by any Parquet reader.

    Every change can be given a ``change_id``. A change whose id has already been applied is skipped,
    which makes writes idempotent for replayed micro-batches and duplicate deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read the current rows, treating an interrupted rewrite as if it had completed.

        Appended rows become visible file by file, so it is safe to read while a stream is appending.
        """
        self._check_layout()
        pending_rewrites = [change for change in self._pending() if change.replaces]
        if not pending_rewrites:
            return self.read_folder("") if self.folder.exists() else self._empty()
        replaced_files = {
            file for change in pending_rewrites for file in change.replaces
        }
        df = self.read_files(
            [file for file in self._files_in("") if file not in replaced_files]
        )
        for change in pending_rewrites:
            df = df.union(self.read_folder(change.staged))
        return df

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append ``df`` to the table."""
        if self.needs(change_id):
            self.commit(self.stage(df), change_id=change_id)

    def replace_where(
        self, condition: Column, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Replace the existing rows that match ``condition`` with ``df``."""
        self.rewrite(
            lambda existing_df: existing_df.where(condition),
            lambda existing_df: existing_df.where(~condition.eqNullSafe(True)).union(
                self._conform(df)
            ),
            change_id,
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.recover()
        staging_dir = self.stage(df)
        self.commit(
            staging_dir,
            [
                file
                for name in self.partitions(staging_dir)
                for file in self.file_sizes(name)
            ],
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], change_id: str | None = None
    ) -> None:
        """Insert ``df``, replacing all existing rows with the same keys. Key matching is null-safe."""
        df = self._conform(df)
        self.merge(
            df,
            keys,
            lambda existing_df: _null_safe_join(existing_df, df, keys, "anti").union(
                df
            ),
            change_id,
        )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the files that share a key with ``updates_df`` by applying ``merge_fn`` to their rows."""

        def filter_affected(existing_df: DataFrame) -> DataFrame:
            for name in set(self.partition_by) & set(keys):
                partition_values = updates_df.agg(collect_set(name)).first()[0]
                existing_df = existing_df.where(
                    col(name).isin(partition_values) | col(name).isNull()
                )
            return _null_safe_join(existing_df, updates_df, keys, "semi")

        self.rewrite(filter_affected, merge_fn, change_id)

    def rewrite(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite the files with a row matching ``filter_affected``, applying ``transform`` to all their rows."""
        if not self.needs(change_id):
            return
        files = (
            self.files_of(filter_affected(self.read_located()))
            if self.folder.exists()
            else []
        )
        self.commit(self.stage(transform(self.read_files(files))), files, change_id)

    def needs(self, change_id: str | None) -> bool:
        """Recover interrupted changes, then return whether ``change_id`` still needs to be applied."""
        self.recover()
        return change_id is None or not self.folder.exists(
            f"{_APPLIED_DIR}/{_manifest_file_name(change_id)}"
        )

    def stage(self, df: DataFrame, rebalance: bool = True) -> str:
        """Write ``df`` to a staging directory hidden from readers and return its relative path.

        Date-partitioned data is first rebalanced by the partition columns, unless ``rebalance`` is
        false. Otherwise every task would write a small file to every date partition.
        """
        self._check_layout()
        staging_dir = f"{_STAGED_DIR}/{uuid.uuid4().hex}"
        df, settings = self._conform(df), {}
        if rebalance and any(
            self.schema[name].dataType == DATE for name in self.partition_by
        ):
            df = df.hint("rebalance", *self.partition_by)
            settings = _PARALLEL_WRITE_SETTINGS
        with session_settings(df.sparkSession, settings):
            df.write.partitionBy(*self.partition_by).parquet(
                f"{self.folder.path}/{staging_dir}"
            )
        return staging_dir

    def commit(
        self,
        staging_dir: str,
        replaced_files: Sequence[str] = (),
        change_id: str | None = None,
        counters: Mapping[str, int] | None = None,
    ) -> None:
        """Commit the staged files in place of ``replaced_files``, recording ``counters`` in the manifest."""
        if not all(map(self.folder.exists, replaced_files)):
            raise RuntimeError(
                f"Another writer has rewritten {self.folder.path}; run the job again"
            )
        change = _Change(
            change_id or uuid.uuid4().hex, staging_dir, replaced_files, counters or {}
        )
        self.folder.write_text(f"{staging_dir}/_note", json.dumps(asdict(change)))
        self.folder.move(
            f"{staging_dir}/_note",
            f"{_PENDING_DIR}/{_manifest_file_name(change.change_id)}",
        )
        self._complete(change)

    def recover(self) -> None:
        """Complete any interrupted changes."""
        self._check_layout()
        for change in self._pending():
            self._complete(change)

    def hand_over_old_files(self, target: Folder) -> None:
        """Move replaced files and orphaned staging files out of the table to ``target``."""
        self.recover()
        for subfolder in filter(self.folder.exists, (_REPLACED_DIR, _STAGED_DIR)):
            self.folder.hand_over(subfolder, target, uuid.uuid4().hex)

    def change_count(self) -> int:
        """Return the number of committed changes, both pending and applied."""
        return len(self.folder.sizes(_PENDING_DIR)) + len(
            self.folder.sizes(_APPLIED_DIR)
        )

    def counters(self) -> DataFrame:
        """Return one row per applied change, with its ``change_id`` and ``counters`` map."""
        if not self.folder.exists(_APPLIED_DIR):
            return self._empty(_COUNTERS_SCHEMA)
        return self.spark.read.schema(_COUNTERS_SCHEMA).json(
            f"{self.folder.path}/{_APPLIED_DIR}"
        )

    def partitions(self, subfolder: str = "") -> list[str]:
        """List the partitions that contain files, in the table root or a staging directory."""
        return sorted({posixpath.dirname(file) for file in self._files_in(subfolder)})

    def file_sizes(self, partition: str) -> dict[str, int]:
        """Map each data file in a partition to its size in bytes."""
        sizes = self.folder.sizes(partition)
        return {
            posixpath.join(partition, name): sizes[name]
            for name in filter(is_visible, sizes)
        }

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given data files, with paths relative to the table root."""
        if not files:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        paths = [f"{self.folder.path}/{file}" for file in files]
        return reader.parquet(*paths).select(self._stored_columns())

    def read_folder(self, subfolder: str) -> DataFrame:
        """Read the table root or a staging directory."""
        return self._scan(subfolder).select(self._stored_columns())

    def read_located(self) -> DataFrame:
        """Read the table root, adding each row's source file path (``_file``) and file size (``_size``)."""
        file = col("_metadata.file_path").alias("_file")
        size = col("_metadata.file_size").alias("_size")
        return self._scan("").select(*self._stored_columns(), file, size)

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the distinct source files of ``df``, which must come from ``read_located``."""
        return [
            self._relative(uri) for (uri,) in df.select("_file").distinct().collect()
        ]

    def _check_layout(self) -> None:
        """Validate the partition layout of one file path. Mixed layouts would make the table unreadable."""
        path = ""
        for expected_column in [*self.partition_by, None]:
            if (name := self.folder.any_visible(path)) is None:
                return
            path = posixpath.join(path, name)
            if (name.partition("=")[0] if "=" in name else None) != expected_column:
                expected_layout = "/".join(self.partition_by) or "nothing"
                raise PartitionLayoutError(
                    f"{self.folder.path} holds {path}, but must be partitioned by {expected_layout}"
                )

    def _scan(self, subfolder: str) -> DataFrame:
        # Cap listing parallelism, or Spark would start one task per partition directory.
        settings = {
            _LISTING_PARALLELISM_SETTING: str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with session_settings(
            self.spark,
            settings | (_DRIVER_LISTING_SETTINGS if self.folder.is_local() else {}),
        ):
            return self.spark.read.schema(self.schema).parquet(
                f"{self.folder.path}/{subfolder}"
            )

    def _stored_columns(self) -> list[Column | str]:
        """Return the table's columns, restoring empty strings in string partition columns.

        Spark writes empty partition values as null; string partition values are never null here.
        """
        return [
            (
                coalesce(field.name, lit("")).alias(field.name)
                if field.name in self.partition_by and field.dataType == STRING
                else field.name
            )
            for field in self.schema
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _empty(self, schema: StructType | None = None) -> DataFrame:
        return self.spark.range(1).select().limit(0).to(schema or self.schema)

    def _relative(self, uri: str) -> str:
        return unquote("/".join(uri.split("/")[-1 - len(self.partition_by) :]))

    def _files_in(self, subfolder: str) -> list[str]:
        return [self._relative(uri) for uri in self._scan(subfolder).inputFiles()]

    def _pending(self) -> list[_Change]:
        manifests = (
            self.folder.read_text(f"{_PENDING_DIR}/{name}")
            for name in self.folder.sizes(_PENDING_DIR)
        )
        return [
            _Change(**json.loads(manifest))
            for manifest in manifests
            if manifest is not None
        ]

    def _arrivals(self, staging_dir: str, partition: str = "") -> Iterator[str]:
        """Yield the staged paths to move: whole directories for new partitions, otherwise single files."""
        for name in filter(is_visible, self.folder.sizes(f"{staging_dir}/{partition}")):
            entry = posixpath.join(partition, name)
            if "=" in name and self.folder.exists(entry):
                yield from self._arrivals(staging_dir, entry)
            else:
                yield entry

    def _complete(self, change: _Change) -> None:
        self.folder.move_all(
            {
                f"{change.staged}/{entry}": entry
                for entry in self._arrivals(change.staged)
            }
        )
        self.folder.move_all(
            {file: f"{_REPLACED_DIR}/{file}" for file in change.replaces}
        )
        manifest_name = _manifest_file_name(change.change_id)
        self.folder.move(
            f"{_PENDING_DIR}/{manifest_name}", f"{_APPLIED_DIR}/{manifest_name}"
        )


def _null_safe_join(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join on a struct of the keys, so that null keys compare equal."""
    join_key = struct(*keys)
    update_keys_df = updates_df.select(join_key.alias("_key"))
    return join_lookup(
        existing_df.withColumn("_key", join_key), update_keys_df, ["_key"], how
    ).drop("_key")
