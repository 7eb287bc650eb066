"""Running totals stored as appends, so that write cost scales with batch size and not table size."""

import posixpath
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from airtally.sources.table import ParquetTable

FOLD_AT_WRITES = 16


def _group_files_by_write_id(file_sizes: Mapping[str, int]) -> list[dict[str, int]]:
    """Group files by the write ID that Spark puts in their names, smallest total size first."""
    files_by_write_id = {}
    for file, size in file_sizes.items():
        write_id = re.sub(r"^part-\d+-|[.-]c\d{3}\..*$", "", posixpath.basename(file))
        files_by_write_id.setdefault(write_id, {})[file] = size
    return sorted(files_by_write_id.values(), key=lambda files: sum(files.values()))


class Journal:
    """A merge-on-read table in which ``combine`` aggregates the entries for each key into one row.

    ``combine`` must be commutative and associative, like sum and max. Writes are compacted once there
    are enough of them and the smaller ones add up to the size of the largest, so each entry is rewritten
    a logarithmic number of times. Other Parquet readers see one row per key only after ``fold``.
    """

    def __init__(
        self, entries: ParquetTable, combine: Callable[[DataFrame], DataFrame]
    ):
        self.entries = entries
        self.combine = combine

    def read(self) -> DataFrame:
        """Return one aggregated row per key."""
        return self.combine(self.entries.read()).to(self.entries.schema)

    def add(self, df: DataFrame, change_id: str | None = None) -> list[str]:
        """Append entries and return the affected partitions. Idempotent per ``change_id``."""
        if not self.entries.needs(change_id):
            return []
        staged = self.entries.stage(df)
        affected_partitions = self.entries.partitions(staged)
        self.entries.commit(staged, change_id=change_id)
        self._fold_writes(
            [
                write
                for partition in affected_partitions
                for write in self._due(partition)
            ]
        )
        return affected_partitions

    def is_folded(self, partition: str) -> bool:
        """Return whether a partition is fully compacted, which guarantees one entry per key."""
        return len(_group_files_by_write_id(self.entries.file_sizes(partition))) <= 1

    def fold(self, partitions: Iterable[str] | None = None) -> None:
        """Compact the given partitions (all by default) to one entry per key."""
        self.entries.recover()
        selected = self.entries.partitions() if partitions is None else partitions
        self._fold_writes(
            [
                self.entries.file_sizes(name)
                for name in selected
                if not self.is_folded(name)
            ]
        )

    def _due(self, partition: str) -> list[dict[str, int]]:
        writes = _group_files_by_write_id(self.entries.file_sizes(partition))
        sizes = [sum(files.values()) for files in writes]
        eligible_counts = [
            n
            for n, total in enumerate(accumulate(sizes), 1)
            if total >= 2 * sizes[n - 1]
        ]
        write_count = max(eligible_counts, default=0)
        return writes[:write_count] if write_count >= FOLD_AT_WRITES else []

    def _fold_writes(self, writes: list[dict[str, int]]) -> None:
        if files := [file for write in writes for file in write]:
            self.entries.commit(
                self.entries.stage(self.combine(self.entries.read_files(files))), files
            )
