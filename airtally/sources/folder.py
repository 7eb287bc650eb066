"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MOVES_PER_THREAD = 64
_MAX_THREADS = 32


def is_visible(name: str) -> bool:
    """Return whether Spark treats a file or directory with this name as data."""
    return not name.startswith(("_", "."))


def find_missing_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the ``paths`` that do not exist. Expects full paths."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return [
        path
        for path in paths
        if not (file := hadoop_path(path)).getFileSystem(hadoop_conf).exists(file)
    ]


class Folder:
    """A directory whose entries are accessed by relative path. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._at(relative_path))

    def is_local(self) -> bool:
        """Return whether this directory is on a locally mounted file system (the ``file`` scheme)."""
        return self._fs.getUri().getScheme() == "file"

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        base_uri, other_uri = (
            f"{folder._fs.makeQualified(folder._at(''))}/" for folder in (self, other)
        )
        return other_uri.startswith(base_uri)

    def any_visible(self, relative_path: str) -> str | None:
        """Return the name of one visible entry in a subdirectory, if any, without a full listing."""
        if self.exists(relative_path):
            entries = self._fs.listStatusIterator(self._at(relative_path))
            while entries.hasNext():
                if is_visible(name := entries.next().getPath().getName()):
                    return name
        return None

    def sizes(self, relative_path: str) -> dict[str, int]:
        """Map a subdirectory's entry names to their sizes in bytes; empty if it does not exist."""
        if not self.exists(relative_path):
            return {}
        entries = self._fs.listStatus(self._at(relative_path))
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def move(self, source: str, target: str) -> None:
        """Rename an entry, creating the parent directories of ``target``."""
        self.hand_over(source, self, target)

    def hand_over(self, source: str, target_folder: "Folder", target: str) -> None:
        """Like ``move``, but with ``target`` relative to ``target_folder`` on the same file system."""
        destination = target_folder._at(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(
                f"Could not move {self.path}/{source} to {target_folder.path}/{target}"
            )

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Move each source that still exists to its target, in parallel for large batches."""

        def move_if_present(source: str) -> None:
            if self.exists(source):
                self.move(source, targets[source])

        num_threads = min(_MAX_THREADS, len(targets) // _MOVES_PER_THREAD)
        if num_threads > 1:
            with ThreadPoolExecutor(num_threads) as pool:
                list(pool.map(move_if_present, targets))
        else:
            for source in targets:
                move_if_present(source)

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file, raising if it already exists."""
        stream = self._fs.create(self._at(relative_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, relative_path: str) -> str | None:
        """Read a small text file, or return ``None`` if it is missing or was just removed."""
        try:
            stream = self._fs.open(self._at(relative_path))
        except Py4JJavaError:
            if self.exists(relative_path):
                raise
            return None
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
