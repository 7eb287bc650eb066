"""Fault injection helpers that simulate job crashes and task failures."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtally.sources.folder import Folder


@contextmanager
def stopping_after(moves: int) -> Iterator[None]:
    """Allow ``moves`` file renames, fail the next one, and assert that the block raises that error."""
    original_move = Folder.hand_over
    move_counter = count()

    def move_or_fail(
        source_folder: Folder, source: str, target_folder: Folder, target: str
    ) -> None:
        if next(move_counter) == moves:
            raise OSError("stopped by the test")
        original_move(source_folder, source, target_folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "hand_over", move_or_fail)
        yield


@contextmanager
def killing_tasks(spark: SparkSession, one_in: int = 3) -> Iterator[None]:
    """Kill every ``one_in``-th task attempt if it is still running, forcing Spark to retry it."""
    spark_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    get_next_task_id = spark_context.taskScheduler().nextTaskId

    def kill_tasks() -> int:
        n_killed, next_id = 0, get_next_task_id()
        while not stop_event.wait(0.05):
            started_ids = range(next_id, next_id := get_next_task_id())
            ids_to_kill = (task_id for task_id in started_ids if task_id % one_in == 0)
            n_killed += sum(
                spark_context.killTaskAttempt(task_id, False, "killed by the test")
                for task_id in ids_to_kill
            )
        return n_killed

    with ThreadPoolExecutor(1) as pool:
        kill_future = pool.submit(kill_tasks)
        try:
            yield
        finally:
            stop_event.set()
    assert kill_future.result() > 0


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
