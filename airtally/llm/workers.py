"""Helpers for running Python on executors over Arrow slices of bounded size."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 18
ROW_OVERHEAD_BYTES = 64

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]


def _register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each at most ``slice_bytes`` plus one value."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a string or binary column. It must return one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    _register_pickle_by_value()
    return arrow_udf(apply, return_type)(values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition."""
    _register_pickle_by_value()
    return df.mapInArrow(func, schema)


def cache_per_worker(
    spark: SparkSession, data: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a getter that computes ``factory(data)`` once per worker process."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build
