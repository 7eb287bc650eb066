"""Running aggregates over a group's preceding rows, without sorting a hot key in a single task.

Non-skewed groups use a plain window. Rows with hot keys are range-partitioned into consecutive
slices instead. Each slice is windowed separately, then combined with the aggregate of earlier slices.
Without keys the whole table is one group, which is always sliced.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from airtally.operators.groups import null_safe_join
from airtally.operators.skew import build_hot_key_filter, get_shuffle_partitions
from airtally.scratch import cached, materialize


@dataclass(frozen=True)
class _RunningAggregate:
    """Functions to aggregate an ordered window, aggregate a slice, and merge consecutive partial results."""

    in_order: Callable[[str], Column]
    of_slice: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(
    in_order=F.sum,
    of_slice=F.sum,
    combine=lambda earlier, later: coalesce(earlier + later, earlier, later),
)
_LAST = _RunningAggregate(
    in_order=lambda col_name: last(col_name, ignorenulls=True),
    of_slice=lambda col_name: max_by(
        col_name, when(col(col_name).isNotNull(), col("_position"))
    ),
    combine=lambda earlier, later: coalesce(later, earlier),
)


def with_preceding_sum(
    df: DataFrame,
    col_name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add ``col_name``: the sum of ``value`` over the group's preceding rows, or 0 if there are none.

    Rows that tie in ``order_by`` are accumulated one at a time. Hot keys are detected in ``profile``,
    a DataFrame with the same keys that is cheaper to read, or in ``df`` if none is given.
    """
    totals = _aggregate_preceding(
        df.withColumn(col_name, value), col_name, _SUM, keys, order_by, profile
    )
    return totals.withColumn(col_name, coalesce(col_name, lit(0)))


def with_last_preceding_value(
    df: DataFrame,
    col_name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add ``col_name``: the last non-null ``value`` among the group's preceding rows."""
    return _aggregate_preceding(
        df.withColumn(col_name, value), col_name, _LAST, keys, order_by, profile
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    df: DataFrame,
    col_name: str,
    agg: _RunningAggregate,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    profile: DataFrame | None,
) -> DataFrame:
    if not keys:
        return _aggregate_preceding_by_slice(df, col_name, agg, keys, order_by)
    window_expr = agg.in_order(col_name).over(_preceding_rows_window(keys, order_by))
    is_hot_key = build_hot_key_filter(df if profile is None else profile, keys)
    if is_hot_key is None:
        return df.withColumn(col_name, window_expr)
    non_skewed = df.where(~is_hot_key).withColumn(col_name, window_expr)
    return non_skewed.union(
        _aggregate_preceding_by_slice(
            df.where(is_hot_key), col_name, agg, keys, order_by
        )
    )


def _aggregate_preceding_by_slice(
    df: DataFrame,
    col_name: str,
    agg: _RunningAggregate,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    slices = _range_partition_into_slices(df, [*keys, *order_by])
    slice_keys = [*keys, "_slice"]
    prefix_expr = agg.in_order(col_name).over(_preceding_rows_window(keys, ["_slice"]))
    prefix_aggs = (
        slices.groupBy(*slice_keys)
        .agg(agg.of_slice(col_name).alias(col_name))
        .select(*slice_keys, prefix_expr.alias("_carried"))
    )
    within_slice = agg.in_order(col_name).over(
        _preceding_rows_window(slice_keys, ["_position"])
    )
    result_type = df.select(agg.in_order(col_name)).schema[0].dataType
    combined = agg.combine(col("_carried"), within_slice).cast(result_type)
    # Assign one slice per task: hash partitioning would give some tasks several and others none.
    repartitioned = slices.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    # Safe to broadcast: there is at most one prefix aggregate per hot key plus one per shuffle partition.
    result = null_safe_join(
        repartitioned, broadcast(prefix_aggs), slice_keys
    ).withColumn(col_name, combined)
    return result.select(df.columns)


def _range_partition_into_slices(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add ``_slice`` and ``_position``, both ascending with ``order_by``.

    The input partition ID breaks ties, so even identical rows can be split across slices. Range
    bounds are sampled: the input is cached for that extra pass, and the result is materialized
    because the bounds would change on recomputation.
    """
    with cached(df):
        numbered = (
            df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
            )
            .sortWithinPartitions(*order_by)
            .drop("_origin")
            .withColumn("_slice", spark_partition_id())
            .withColumn("_position", monotonically_increasing_id())
        )
        return materialize(numbered, "hot-slices")
