"""Operations on time spans, stored as ``start_us`` and ``end_us`` in microseconds since the epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    sequence,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.functions.utc import DAY, MICROS, MINUTE, time_bucket
from airtally.operators.skew import build_hot_key_filter

_PARTS_PER_MINUTE = 32


def with_span(records: DataFrame, seconds: Column) -> DataFrame:
    """Add the half-open span that starts at ``event_ts`` and lasts ``seconds``."""
    start = unix_micros("event_ts")
    return records.withColumns(
        {"start_us": start, "end_us": start + seconds.cast("long") * MICROS}
    )


def time_bucket_from_micros(micros: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-long time bucket containing a timestamp in epoch microseconds."""
    return time_bucket(timestamp_micros(micros), seconds)


def split_by_time_bucket(spans: DataFrame, seconds: int) -> DataFrame:
    """Explode each non-empty span into one row per time bucket (``slot``) that it overlaps.

    ``from_us`` and ``until_us`` are the span's bounds clipped to the bucket.
    """
    first_bucket = time_bucket_from_micros(col("start_us"), seconds)
    last_bucket = time_bucket_from_micros(col("end_us") - 1, seconds)
    width_us = seconds * MICROS
    return spans.withColumn(
        "slot", explode(sequence(first_bucket, last_bucket))
    ).withColumns(
        {
            "from_us": greatest("start_us", col("slot") * width_us),
            "until_us": least("end_us", (col("slot") + 1) * width_us),
        }
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    max_gap_us: int,
    sum_cols: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Merge each key's spans that are at most ``max_gap_us`` apart, summing ``sum_cols``.

    Merging is associative, so hot keys are pre-merged by salted minute and then by day. The number of
    spans in their final pass is thus bounded by the time range, regardless of traffic. Hot keys are
    detected in ``profile``, a cheaper DataFrame with the same key, or in ``spans`` if it is not given.
    """
    spans = spans.select(key, "start_us", "end_us", *sum_cols)
    is_hot_key = build_hot_key_filter(spans if profile is None else profile, [key])
    if is_hot_key is not None:
        start = col("start_us")
        hot_spans = spans.where(is_hot_key)
        by_minute = {
            "minute": time_bucket_from_micros(start, MINUTE),
            "part": spark_partition_id() % _PARTS_PER_MINUTE,
        }
        for subkeys in (by_minute, {"day": time_bucket_from_micros(start, DAY)}):
            hot_spans = _merge(
                hot_spans.withColumns(subkeys), [key, *subkeys], max_gap_us, sum_cols
            ).drop(*subkeys)
        spans = spans.where(~is_hot_key).union(hot_spans)
    return _merge(spans, [key], max_gap_us, sum_cols)


def _merge(
    spans: DataFrame, keys: Sequence[str], max_gap_us: int, sum_cols: Sequence[str]
) -> DataFrame:
    by_start = Window.partitionBy(*keys).orderBy("start_us")
    prev_max_end = F.max("end_us").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(col("start_us") <= prev_max_end + max_gap_us, None).otherwise(
        col("start_us")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start_us", F.max("opening").over(by_start))
        .groupBy(*keys, "start_us")
        .agg(
            F.max("end_us").alias("end_us"),
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    )
