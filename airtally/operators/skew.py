"""Skew-aware joins for tables dominated by a hot key, such as a business gateway."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_SETTING = "spark.airtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
HOT_KEYS_PER_PARTITION = 4
MAX_SALTS = 4_096
_SAMPLED_ROWS_PER_HOT_KEY = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, num_partitions: int = 1) -> bool:
    """Return whether the estimated size of ``df``, divided by ``num_partitions``, fits the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        estimate_size_bytes(df)
        <= sql_conf.autoBroadcastJoinThreshold() * num_partitions
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or ``None`` if there are none.

    Key counts are estimated from a sample. A key is hot if it reaches both the configured row count
    and a quarter of an average shuffle partition, so there are at most ``HOT_KEYS_PER_PARTITION`` per
    partition and all are collected. The predicate only balances work across tasks; it never changes results.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*keys)
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    min_count = greatest(
        lit(threshold * fraction), counts.agg(F.sum("count") / max_hot_keys).scalar()
    )
    hot_keys = counts.where(col("count") >= min_count).collect()
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def _get_salt_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)


def with_salt(df: DataFrame, is_hot_key: Column) -> DataFrame:
    """Add a ``_salt`` column that distributes hot-key rows across partitions.

    The salt comes from the row's input partition ID. Unlike a random number it is stable across task
    retries, and unlike a hash it also distributes identical rows.
    """
    return df.withColumn(
        "_salt",
        when(is_hot_key, spark_partition_id() % _get_salt_count(df)).otherwise(0),
    )


def replicate_across_salts(df: DataFrame, is_hot_key: Column) -> DataFrame:
    """Replicate hot-key rows for every ``_salt`` value that ``with_salt`` can assign."""
    max_salt = when(is_hot_key, _get_salt_count(df) - 1).otherwise(0)
    return df.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key, using an inner, left, semi or anti join.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. A larger one is shuffled,
    with the hot keys of ``facts`` salted. If its partitions fit the same threshold, a shuffle hash
    join avoids sorting the facts; otherwise it falls back to a sort-merge join, which can spill.

    Spark overestimates the size of a join, so if the lookup is itself a smaller table with a few
    columns joined on, pass that table as ``sized_like``. If ``facts`` is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``profile`` for hot key detection.
    """
    size_reference = lookup if sized_like is None else sized_like
    if fits_broadcast(size_reference):
        return facts.join(broadcast(lookup), list(keys), how)
    is_hot_key = build_hot_key_filter(facts if profile is None else profile, keys)
    if is_hot_key is not None:
        facts = with_salt(facts, is_hot_key)
        lookup = replicate_across_salts(lookup, is_hot_key)
        keys = [*keys, "_salt"]
    if fits_broadcast(size_reference, get_shuffle_partitions(facts.sparkSession)):
        lookup = lookup.hint("shuffle_hash")
    return facts.join(lookup, list(keys), how).drop("_salt")


class ReusableLookupJoin:
    """A ``join_lookup`` that can be reused across batches and scans each batch only once.

    A lookup too large to broadcast is salted for the hot keys of ``profile``, which should resemble
    the batches. It is then partitioned, sorted and cached once, so that only the batches are shuffled.
    """

    def __init__(
        self, lookup: DataFrame, keys: Sequence[str], how: str, profile: DataFrame
    ):
        self._keys = list(keys)
        self._how = how
        self._hot = None
        if fits_broadcast(lookup):
            self._lookup = broadcast(lookup)
            return
        self._hot = build_hot_key_filter(profile, keys)
        if self._hot is not None:
            lookup = replicate_across_salts(lookup, self._hot)
            self._keys = [*keys, "_salt"]
        partitioned = lookup.repartition(
            get_shuffle_partitions(lookup.sparkSession), *self._keys
        )
        self._lookup = partitioned.sortWithinPartitions(*self._keys).persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self._lookup.count()

    def join(self, facts: DataFrame) -> DataFrame:
        """Join one batch of ``facts`` to the lookup."""
        salted = facts if self._hot is None else with_salt(facts, self._hot)
        return salted.join(self._lookup, self._keys, self._how).drop("_salt")

    def release(self) -> None:
        """Unpersist the cached lookup."""
        self._lookup.unpersist()
