"""Helpers for grouped data that treat null as a regular group key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from airtally.operators.skew import join_lookup
from airtally.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The key columns of ``left`` are kept."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a ``row_number`` limit before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Each task therefore shuffles at most
    ``n`` rows per group, regardless of the group's size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def prefilter_smallest_n(
    df: DataFrame, keys: Sequence[str], value: Column, n: int, fraction: float = 0.01
) -> DataFrame:
    """Return a small superset of the rows with the ``n`` smallest values in each group, nulls last.

    The ``n``-th smallest value in any sample is an upper bound on that of the whole group. Filtering on
    it avoids most of the sorting in ``top_n_per_group``. Groups too small to give a bound are kept in full.
    """
    keyed = df.withColumn("_group", struct(*keys))
    sample = (
        keyed.sample(fraction, seed=0)
        .select("_group", value.alias("_bound"))
        .dropna(subset="_bound")
    )
    ranked_sample = top_n_per_group(sample, ["_group"], ["_bound"], n, "_place")
    bounds = materialize(
        ranked_sample.where(col("_place") == n).drop("_place"), "bounds"
    )
    bounded = join_lookup(keyed, bounds, ["_group"], "left")
    return bounded.where(col("_bound").isNull() | (value <= col("_bound"))).select(
        df.columns
    )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], profile: DataFrame | None = None
) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus rare false positives.

    Duplicates are rare, so they are found by shuffling 64-bit hashes instead of whole rows. The hashes
    can be computed from ``profile``, a cheaper DataFrame that contains every key at least as often.
    """
    digest = xxhash64(*keys).alias("_digest")
    digests = (df if profile is None else profile).select(digest)
    counts = digests.groupBy("_digest").count()
    duplicate_digests = materialize(
        counts.where(col("count") > 1).drop("count"), "repeated-keys"
    )
    candidates = join_lookup(
        df.select("*", digest), duplicate_digests, ["_digest"], "semi", profile=digests
    )
    return candidates.drop("_digest")
