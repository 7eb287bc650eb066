"""Set similarity join that avoids comparing every pair of sets with a common item."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, greatest, least, lit

from airtally.operators.running import with_preceding_sum
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``, with no false negatives.

    ``members`` holds distinct rows of ``owner`` and ``item``, and is read several times. The result
    has ``owner_a`` < ``owner_b``, the count of ``shared`` items and the ``similarity``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Items are ranked within each
    set by descending frequency. Two sets that share n items share one ranked n or later in both, so
    candidate pairs come only from rare items, never just from a common one such as a helpline number.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator

    set_sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_size)
    )
    item_counts = (
        members.groupBy("item")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    shared_items = join_lookup(
        join_lookup(members, item_counts, ["item"]),
        set_sizes,
        ["owner"],
        profile=members,
    )
    ranked = with_preceding_sum(
        shared_items,
        "ahead",
        lit(1),
        ["owner"],
        [desc("holders"), "item"],
        profile=members,
    )
    ranked = ranked.select("item", "owner", "size", (col("ahead") + 1).alias("rank"))
    ranked = materialize(ranked, "ranked-items")

    rank, size = col("rank"), col("size")
    index_prefixes = ranked.where(meets_threshold(rank, size, size)).toDF(
        "item", "a", "size_a", "rank_a"
    )
    probe_prefixes = ranked.where(rank * denominator >= size * numerator).toDF(
        "item", "b", "size_b", "rank_b"
    )
    size_a, size_b = col("size_a"), col("size_b")
    candidates = (
        join_lookup(probe_prefixes, index_prefixes, ["item"])
        .where((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        .where(meets_threshold(least("rank_a", "rank_b"), size_a, size_b))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )

    items = ranked.select("item", "owner")
    candidate_items = join_lookup(
        items.toDF("item", "a"), materialize(candidates, "candidates"), ["a"]
    )
    shared_count = col("shared")
    return (
        candidate_items.join(items.toDF("item", "b"), ["b", "item"], "semi")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .where(meets_threshold(shared_count, size_a, size_b))
        .select(
            least("a", "b").alias("owner_a"),
            greatest("a", "b").alias("owner_b"),
            shared_count,
            (shared_count / (size_a + size_b - shared_count)).alias("similarity"),
        )
    )
