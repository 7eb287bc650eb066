"""Connected components, community detection, PageRank and similarity on the contact graph."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, stack

from airtally.functions.records import counterparty, null_if_unknown, originator
from airtally.operators.graph import (
    connected_components,
    find_nearest_sources,
    page_rank,
    propagate_labels,
)
from airtally.operators.similarity import find_similar_sets
from airtally.operators.skew import join_lookup
from airtally.plans.inputs import read_known_subscribers
from airtally.scratch import materialize
from airtally.sources.dataset import read_table


def contacts(cleaned: DataFrame) -> DataFrame:
    """Return one (``src``, ``dst``) edge per call or SMS between two distinct, known numbers."""
    edges = cleaned.where(col("record_type").isin("voice", "sms")).select(
        null_if_unknown(originator()).alias("src"),
        null_if_unknown(counterparty()).alias("dst"),
    )
    return edges.where(col("src") != col("dst"))


def build_mutual_edges(cleaned: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pair of numbers that contacted each other."""
    is_ascending = col("src") < col("dst")
    return (
        contacts(cleaned)
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg((bool_or(is_ascending) & bool_or(~is_ascending)).alias("mutual"))
        .where("mutual")
        .select(stack(lit(2), "low", "high", "high", "low").alias("src", "dst"))
    )


def _materialize_mutual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_mutual_edges(read_table(spark, data_dir, "cdr_history")), "links"
    )


def calling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mutual contacts, such as households, businesses or closed rings.

    ``group_id`` is the smallest phone number in the component. ``links`` is each number's degree.
    """
    edges = _materialize_mutual_edges(spark, data_dir)
    components = connected_components(edges)
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(count("*").alias("links"))
    return (
        join_lookup(components, groups, ["leader"])
        .join(degrees, "node")
        .select(col("node").alias("phone_number"), "group_id", "group_size", "links")
    )


def calling_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of mutual contacts with label propagation, for friends-and-family offers."""
    labels = propagate_labels(_materialize_mutual_edges(spark, data_dir), iterations)
    community_sizes = labels.groupBy("label").agg(count("*").alias("community_size"))
    return join_lookup(labels, community_sizes, ["label"]).select(
        col("node").alias("phone_number"),
        col("label").alias("community_id"),
        "community_size",
    )


def caller_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each number's PageRank, weighted by contact count, to prioritize retention."""
    history = read_table(spark, data_dir, "cdr_history")
    edges = contacts(history).groupBy("src", "dst").agg(count("*").alias("weight"))
    scores = page_rank(materialize(edges, "contacts"), iterations)
    return scores.toDF("phone_number", "influence", "contacted_by")


def hops_from_suspended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each number's hop count to the nearest suspended account over mutual edges.

    Unreachable numbers are excluded. The result supports fraud investigation and debt collection.
    """
    suspended = read_known_subscribers(spark, data_dir).where(
        col("status") == "suspended"
    )
    sources = suspended.select(col("customer_id").alias("node"))
    distances = find_nearest_sources(
        _materialize_mutual_edges(spark, data_dir), sources
    )
    return distances.toDF("phone_number", "hops", "nearest_source")


def approx_shared_contacts(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_contacts: int = 5,
) -> DataFrame:
    """Find pairs of numbers with similar contact sets, which likely belong to the same person.

    Candidate pruning produces no false negatives, so the pairs and their metrics are exact.
    """
    contact_sets = (
        contacts(read_table(spark, data_dir, "cdr_history"))
        .distinct()
        .toDF("owner", "item")
    )
    pairs = find_similar_sets(
        materialize(contact_sets, "contacts"), threshold, min_contacts
    )
    return pairs.toDF("number_a", "number_b", "shared", "similarity")
