"""Iterative graph algorithms on edge tables with the columns ``src`` and ``dst``.

Each iteration is a join and an aggregation. Results are checkpointed to shared scratch space at least
every few iterations, which limits recomputation after an executor is lost. High-degree nodes are never
processed in a single task: their outgoing edges are salted, and their incoming messages are aggregated
before the shuffle. Pass edges that are cheap to re-read, such as the result of ``materialize``.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from airtally.config import UNKNOWN
from airtally.functions.aggregates import sum_or_zero
from airtally.operators.skew import (
    fits_broadcast,
    build_hot_key_filter,
    join_lookup,
    replicate_across_salts,
    with_salt,
)
from airtally.scratch import materialize

_CHECKPOINT_INTERVAL = 5
_SINGLE_HOPS = 12
_MAX_STRIDES_PER_LINK = 4


class Adjacency:
    """Traverses edges from successive sets of nodes, shuffling the edges at most once."""

    def __init__(self, edges: DataFrame):
        self._edges = edges
        self._by_source: DataFrame | None = None
        self._hot: Column | None = None

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *_) -> None:
        if self._by_source is not None:
            self._by_source.unpersist()

    def follow(
        self, nodes: DataFrame, sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``nodes`` to their outgoing edges, keeping other columns. ``node`` becomes the destination."""
        sources = nodes.withColumnRenamed("node", "src")
        if fits_broadcast(nodes if sized_like is None else sized_like):
            joined = self._edges.join(broadcast(sources), "src")
        else:
            joined = self._join_partitioned(sources)
        return joined.withColumnRenamed("dst", "node")

    def iterate(
        self,
        nodes: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        iterations: int,
    ) -> DataFrame:
        """Follow the edges ``iterations`` times, reducing each result to one row per node with ``aggregate``."""
        checkpoint = nodes
        for iteration in range(iterations):
            nodes = aggregate(self.follow(nodes, sized_like=checkpoint))
            # Checkpoint the first result too: the initial values are uniform and understate the size.
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations - 1:
                nodes = checkpoint = materialize(nodes, "nodes")
        return nodes

    def _join_partitioned(self, sources: DataFrame) -> DataFrame:
        if self._by_source is None:
            self._hot = build_hot_key_filter(self._edges, ["src"])
        edges, keys = self._edges, ["src"]
        if self._hot is not None:
            edges = with_salt(edges, self._hot)
            sources = replicate_across_salts(sources, self._hot)
            keys.append("_salt")
        if self._by_source is None:
            self._by_source = (
                edges.repartition(*keys).sortWithinPartitions(*keys).persist()
            )
        return self._by_source.join(sources, keys)


def _build_transition_edges(
    shares: DataFrame, senders: DataFrame, nodes: int, damping: float
) -> DataFrame:
    """Build the edges that propagate sender scores and the base score between iterations.

    Senders are nodes with outgoing edges. The base score is what every node receives on top of its
    incoming contributions: ``(1 - damping * sum of sender scores) / nodes``. It is stored in a
    virtual node, ``UNKNOWN``, so that no iteration has to wait for a global sum. That node has an edge
    to every sender. Its score grows by ``damping / nodes`` times the senders' net loss: their previous
    scores, minus their contributions to each other, minus what they received from the virtual node.
    """
    virtual_node = lit(UNKNOWN)
    sender = col("src")
    rate = damping / nodes

    def select_edges(
        df: DataFrame, src: Column, dst: Column, share: Column
    ) -> DataFrame:
        return df.select(src.alias("src"), dst.alias("dst"), share.alias("share"))

    internal_edges = join_lookup(shares, senders.toDF("dst"), ["dst"], "semi").select(
        "src", "dst", "share"
    )
    by_sender = internal_edges.unionByName(senders, allowMissingColumns=True).groupBy(
        "src"
    )
    edge_sets = [
        internal_edges,
        select_edges(senders, virtual_node, sender, lit(1.0)),
        select_edges(
            by_sender.agg(sum_or_zero("share").alias("kept")),
            sender,
            virtual_node,
            rate * (1 - col("kept")),
        ),
        select_edges(senders, virtual_node, virtual_node, 1 - rate * count("*")),
    ]
    return reduce(DataFrame.union, edge_sets)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node`` from distinct edges with a ``weight``.

    Dangling nodes (those without outgoing edges) distribute their score uniformly. Most called numbers
    are dangling, and only their total score matters, so they are excluded until the last iteration.
    ``UNKNOWN`` is reserved and must not be used as a node id.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    endpoints = stack(lit(2), "src", "weight", lit(0), "dst", lit(None), lit(1))
    nodes = (
        edges.select(endpoints.alias("node", "sent", "received"))
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("in_degree"))
    )
    nodes = materialize(nodes, "nodes")
    node_count, sender_count = nodes.agg(
        greatest(count("*"), lit(1)), count("sent")
    ).first()
    senders = nodes.dropna(subset="sent").select(col("node").alias("src"), "sent")
    share = (damping * col("weight") / col("sent")).alias("share")
    shares = materialize(
        join_lookup(edges, senders, ["src"]).select("src", "dst", share), "shares"
    )

    transitions = materialize(
        _build_transition_edges(shares, senders.select("src"), node_count, damping),
        "chain",
    )
    initial_base_score = (1 - damping * sender_count / node_count) / node_count
    initial_score = when(col("dst") == UNKNOWN, initial_base_score).otherwise(
        1 / node_count
    )
    scores = transitions.where(col("src") == UNKNOWN).select(
        col("dst").alias("node"), initial_score.alias("score")
    )
    incoming_score = F.sum(col("score") * col("share")).alias("score")
    with Adjacency(transitions) as adjacency:
        scores = adjacency.iterate(
            scores, lambda df: df.groupBy("node").agg(incoming_score), iterations - 1
        )

    base_score = scores.where(col("node") == UNKNOWN).select("score").scalar()
    final_contributions = join_lookup(shares, scores.toDF("src", "score"), ["src"])
    incoming_totals = final_contributions.groupBy(col("dst").alias("node")).agg(
        incoming_score
    )
    score = (coalesce("score", lit(0.0)) + base_score).alias("score")
    return nodes.join(incoming_totals, "node", "left").select(
        "node", score, "in_degree"
    )


def propagate_labels(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run synchronous label propagation on a symmetric graph and return each ``node`` with its ``label``.

    Each node starts with its own id as its label. In every iteration it adopts the most frequent
    label among itself and its neighbours, breaking ties by the smallest label.
    """
    nodes = edges.select("src").distinct()
    edges_with_self_loops = materialize(
        edges.unionByName(nodes.withColumn("dst", col("src"))), "voters"
    )
    labels = nodes.select(col("src").alias("node"), col("src").alias("label"))
    most_frequent_label = F.min(struct(-col("count"), "label"))["label"].alias("label")

    def aggregate_labels(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(most_frequent_label)
        )

    with Adjacency(edges_with_self_loops) as adjacency:
        return adjacency.iterate(labels, aggregate_labels, iterations)


def _expand_frontier(
    edges: DataFrame, start: DataFrame, stride: int, max_steps: int | None = None
) -> list[DataFrame]:
    """Return ``start`` and successive breadth-first frontiers, up to the first empty one or ``max_steps``.

    Each edge represents ``stride`` hops, and each frontier, including ``start``, is that many hops deep.
    Because edges are symmetric, a step can only revisit nodes in the last two frontiers.
    """
    frontiers = [start]
    nearest = F.min(struct((col("hops") + stride).alias("hops"), "source")).alias(
        "nearest"
    )
    with Adjacency(edges) as adjacency:
        while len(frontiers) - 1 != max_steps and not frontiers[-1].isEmpty():
            reached = adjacency.follow(frontiers[-1]).groupBy("node").agg(nearest)
            # Spark would push an anti join below the aggregation, where high-degree nodes cause skew.
            visited = reduce(DataFrame.union, frontiers[-2:]).select(
                "node", lit(True).alias("visited")
            )
            unvisited = reached.join(visited, "node", "left").where(isnull("visited"))
            frontiers.append(materialize(unvisited.select("node", "nearest.*"), "band"))
    return frontiers


def _double_strides(paths: DataFrame, max_rows: int) -> DataFrame | None:
    """Join paths end to end without backtracking. Return ``None`` if the result could exceed ``max_rows``."""
    first_half = paths.toDF("src", "second", "before", "middle")
    second_half = paths.toDF("middle", "after", "second_last", "dst")
    in_degrees = first_half.groupBy("middle").agg(
        count("*").cast("double").alias("arriving")
    )
    degrees = in_degrees.join(second_half.groupBy("middle").count(), "middle")
    if (degrees.agg(F.sum(col("arriving") * col("count"))).first()[0] or 0) > max_rows:
        return None
    doubled_paths = join_lookup(first_half, second_half, ["middle"]).where(
        col("before") != col("after")
    )
    return materialize(doubled_paths.select(paths.columns).distinct(), "strides")


def _expand_with_doubling(edges: DataFrame, frontier: DataFrame) -> list[DataFrame]:
    """Expand like ``_expand_frontier``, doubling the stride while the path count stays within its limit."""
    paths = edges.select(
        "src", col("dst").alias("second"), col("src").alias("second_last"), "dst"
    )
    max_rows = _MAX_STRIDES_PER_LINK * edges.count()
    visited, stride = frontier, 1
    while (doubled_paths := _double_strides(paths, max_rows)) is not None:
        _, next_frontier = _expand_frontier(paths, visited, stride, max_steps=1)
        if next_frontier.isEmpty():
            return [visited]
        visited = visited.union(next_frontier)
        paths = doubled_paths
        stride = 2 * stride
    return _expand_frontier(paths, visited, stride)


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, single_hops: int = _SINGLE_HOPS
) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, its nearest ``source`` and the distance in ``hops``.

    Sources must be distinct and edges symmetric. Ties are broken by the smallest source. The first
    ``single_hops`` breadth-first steps cover nearly all of a contact graph. The remainder is mostly
    sparse chains, which are traversed in a logarithmic number of steps over the remaining edges.
    """
    start = sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    frontiers = _expand_frontier(edges, materialize(start, "band"), 1, single_hops)
    if not frontiers[-1].isEmpty():
        visited = reduce(DataFrame.union, frontiers).select(col("node").alias("dst"))
        remaining_edges = materialize(
            join_lookup(edges, visited, ["dst"], "anti"), "links"
        )
        frontiers[-1:] = _expand_with_doubling(remaining_edges, frontiers[-1])
    return reduce(DataFrame.union, frontiers)


def _relabel(
    df: DataFrame, column: str, leaders: DataFrame, **hints: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its ``leader``, if any. ``hints`` are passed to ``join_lookup``."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = join_lookup(df, lookup, [column], "left", **hints)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node with the lowest hash among itself and its neighbours."""

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    min_hash_node = least(F.min(build_sort_key("dst")), build_sort_key("src"))["node"]
    return edges.groupBy("src").agg(min_hash_node).toDF("node", "leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a symmetric graph with a ``leader`` that uniquely identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into its
    leader's leader, which shrinks the graph by a constant factor, so even a long chain takes a
    logarithmic number of steps. The merges are then resolved in reverse order.
    """
    merges = []
    while not merges or not edges.isEmpty():
        leaders = materialize(
            _find_min_hash_neighbours(edges, seed=len(merges)), "leaders"
        )
        merges.append(materialize(_relabel(leaders, "leader", leaders), "leaders"))
        contracted = _relabel(
            _relabel(edges, "src", merges[-1]), "dst", merges[-1], profile=edges
        )
        edges = materialize(
            contracted.where(col("src") != col("dst")).distinct(), "links"
        )
    leaders = merges[-1]
    for later, earlier in pairwise(reversed(merges)):
        leaders = _relabel(earlier, "leader", leaders, sized_like=later)
    return materialize(leaders, "components")
