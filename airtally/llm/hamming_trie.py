"""Hamming-distance self-join of 64-bit fingerprints by traversing pairs of binary trie nodes.

Both nodes of a pair descend in lockstep. Each differing branch adds one to the pair's distance, and
pairs that exceed the maximum distance (``budget``) are pruned along with their subtrees.

Fingerprints at most ``k`` bits apart match on at least one of ``k + 1`` bit blocks. Each block gets its
own trie, with that block rotated to the high bits, so mismatches are only allowed below it. Spark joins
split node pairs that are too large for one task. The rest are traversed locally within tasks.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from airtally.llm.workers import Batches, map_batches
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize

BITS = 64
# Up to 3 * 10**10 uniformly distributed fingerprints stay under this limit without splitting in Spark.
DEFAULT_TASK_ROWS = 500_000
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 20_000
# A node is identified by its bit prefix, right-padded with zeros.
_NODE_PAIR_KEYS = ["trie", "depth", "a", "b"]


def _node_prefix(depth: int) -> Column:
    return col("key").bitwiseAND(lit(-1 << (BITS - depth)).cast("long"))


def _leaves(fingerprints: DataFrame, n_tries: int) -> DataFrame:
    def rotate_left(bits: int) -> Column:
        return shiftleft("fingerprint", bits).bitwiseOR(
            shiftrightunsigned("fingerprint", -bits % BITS)
        )

    keys = array(*(rotate_left(trie * (BITS // n_tries)) for trie in range(n_tries)))
    return fingerprints.select("fingerprint", posexplode(keys).alias("trie", "key"))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("node", explode(array_distinct(array("a", "b"))))


def _descend(
    pairs: DataFrame, leaves: DataFrame, depth: int, next_depth: int, budget: int
) -> DataFrame:
    """Return the descendant pairs at ``next_depth`` that are within ``budget``, with their row counts."""
    children = leaves.groupBy(
        "trie", _node_prefix(depth), _node_prefix(next_depth)
    ).count()
    a, b = col("child_a"), col("child_b")
    n_rows = col("rows_a") + when(a == b, 0).otherwise(col("rows_b"))
    return (
        pairs.join(children.toDF("trie", "a", "child_a", "rows_a"), ["trie", "a"])
        .join(children.toDF("trie", "b", "child_b", "rows_b"), ["trie", "b"])
        .where((a <= b) & (bit_count(a.bitwiseXOR(b)) <= budget) & (n_rows > 1))
        .select("trie", a.alias("a"), b.alias("b"), n_rows.alias("rows"))
    )


def _split_into_tasks(
    fingerprints: DataFrame, budget: int, max_task_rows: int
) -> DataFrame:
    """Assign leaves to node pairs that cover all matches, with at most ``max_task_rows`` leaves each."""
    leaves = _leaves(fingerprints, budget + 1)
    depth = BITS // (budget + 1)
    is_oversized = col("rows") > max_task_rows
    roots = leaves.withColumns(
        {"depth": lit(depth), "a": _node_prefix(depth), "b": _node_prefix(depth)}
    )
    sizes = roots.groupBy("trie", "a", "b").agg(count("*").alias("rows"))
    oversized_pairs = materialize(sizes.where(is_oversized), "trie-pairs")
    task_dfs = [join_lookup(roots, oversized_pairs, ["trie", "a", "b"], "anti")]
    while not oversized_pairs.isEmpty():
        nodes = _explode_pair_nodes(oversized_pairs).select("trie", "node").distinct()
        subtree_leaves = join_lookup(
            leaves.withColumn("node", _node_prefix(depth)),
            nodes,
            ["trie", "node"],
            "semi",
        )
        leaves = materialize(subtree_leaves, "trie-leaves")
        next_depth = min(BITS, depth + _LEVELS_PER_JOIN)
        pairs = materialize(
            _descend(oversized_pairs, leaves, depth, next_depth, budget), "trie-pairs"
        )
        keyed_leaves = leaves.withColumns(
            {"depth": lit(next_depth), "node": _node_prefix(next_depth)}
        )
        task_dfs.append(
            keyed_leaves.join(
                _explode_pair_nodes(pairs.where(~is_oversized)), ["trie", "node"]
            )
        )
        oversized_pairs = pairs.where(is_oversized)
        depth = next_depth
    return reduce(
        DataFrame.union,
        (df.select(*_NODE_PAIR_KEYS, "key", "fingerprint") for df in task_dfs),
    )


def _find_close_pairs(
    keys: np.ndarray, stack: list[tuple[int, np.ndarray]], budget: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of ``keys`` within ``budget`` bits, starting from a ``stack`` of (depth, node pairs).

    A node is a range of sorted keys, so each pair is a column of five values: both ranges and the
    distance so far. Depth-first traversal in batches bounds memory use.
    """

    @cache
    def cumulative_zero_counts(depth: int) -> np.ndarray:
        return np.cumsum(
            np.r_[False, (keys >> (BITS - 1 - depth)) & 1 == 0], dtype=np.int32
        )

    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        candidates = pairs[[0, 2]][:, is_leaf_pair]
        yield candidates[
            :, np.bitwise_count(keys[candidates[0]] ^ keys[candidates[1]]) <= budget
        ]
        if is_leaf_pair.all():
            continue
        a_start, a_stop, b_start, b_stop, distance = pairs[:, ~is_leaf_pair]
        zero_counts = cumulative_zero_counts(depth)
        a_split = a_start + zero_counts[a_stop] - zero_counts[a_start]
        b_split = b_start + zero_counts[b_stop] - zero_counts[b_start]
        branches = [
            [a_start, a_split, b_start, b_split, distance],
            [a_split, a_stop, b_split, b_stop, distance],
            [a_start, a_split, b_split, b_stop, distance + 1],
            [a_split, a_stop, b_start, b_split, distance + 1],
        ]
        children = np.concatenate(branches, axis=1)
        a_start, a_stop, b_start, b_stop, distance = children
        is_nonempty = (a_start < a_stop) & (b_start < b_stop)
        valid_pairs = children[
            :, is_nonempty & (a_start <= b_start) & (distance <= budget)
        ]
        for offset in range(0, valid_pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append(
                (depth + 1, valid_pairs[:, offset : offset + _PAIR_BATCH_SIZE])
            )


def _find_roots(parents: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        ancestors := parents[parents[vertices]], parents[vertices]
    ):
        parents[vertices] = ancestors
    return ancestors


def _union_components(parents: np.ndarray, edges: np.ndarray) -> None:
    while edges.size:
        edges = _find_roots(parents, edges)
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))


def _find_pair_starts(columns: np.ndarray) -> np.ndarray:
    pair_keys = columns[: len(_NODE_PAIR_KEYS)]
    return np.flatnonzero(
        np.r_[True, (pair_keys[:, 1:] != pair_keys[:, :-1]).any(axis=0)]
    )


def _build_spanning_forest(columns: np.ndarray, budget: int) -> pa.RecordBatch:
    """Traverse complete node pairs and link each fingerprint to the minimum of its connected component."""
    _, depths, a, b, keys, fingerprints = columns
    starts = _find_pair_starts(columns)
    stops = np.r_[starts[1:], len(keys)]
    b_starts = starts + np.add.reduceat(keys < b, starts)
    distance = np.bitwise_count((a ^ b)[starts].view(np.uint64))
    pairs = np.array(
        [starts, np.where(distance == 0, stops, b_starts), b_starts, stops, distance],
        dtype=np.int32,
    )
    stack = [
        (depth, pairs[:, depths[starts] == depth])
        for depth in np.unique(depths).tolist()
    ]

    vertices, vertex_indices = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(vertices))
    for edges in _find_close_pairs(keys.view(np.uint64), stack, budget):
        _union_components(parents, vertex_indices[edges])
    roots = vertices[_find_roots(parents, np.arange(len(vertices)))]
    return pa.record_batch(
        {"src": vertices[roots != vertices], "dst": roots[roots != vertices]}
    )


def _link_partition(batches: Batches, budget: int) -> Batches:
    buffer = np.empty((len(_NODE_PAIR_KEYS) + 2, 0), dtype=np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        # Keep the last node pair buffered, since it may continue in the next batch.
        if last_pair_start := _find_pair_starts(buffer)[-1]:
            yield _build_spanning_forest(buffer[:, :last_pair_start], budget)
            buffer = buffer[:, last_pair_start:]
    if buffer.size:
        yield _build_spanning_forest(buffer, budget)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = DEFAULT_TASK_ROWS
) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning the connected components of distinct ``fingerprint`` values.

    Two fingerprints match if at most ``max_distance`` bits differ, and the search is exact. Each task
    reduces its matches to a spanning forest to avoid emitting every pair in a dense cluster.
    ``max_task_rows`` caps the fingerprints per node pair and does not affect connectivity.
    """
    if not 0 <= max_distance < BITS or max_task_rows < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and task_rows at least 2"
        )
    leaves = _split_into_tasks(fingerprints, max_distance, max_task_rows)
    sorted_leaves = leaves.repartition(*_NODE_PAIR_KEYS).sortWithinPartitions(
        *_NODE_PAIR_KEYS, "key"
    )
    return map_batches(
        sorted_leaves,
        partial(_link_partition, budget=max_distance),
        "src long, dst long",
    )
