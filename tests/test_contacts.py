"""Compare the graph jobs with brute-force reference implementations in pure Python."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from airtally.operators.graph import connected_components, find_nearest_sources
from airtally.operators.similarity import find_similar_sets
from airtally.plans.contacts import social
from airtally.scratch import materialize
from tests.builders import (
    make_call,
    data,
    collect_sorted_rows,
    subscriber,
    text,
    write_dataset,
)

SUSPENDED = ["n3", "n30", "chain0", "loner"]


@pytest.fixture(scope="module")
def weights() -> Counter:
    """Return edge weights for a graph with a hub, a chain, a pair, random edges, duplicates and sink nodes."""
    rng = random.Random(3)
    mutual_edges = [("hub", f"n{index}") for index in range(35)] + [("é", "😀")]
    mutual_edges += [(f"chain{index}", f"chain{index + 1}") for index in range(5)]
    mutual_edges += [
        tuple(f"n{index}" for index in rng.sample(range(25, 70), 2)) for _ in range(70)
    ]
    one_way_edges = [
        (f"n{rng.randrange(80)}", f"far{rng.randrange(20)}") for _ in range(90)
    ]
    return Counter(
        mutual_edges
        + [edge[::-1] for edge in mutual_edges]
        + one_way_edges
        + mutual_edges[:9]
    )


@pytest.fixture(scope="module")
def neighbours(weights) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for source, target in weights:
        if (target, source) in weights:
            adjacency[source].add(target)
    return dict(adjacency)


@pytest.fixture(scope="module")
def graph_dir(weights, tmp_path_factory) -> str:
    history = [
        (
            make_call(caller_id=source, callee_id=target)
            if index % 3
            else text(sender_id=source, receiver_id=target)
        )
        for index, (source, target) in enumerate(weights.elements())
    ]
    for counterparty in (None, "inconnu", "hub"):
        history += [
            make_call(caller_id="hub", callee_id=counterparty),
            make_call(caller_id=counterparty, callee_id="hub"),
        ]
    history.append(data(user_id="far1", caller_id="far1", callee_id="hub"))
    accounts = [
        subscriber(number, status="suspended")
        for number in [*SUSPENDED, "n3", "é", None]
    ]
    accounts += [subscriber("é"), subscriber("hub", status="Suspended")]
    return write_dataset(
        tmp_path_factory.mktemp("graph"), cdr_history=history, subscriptions=accounts
    )


def shortest_path_lengths(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_calling_groups_match_connected_components(
    spark, graph_dir, neighbours, either_size
):
    components = {node: shortest_path_lengths(neighbours, node) for node in neighbours}
    expected = [
        (node, min(component), len(component), len(neighbours[node]))
        for node, component in components.items()
    ]
    assert collect_sorted_rows(social.calling_groups(spark, graph_dir)) == sorted(
        expected
    )


def test_long_chain_is_one_component(spark):
    edges_df = spark.range(2000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    component_ids = collect_sorted_rows(
        connected_components(edges_df.union(edges_df.select("dst", "src"))), "leader"
    )
    assert (len(component_ids), len(set(component_ids))) == (2001, 1)


def nearest(neighbours, sources):
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_path_lengths(neighbours, source).items():
            candidates_by_node[node].append((hops, source))
    return sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_hops_from_suspended_match_bfs(spark, graph_dir, neighbours, either_size):
    assert collect_sorted_rows(social.hops_from_suspended(spark, graph_dir)) == nearest(
        neighbours, SUSPENDED
    )


@pytest.mark.parametrize(
    ("length", "extra"),
    [
        (3000, [(700, -1), (-1, -2)]),
        (90, [(node, node + 2 + node % 3) for node in range(0, 88, 11)]),
        (14, [(7, -leaf) for leaf in range(1, 60)]),
    ],
    ids=["a long chain", "shortcuts that stop the doubling", "a hub that forbids it"],
)
def test_nearest_sources_match_bfs_on_long_paths(spark, length, extra):
    edges = [(node, node + 1) for node in range(length)] + extra
    symmetric_edges = edges + [edge[::-1] for edge in edges]
    adjacency = defaultdict(set)
    for source, target in symmetric_edges:
        adjacency[source].add(target)
    sources_df = spark.range(0, length + 1, length).toDF("node")
    nearest_df = find_nearest_sources(
        materialize(spark.createDataFrame(symmetric_edges, ["src", "dst"]), "links"),
        sources_df,
        2,
    )
    assert collect_sorted_rows(nearest_df) == nearest(adjacency, [0, length])


def test_calling_communities_match_label_propagation(
    spark, graph_dir, neighbours, either_size
):
    labels = {node: node for node in neighbours}
    for _ in range(10):
        votes = {
            node: Counter(map(labels.get, [node, *adjacent]))
            for node, adjacent in neighbours.items()
        }
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    sizes = Counter(labels.values())
    expected = sorted((node, label, sizes[label]) for node, label in labels.items())
    assert collect_sorted_rows(social.calling_communities(spark, graph_dir)) == expected


def test_caller_influence_matches_weighted_pagerank(
    spark, graph_dir, weights, either_size
):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual = collect_sorted_rows(social.caller_influence(spark, graph_dir))
    in_degrees = Counter(target for _, target in weights)
    assert {node: score for node, score, _ in actual} == pytest.approx(
        scores, rel=1e-11
    )
    assert [(node, count) for node, _, count in actual] == sorted(
        (n, in_degrees[n]) for n in nodes
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    sets = {
        f"owner{index:03d}": {
            int(rng.paretovariate(0.6)) % 40 for _ in range(rng.randrange(1, 20))
        }
        for index in range(150)
    }
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations((owner for owner in sets if len(sets[owner]) >= 3), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    members_df = spark.createDataFrame(rows, "owner string, item long")
    assert (
        expected
        and collect_sorted_rows(find_similar_sets(members_df, threshold, min_size=3))
        == expected
    )
