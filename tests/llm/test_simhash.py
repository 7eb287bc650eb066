"""Tests for SimHash near-duplicate grouping and the trie join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from airtally.llm.hamming_trie import _split_into_tasks, build_spanning_edges
from airtally.llm.queries import near_duplicates
from airtally.llm.simhash import drop_near_duplicates
from tests.llm.corpora import (
    make_document_rows,
    create_df,
    generate_text,
    count_by_columns,
    with_conflicting_columns,
    write_dataset,
)

FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})
UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_hamming_distance(values, max_distance: int = 3):
    return (
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprints from random bit-flip walks, a dense shared-prefix cluster and boundary values."""
    rng, values = random.Random(1), {0, 1, UINT64_MASK, 2**63, 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    values |= {0xABCD_EF01_23 << 24 | rng.getrandbits(20) << 4 for _ in range(400)}
    return [value - (value >> 63 << 64) for value in values]


@pytest.mark.parametrize(
    "distance, task_rows", [(3, 10_000), (3, 40), (0, 10_000), (1, 10_000), (4, 10_000)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_rows):
    values = generate_clustered_fingerprints()
    edges_df = build_spanning_edges(
        create_df(spark, [(value,) for value in values], FINGERPRINT_SCHEMA),
        distance,
        task_rows,
    )
    assert find_connected_components(
        values, edges_df.collect()
    ) == find_connected_components(
        values, find_pairs_within_hamming_distance(values, distance)
    )


def test_dense_cluster_has_bounded_edge_count_and_task_size(spark):
    dense_df = create_df(
        spark, [(value << 56,) for value in range(-128, 128)], FINGERPRINT_SCHEMA
    )
    assert build_spanning_edges(dense_df, 3).count() <= 3 * 256
    assert (
        max(
            count_by_columns(
                _split_into_tasks(dense_df, 1, 40), "trie", "depth", "a", "b"
            ).values()
        )
        <= 40
    )


def test_near_duplicate_groups_match_brute_force(
    spark, tmp_path, mixed_rows, either_size
):
    words = generate_text(6, 3_000).split()
    rows = mixed_rows + make_document_rows(
        " ".join(words[i : i + 1_500]) for i in range(0, 300, 3)
    )
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    groups = find_connected_components(
        values, find_pairs_within_hamming_distance(values)
    )
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(groups[value], doc_id)
    expected = Counter(
        (doc_id, f"{value:016x}", min_id_by_group.get(groups[value]))
        for doc_id, value in fingerprints
    )
    assert max(map(len, groups.values())) > 10
    assert (
        count_by_columns(near_duplicates(spark, write_dataset(tmp_path, rows)))
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_text(7, 3_000)
    rows = make_document_rows(
        [
            None,
            original,
            original + " and more",
            original.upper(),
            "",
            generate_text(8),
            generate_text(9),
        ]
    )
    rows += [rows[5], (6, generate_text(9), "fr", None, None)]
    rows += [(None, generate_text(10), None, None, None), (None, *rows[1][1:])]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (0, None),
        (1, original),
        (5, generate_text(8)),
        (6, generate_text(9)),
        (None, generate_text(10)),
    ]
    assert count_by_columns(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert near_duplicates(spark, empty_dir).isEmpty()
