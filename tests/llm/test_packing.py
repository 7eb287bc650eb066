"""Tests for sequence packing against the tokenizers library and brute-force best-fit decreasing."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm.best_fit import best_fit_decreasing
from airtally.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from airtally.llm.queries import BYTE_TOKENIZER, packing_plan
from airtally.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    make_document_rows,
    create_df,
    generate_text,
    count_by_columns,
    with_conflicting_columns,
)

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "length": pa.int64(),
        "offset": pa.string(),
    }
)


def reference_best_fit(lengths, capacity: int) -> list[int]:
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_contiguous_bin_sizes(assignments) -> list[int]:
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(map(tuple, assignments)):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    return sorted(bin_sizes.values())


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)), st.integers(32, 40))
def test_batched_best_fit_matches_brute_force(counts, capacity):
    placements, n_bins = best_fit_decreasing(counts, capacity)
    assignments = [
        (
            placement.first_bin + i // placement.per_bin,
            placement.filled + i % placement.per_bin * placement.length,
            placement.length,
        )
        for placement in placements
        for i in range(placement.end_rank - placement.first_rank)
    ]
    assert Counter(length for *_, length in assignments) == counts
    assert get_contiguous_bin_sizes(assignments) == reference_best_fit(
        Counter(counts).elements(), capacity
    )
    assert {sequence_id for sequence_id, *_ in assignments} == set(range(n_bins))


def test_packing_plan_stays_small_for_large_corpus():
    counts = {length: 10**9 // length + length for length in range(1, 1024)}
    placements, n_bins = best_fit_decreasing(counts, 1024)
    assert len(placements) < 20_000
    assert n_bins * 1024 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


def test_chunks_and_sequences_match_brute_force(spark, mixed_dir, mixed_rows):
    expected = Counter()
    for (doc_id, *_), ids in zip(
        mixed_rows, reference_token_ids(row[1] for row in mixed_rows)
    ):
        for chunk_index, stop in enumerate(range(len(ids), 0, -1024)[::-1]):
            chunk = ids[max(0, stop - 1024) : stop]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected[doc_id, chunk_index, stop - len(chunk), len(chunk), checksum] += 1
    packed_df = packing_plan(spark, mixed_dir)
    assert (
        count_by_columns(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    bin_sizes = get_contiguous_bin_sizes(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert bin_sizes == reference_best_fit(
        (row[3] for row in expected.elements()), 1024
    )


def test_packs_skewed_lengths_and_rejects_oversized_chunks(spark, as_if_large):
    rng = random.Random(4)
    lengths = [7] * 900 + [rng.randint(1, 50) for _ in range(300)]
    chunks_df = create_df(
        spark,
        [(i % 400 or None, 0, length, "old") for i, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    packed_df = pack_chunks(chunks_df, 50).select("sequence_id", "offset", "length")
    assert get_contiguous_bin_sizes(packed_df.collect()) == reference_best_fit(
        lengths, 50
    )
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_chunks(chunks_df, 10)


def test_assembled_sequences_keep_documents_intact(spark):
    texts = [None, "", *(generate_text(i, i) for i in range(1, 20))]
    docs_df = with_conflicting_columns(create_df(spark, make_document_rows(texts)))
    chunks_df = tokenize_and_chunk(docs_df, tokenizer_path(BYTE_TOKENIZER), 64)
    actual = {}
    for row in assemble_sequences(pack_chunks(chunks_df, 64)).collect():
        ids = [token_id for (token_id,) in struct.iter_unpack("<I", row.token_ids)]
        assert len(ids) <= 64
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            actual[doc_id] = ids[start:stop]
    assert actual == dict(enumerate(reference_token_ids(texts)))


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert packing_plan(spark, empty_dir).isEmpty()
