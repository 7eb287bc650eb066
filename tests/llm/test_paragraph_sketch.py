"""Tests for paragraph sketch decoding (peeling) against exact set differences."""

import random

import pyarrow as pa
import pytest
from xxhash import xxh64_digest

from airtally.llm.paragraph_sketch import (
    compare_versions,
    fingerprint,
    diff_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns

VERSION_PAIR_SCHEMA = pa.schema(
    {"pair": pa.int64(), "old": pa.string(), "new": pa.string()}
)


def digests(text: str | None) -> set[int]:
    lines = (line for line in (text or "").encode().split(b"\n") if line.split())
    return {
        int.from_bytes(xxh64_digest(line, 42), "big", signed=True) for line in lines
    }


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(3)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    for size in [*range(0, 120, 2), 1_500]:
        pairs.append(
            tuple(
                make_numbered_paragraphs(rng.sample(range(2 * size), size))
                for _ in range(2)
            )
        )
    duplicated_rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)] * 2
    versions_df = with_conflicting_columns(
        create_df(spark, duplicated_rows, VERSION_PAIR_SCHEMA)
    )
    result_df = compare_versions(versions_df, "old", "new")
    assert result_df.columns == versions_df.columns
    rows = result_df.collect()
    assert len(rows) == 2 * len(pairs)
    for row in rows:
        old, new = map(digests, pairs[row.pair])
        assert (row.new.removed, row.new.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.new.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old == row.new.fingerprint) == (old == new)


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    rows = [
        (
            shift,
            make_numbered_paragraphs(range(3_000)),
            make_numbered_paragraphs(range(shift, 3_000 + shift)),
        )
        for shift in (2, 200)
    ]
    result_df = compare_versions(
        create_df(spark, rows, VERSION_PAIR_SCHEMA), "old", "new"
    )
    assert dict(result_df.select("pair", "new.n_cells").collect()) == {2: 48, 200: 768}


def test_recovers_small_diffs_from_fingerprints_alone(spark):
    rows = [
        (
            shift,
            make_numbered_paragraphs(range(500)),
            make_numbered_paragraphs(range(shift, 500)),
        )
        for shift in (0, 3, 200)
    ]
    versions_df = create_df(spark, [*rows, (None, None, "")], VERSION_PAIR_SCHEMA)
    diff_col = diff_fingerprints(fingerprint("old"), fingerprint("new"))
    actual = dict(versions_df.select("pair", diff_col).collect())
    assert actual == {
        0: ([], []),
        3: (sorted(digests(make_numbered_paragraphs(range(3)))), []),
        200: None,
        None: ([], []),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(
            create_df(spark, [], VERSION_PAIR_SCHEMA), "old", "new"
        ).collect()
        == []
    )
