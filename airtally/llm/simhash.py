"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    stack,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from airtally.llm.expressions import clean_text
from airtally.llm.hamming_trie import BITS, DEFAULT_TASK_ROWS, build_spanning_edges
from airtally.llm.workers import map_slices
from airtally.operators.graph import connected_components
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    A-Z is lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    words forms a single shingle. Nulls and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_slices(clean_text(text).cast("binary"), compute_fingerprints, "long")


def _document_key() -> Column:
    """Build a sortable document key, with null ids last. The text hash distinguishes rows that share an id."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, task_rows: int
) -> DataFrame:
    """Return each row's key (``version``), its ``fingerprint`` and its group's smallest key (``first``)."""
    fingerprints = docs.select(
        _document_key().alias("version"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("version").alias("first")),
        "classes",
    )

    edges = build_spanning_edges(
        distinct.select("fingerprint"), max_distance, task_rows
    )
    symmetric_edges = edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )
    components = connected_components(materialize(symmetric_edges, "links")).select(
        "node", "leader"
    )
    labeled = distinct.join(
        components.toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    labeled = materialize(
        labeled.withColumn("leader", coalesce("leader", "fingerprint")), "groups"
    )
    min_keys = labeled.groupBy("leader").agg(F.min("first").alias("first"))
    groups = join_lookup(
        labeled.drop("first"), min_keys, ["leader"], sized_like=labeled
    ).drop("leader")
    return join_lookup(fingerprints, groups, ["fingerprint"], sized_like=labeled)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_rows: int = DEFAULT_TASK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Fingerprints are deduplicated first, so exact duplicates add no search cost. Null
    and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Null
    ids are ignored when choosing ``component_id``, so it is null only if no member has an id.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, task_rows)
    return grouped.select(
        "version.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``near_duplicate_groups``, keeping all columns.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of the
    text and then by the remaining values, so exactly one row is kept.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, DEFAULT_TASK_ROWS)
    is_canonical = (col("version") == col("first")).alias("stays")
    key_counts = grouped.groupBy("version", is_canonical).count()
    # List only the keys that are dropped or repeated, which are often few enough to broadcast.
    duplicate_keys = materialize(
        key_counts.where(~col("stays") | (col("count") > 1)), "duplicates"
    )
    keyed_docs = docs.select(_document_key().alias("version"), struct("*").alias("row"))
    deduped = join_lookup(
        keyed_docs, duplicate_keys, ["version"], "anti", profile=grouped
    ).select("row")
    tied_keys = duplicate_keys.where("stays")
    if not tied_keys.isEmpty():
        tied_docs = join_lookup(
            keyed_docs, tied_keys, ["version"], "semi", profile=grouped
        )
        deduped = deduped.union(
            tied_docs.groupBy("version")
            .agg(min_by("row", to_json("row")))
            .drop("version")
        )
    return deduped.select("row.*")
