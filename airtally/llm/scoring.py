"""Shared language model utilities: counting keys in a corpus and summing their log probabilities per text.

A model splits a text into keys, such as words or bytes in context, and assigns each a log probability.
Its table grows with the corpus and is never collected to the driver. Only a bounded number of the most
frequent keys is broadcast. These score most of each text map-side; the rest are looked up with a join,
which the frequent keys can no longer skew. The result does not depend on the broadcast limit.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from airtally.llm.expressions import clean_text
from airtally.llm.workers import (
    Batches,
    map_batches,
    map_slices,
    cache_per_worker,
    iter_slices,
)
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize

DEFAULT_BROADCAST_KEYS = 400_000
_MAX_BUFFERED_COUNTS = 1_000_000
_COUNT_SLICE_BYTES = 1 << 20

Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``split`` returns each text's keys (at least one). ``seen`` holds the ``key``, ``count`` and ``log10_p``
    of the keys seen in training. ``weigh_unseen`` adds ``log10_p`` to distinct unseen keys.
    """

    split: Splitter
    seen: DataFrame
    weigh_unseen: Callable[[DataFrame], DataFrame]


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": totals["key"], "count": totals["count_sum"]})


def count_keys(docs: DataFrame, split: Splitter, key_type: str) -> DataFrame:
    """Return each ``key`` with its ``count``. Tasks pre-aggregate in a bounded buffer before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for texts in (
            texts
            for batch in batches
            for texts in iter_slices(batch[0], _COUNT_SLICE_BYTES)
        ):
            buffer.append(
                pa.table(
                    pc.value_counts(split(texts).flatten()).flatten(), ["key", "count"]
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    subtotals = map_batches(
        docs.select(clean_text().alias("text")),
        count_partition,
        f"key {key_type}, count long",
    )
    return subtotals.groupBy("key").agg(F.sum("count").alias("count"))


def _get_most_frequent_keys(seen: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent keys, using a histogram of counts to avoid a global sort."""
    bucket = floor(8 * log2("count")).alias("band")
    top_buckets, capacity = [], limit
    for bucket_id, size in sorted(seen.groupBy(bucket).count().collect(), reverse=True):
        capacity -= size
        if capacity >= 0:
            top_buckets.append(bucket_id)
    return seen.where(bucket.isin(top_buckets)).select("key", "log10_p").toArrow()


class _FrequentKeys:
    """Hash table of a model's broadcast keys and their log probabilities."""

    def __init__(self, table: pa.Table):
        keys = table["key"].to_numpy()
        self._index = pd.Index(keys, dtype=keys.dtype)
        # Missing keys get index -1, which selects the appended zero.
        self._weights = np.append(table["log10_p"].to_numpy(), 0.0)

    def settle(self, keys: pa.ListArray) -> pa.StructArray:
        """Return each text's key count, the summed log probability of its frequent keys, and its rare keys."""
        lengths = keys.value_lengths().to_numpy()
        flat_keys = keys.flatten()
        starts = np.cumsum(lengths) - lengths
        encoded = flat_keys.dictionary_encode()
        weight_indices = self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        codes = encoded.indices.to_numpy()
        rare_indices = np.flatnonzero((weight_indices < 0)[codes])
        rare_offsets = pa.array(
            np.searchsorted(rare_indices, np.append(starts, len(flat_keys))), pa.int32()
        )
        columns = {
            "n_keys": pa.array(lengths, pa.int64()),
            "log10_p": pa.array(
                np.add.reduceat(self._weights[weight_indices][codes], starts)
            ),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, flat_keys.take(rare_indices)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _score_frequent_keys(
    docs: DataFrame, models: Mapping[str, LanguageModel], broadcast_limit: int
) -> Column:
    splitters = {name: model.split for name, model in models.items()}
    tables = {
        name: _get_most_frequent_keys(model.seen, broadcast_limit)
        for name, model in models.items()
    }
    get_lookups = cache_per_worker(
        docs.sparkSession,
        tables,
        lambda payload: {name: _FrequentKeys(table) for name, table in payload.items()},
    )

    def score_texts(texts: pa.Array) -> pa.StructArray:
        scores = [
            get_lookups()[name].settle(split(texts))
            for name, split in splitters.items()
        ]
        return pa.StructArray.from_arrays(scores, list(splitters))

    fields = (
        f"{name} struct<n_keys: long, log10_p: double, rare: array<{dict(model.seen.dtypes)['key']}>>"
        for name, model in models.items()
    )
    return map_slices(clean_text(), score_texts, ", ".join(fields))


def _score_rare_keys(rare_keys: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the log probabilities of ``rare_keys`` per ``row`` and count those unseen in training."""
    lookup = materialize(
        rare_keys.select("key").distinct().join(model.seen, "key", "left"), "rare-keys"
    )
    seen = lookup.dropna().select("key", "log10_p", lit(0).alias("unseen"))
    unseen = model.weigh_unseen(lookup.where(isnull("count")).select("key")).withColumn(
        "unseen", lit(1)
    )
    scored = join_lookup(
        rare_keys, seen.unionByName(unseen), ["key"], sized_like=lookup
    )
    return scored.groupBy("row").agg(
        F.sum("log10_p").alias("rare_p"), F.sum("unseen").alias("unseen")
    )


def score_documents(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    broadcast_limit: int = DEFAULT_BROADCAST_KEYS,
) -> DataFrame:
    """Score each row's full text, returning its ``doc_id`` and one struct column named after each model.

    The struct holds ``n_keys``, ``n_known`` (keys seen in training) and ``log10_p``. A null text is
    scored as an empty one, which has only the end-of-text key. Duplicate rows and rows with null ids are
    preserved. Texts are read once and not shuffled. At most ``broadcast_limit`` keys per model are broadcast.
    """
    frequent_scores = docs.select(
        "doc_id", _score_frequent_keys(docs, models, broadcast_limit).alias("settled")
    )
    scores = indexed = materialize(
        frequent_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    for name, model in models.items():
        partial_score = col("settled")[name]
        rare_scores = _score_rare_keys(
            indexed.select("row", explode(partial_score["rare"]).alias("key")), model
        )
        total = struct(
            partial_score["n_keys"].alias("n_keys"),
            (partial_score["n_keys"] - zeroifnull("unseen")).alias("n_known"),
            (partial_score["log10_p"] + zeroifnull("rare_p")).alias("log10_p"),
        )
        scores = (
            scores.join(rare_scores, "row", "left")
            .withColumn(name, total)
            .drop("rare_p", "unseen")
        )
    return scores.select("doc_id", *models)
