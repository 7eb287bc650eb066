"""Prediction by partial matching over bytes (Cleary and Witten, 1984; escape method C of Moffat, 1990).

A context followed ``total`` times by ``distinct`` symbols assigns each the probability
``count / (total + distinct)`` and reserves ``distinct / (total + distinct)`` for an escape to the next
lower order. There, the symbols that the higher-order context could have encoded are excluded. The empty
context backs off to a uniform distribution.

The model is pretrained, so each context's exclusions are fixed, and one backoff weight per trie node covers
both the escape and the exclusion. The trie is stored as an edge table and a node table. No node has more
than 257 edges or child contexts, so no join on it has a hot key.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    sequence,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from airtally.llm.scoring import LanguageModel, count_keys
from airtally.scratch import materialize

DEFAULT_ORDER = 4
MAX_ORDER = 5
# The alphabet is the 256 byte values plus a boundary symbol, which ends a text and pads its initial context.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
# A key packs a sentinel 1 bit, the context's symbols from oldest to newest, and the next symbol.
_SYMBOL_BITS = 9


def _keys(texts: pa.Array, order: int) -> pa.ListArray:
    """Build a key for each byte (A-Z lowercased) and the end of each text, with ``order`` context symbols."""
    padded = [
        bytes(order) + text.lower() + bytes(1)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    sizes = np.array([len(text) for text in padded])
    ends = np.cumsum(sizes)
    pad_indices = ((ends - sizes)[:, None] + np.arange(order)).ravel()
    symbols = np.frombuffer(b"".join(padded), dtype=np.uint8).astype(np.int64)
    symbols[pad_indices] = symbols[ends - 1] = BOUNDARY_SYMBOL
    keys = np.ones(len(symbols) - order, dtype=np.int64)
    for i in range(order + 1):
        keys <<= _SYMBOL_BITS
        keys |= symbols[i : i + len(keys)]
    offsets = pa.array(np.r_[0, np.cumsum(sizes - order)], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, np.delete(keys, pad_indices[order:] - order)
    )


def _last_symbols(col_name: str, n_symbols: Column) -> Column:
    """Truncate the key or context in ``col_name`` to its last ``n_symbols`` symbols."""
    sentinel = call_function("shiftleft", lit(1).cast("long"), n_symbols * _SYMBOL_BITS)
    return col(col_name).bitwiseAND(sentinel - 1).bitwiseOR(sentinel)


def _context() -> Column:
    return shiftright("key", _SYMBOL_BITS).alias("context")


def _explode_orders(keys: DataFrame, order: int) -> DataFrame:
    exploded = keys.withColumn("order", explode(sequence(lit(0), lit(order))))
    return exploded.withColumn("key", _last_symbols("key", col("order") + 1))


def _aggregate_contexts(edges: DataFrame) -> DataFrame:
    """Return each ``context`` with its ``mass`` (counts plus escapes) and log10 ``back_off`` weight."""
    suffix_edges = edges.select(
        col("key").alias("shorter"), col("count").alias("count_below")
    )
    nodes = (
        edges.withColumn("shorter", _last_symbols("key", col("order")))
        .join(suffix_edges, "shorter", "left")
        .groupBy(_context(), "order")
        .agg(
            count("*").alias("escapes"),
            F.sum(col("count") + 1).alias("mass"),
            F.sum(coalesce("count_below", lit(1))).alias("excluded"),
        )
    )
    suffix_nodes = nodes.select(
        col("context").alias("shorter"), col("mass").alias("mass_below")
    )
    suffix = when(col("order") > 0, _last_symbols("context", col("order") - 1))
    suffix_mass = coalesce("mass_below", lit(ALPHABET_SIZE))
    # The divisor is zero only if the empty context has seen every symbol, in which case it never escapes.
    back_off = log10(
        col("escapes")
        / col("mass")
        * try_divide(suffix_mass, suffix_mass - col("excluded"))
    )
    joined = nodes.withColumn("shorter", suffix).join(suffix_nodes, "shorter", "left")
    return joined.select("context", "mass", back_off.alias("back_off"))


def _compute_log_probs(
    keys: DataFrame, edges: DataFrame, nodes: DataFrame, order: int
) -> DataFrame:
    """Compute ``log10_p`` for each of the ``keys``, from the empty context up to ``order``."""
    suffixes = (
        _explode_orders(keys, order)
        .distinct()
        .join(edges.drop("order"), "key", "left")
        .withColumn("context", _context())
        .join(nodes, "context", "left")
    )
    suffixes = materialize(suffixes, "ppm-escapes")
    seen_log_prob = log10(col("count") / col("mass"))
    # A context unseen in training has no backoff penalty.
    log10_p = coalesce(seen_log_prob, zeroifnull("back_off") + col("below")).alias(
        "log10_p"
    )
    order_zero = suffixes.where(col("order") == 0).withColumn(
        "below", lit(-math.log10(ALPHABET_SIZE))
    )
    log_probs = order_zero.select("key", log10_p)
    for length in range(1, order + 1):
        level = suffixes.where(col("order") == length).withColumn(
            "shorter", _last_symbols("key", lit(length))
        )
        log_probs = level.join(log_probs.toDF("shorter", "below"), "shorter").select(
            "key", log10_p
        )
    return log_probs


def train_ppm(docs: DataFrame, order: int = DEFAULT_ORDER) -> LanguageModel:
    """Train an unpruned PPM model by counting every byte of ``docs`` in all contexts of up to ``order`` bytes.

    Pass the model to ``score_documents``; a text's code length in bits is ``-log10_p / log10(2)``.
    Duplicate rows are each counted. If ``docs`` is empty, every symbol has probability 1/257.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    split = partial(_keys, order=order)
    counts = _explode_orders(count_keys(docs, split, "long"), order)
    edges = materialize(
        counts.groupBy("key", "order").agg(F.sum("count").alias("count")), "ppm-edges"
    )
    nodes = materialize(_aggregate_contexts(edges), "ppm-nodes")
    highest_order = (
        edges.where(col("order") == order)
        .withColumn("context", _context())
        .join(nodes, "context")
    )
    seen = highest_order.select(
        "key", "count", log10(col("count") / col("mass")).alias("log10_p")
    )
    score_unseen = partial(_compute_log_probs, edges=edges, nodes=nodes, order=order)
    return LanguageModel(split, materialize(seen, "ppm-weights"), score_unseen)
