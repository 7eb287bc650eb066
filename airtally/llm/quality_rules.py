"""Rule-based quality filtering as a short-circuit cascade, using only SQL functions.

A document is dropped if any rule rejects it, so rule order affects the cost but not the result.
Each rule is timed on a sample, and the one with the most rejections per second is evaluated first.
"""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airtally.llm.expressions import (
    bind,
    non_blank_lines,
    index_range,
    clean_text,
    split_words,
)
from airtally.scratch import cached

WINDOW_WORDS = 3
SAMPLE_SIZE = 500
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_MIN_SECONDS = 0.001

TextMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over the metrics returned by ``build_text_metrics``."""

    name: str
    rejects: Callable[[TextMetrics], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"]),
    ),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 5 * m["n_dup_lines"] > 2 * m["n_lines"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def blocked_words_rule(blocklist: Sequence[str], max_ratio: float = 0.0) -> Rule:
    """Build a rule that rejects texts with over ``max_ratio`` of their words in ``blocklist``, ignoring case."""
    pattern = lit(rf"(?iU)\b(?:{'|'.join(map(re.escape, blocklist)) or '(?!)'})\b")
    return Rule(
        "blocked_words",
        lambda m: regexp_count(m["text"], pattern) > max_ratio * m["n_words"],
    )


def _adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items of a sorted array whose ``key`` equals that of an adjacent item."""

    def find_duplicates(items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(items, i - 1))) | (
                key(item) == key(get(items, i + 1))
            )

        return F.filter(items, is_duplicate)

    return bind(sorted_items, find_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting longs that each pack a 32-bit hash and a position finds a small set of candidate n-grams.
    Only those are then compared as strings, so the count is exact.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = index_range(0, size(tokens) - (WINDOW_WORDS - 1))
    packed = transform(
        starts, lambda i: shiftleft(xxhash64(*ngram_at(i)), 32).bitwiseOR(i)
    )
    candidates = _adjacent_duplicates(sort_array(packed), lambda x: shiftright(x, 32))
    repeated = _adjacent_duplicates(
        sort_array(transform(candidates, unpack_ngram)), lambda x: x["words"]
    )
    positions = transform(
        repeated,
        lambda x: array(*(x["start"] + offset for offset in range(WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(positions)))


def build_text_metrics(text: Column, tokens: Column) -> dict[str, Column]:
    """Build the metric expressions for ``text`` and its ``tokens``. Each is computed only if referenced."""

    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_letters": count_chars(r"[\p{L}\p{M}]+"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(non_blank_lines(text)),
        "n_dup_lines": bind(
            non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": bind(tokens, _count_repeated_words),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def _first_rejection(rules: Sequence[Rule], metrics: TextMetrics) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rule.rejects(metrics), rule.name) for rule in rules),
        lit(None).cast("string"),
    )


def order_by_rejection_rate(
    rules: Sequence[Rule], rejected_ids: list[set[int]], seconds: list[float]
) -> list[Rule]:
    """Greedily order rules by additional rows rejected per second, breaking ties by lower cost."""
    remaining, ordered, dropped_ids = list(range(len(rules))), [], set()
    while remaining:
        best = max(
            remaining,
            key=lambda i: (
                len(rejected_ids[i] - dropped_ids) / seconds[i],
                -seconds[i],
            ),
        )
        remaining.remove(best)
        ordered.append(rules[best])
        dropped_ids |= rejected_ids[best]
    return ordered


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[Rule]:
    """Order ``rules`` by rejections per second on a sample of about ``sample_size`` rows."""
    fraction = min(1.0, sample_size / max(1, docs.count()))
    # Time the small sample in a single task so that scheduling overhead does not mask each rule's cost.
    texts = (
        docs.select("text")
        .sample(fraction, seed=0)
        .repartition(1)
        .select(clean_text().alias("text"))
    )
    texts = texts.withColumns(
        {"tokens": split_words(col("text")), "row": monotonically_increasing_id()}
    )
    metrics = build_text_metrics(col("text"), col("tokens"))

    with cached(texts) as sample:

        def time_filter(condition: Column) -> tuple[set[int], float]:
            matched = sample.where(condition).select("row")
            start_time = time.perf_counter()
            return {
                row_id for (row_id,) in matched.collect()
            }, time.perf_counter() - start_time

        sample.count()
        _, overhead = time_filter(size("tokens") < 0)
        trials = [time_filter(rule.rejects(metrics)) for rule in rules]
    seconds = [max(_MIN_SECONDS, elapsed - overhead) for _, elapsed in trials]
    return order_by_rejection_rate(
        rules, [rejected_ids for rejected_ids, _ in trials], seconds
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``REPORTED_METRICS``, ``kept`` flag and ``rejected_by``.

    ``rejected_by`` names the first rule in the cascade to reject the text. If several would, the one
    reported depends on the timings; ``kept`` never does. A null or empty text has no words and all its
    metrics are 0. Duplicate rows and rows with null ids are preserved.
    """
    cascade = plan_cascade(docs, rules)
    texts = docs.select("doc_id", clean_text().alias("text")).withColumn(
        "tokens", split_words(col("text"))
    )
    metrics = build_text_metrics(col("text"), col("tokens"))
    with_metrics = texts.withColumns({name: metrics[name] for name in REPORTED_METRICS})
    rejected_by = _first_rejection(
        cascade, metrics | {name: col(name) for name in REPORTED_METRICS}
    )
    evaluated = with_metrics.select(
        "doc_id", *REPORTED_METRICS, rejected_by.alias("rejected_by")
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Metrics are computed only as needed."""
    cascade = plan_cascade(docs, rules)

    def apply_rules(text: Column) -> Column:
        return bind(
            split_words(text),
            lambda tokens: _first_rejection(cascade, build_text_metrics(text, tokens)),
        )

    return docs.where(bind(clean_text(), apply_rules).isNull())
