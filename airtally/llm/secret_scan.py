"""Detect credentials in text and use ownership counts to distinguish leaks from examples.

A value shared by many unrelated owners is assumed to be copied from documentation. A high-entropy value with
only one or two owners is probably live, however many of their repositories contain it. Only SQL functions
are used, and values are compared by their SHA-256 digests, so no report contains a secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from airtally.llm.expressions import bind, clean_text
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize

REDACTION_MARKER = "[SECRET]"
LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
# Indexing by code point scans from the start, so substrings of a long text are taken from short blocks.
_BLOCK_CHARS = 256
_BLOCK_PATTERN = f"(?s).{{1,{_BLOCK_CHARS}}}+"


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost, non-overlapping matches each end in a candidate secret value.

    ``value_group`` captures the value, and values shorter than ``min_chars`` are dropped. A text is
    searched only if it contains one of the ``hints``. Matches from a ``base`` detector are always
    reported; other matches are reported only if the value is classified as live.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    value_group: int = 0
    min_chars: int = 1
    base: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])"
)
_MIXED_TOKEN_PATTERN = (
    r"(?<![\w+])(?=[\w+]{24})(?=[\w+]*[0-9])(?=[\w+]*[A-Z])(?=[\w+]*[a-z])[\w+]+"
)

DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        hints=(":", "="),
        value_group=2,
        min_chars=8,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", hints=("AKIA",), base=True),
    Detector("hex", r"[0-9a-f]{32,}", base=True),
    Detector(
        "bearer",
        r"\bBearer ([\w.~+/=-]+)",
        hints=("Bearer ",),
        value_group=1,
        min_chars=16,
    ),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        hints=("://",),
        value_group=1,
        min_chars=8,
    ),
    Detector(
        "private_key",
        _PRIVATE_KEY_PATTERN,
        hints=("PRIVATE KEY",),
        value_group=1,
        min_chars=32,
    ),
    Detector("opaque", _MIXED_TOKEN_PATTERN),
)


@dataclass(frozen=True)
class SecretPolicy:
    """Scan configuration: detectors, ownership columns and classification thresholds.

    ``repository`` and ``owner`` are column names; null counts as one distinct repository or owner. A value
    that reaches both ``example_owners`` and ``example_repositories`` is an example. Any other is live if it
    has at least ``min_entropy`` bits per character and does not match ``placeholders``, else a placeholder.
    """

    detectors: Sequence[Detector] = DETECTORS
    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.75
    placeholders: str = (
        r"(?i)example|changeme|placeholder|dummy|password|your[_-]|xxxx|\$\{"
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of ``value`` in bits per character."""

    def char_probability(character: Column) -> Column:
        return 1 - length(replace(value, character)) / length(value)

    probabilities = transform(array_distinct(split(value, "")), char_probability)
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _has_match(text: Column, detector: Detector) -> Column:
    return reduce(or_, map(text.contains, detector.hints)) & text.rlike(
        detector.pattern
    )


def _find_matches(text: Column, rank: int, policy: SecretPolicy) -> Column:
    """Return one detector's matches in order. ``advance`` is the distance between consecutive match ends."""
    detector = policy.detectors[rank]

    def describe_match(segment: Column, index: Column) -> Column:
        value = segment["value"]
        long_enough = length(value) >= detector.min_chars
        looks_live = (
            long_enough
            & (_entropy(value) >= policy.min_entropy)
            & ~value.rlike(policy.placeholders)
        )
        return struct(
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            lit(detector.base).alias("base"),
            index.alias("place"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match"]).alias("match_chars"),
            length(value).alias("value_chars"),
            when(long_enough, sha2(value, 256)).alias("digest"),
            looks_live.alias("looks_live"),
        )

    segments = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, lit(detector.pattern), 0).alias("match"),
        regexp_extract_all(text, lit(detector.pattern), detector.value_group).alias(
            "value"
        ),
    )
    return when(
        _has_match(text, detector), transform(segments, describe_match)
    ).otherwise(array())


def _scan(docs: DataFrame, passthrough: Column, policy: SecretPolicy) -> DataFrame:
    """Return each row's ``passthrough`` struct (as ``carried``) and its detected ``spans``."""
    ranks = range(len(policy.detectors))
    matches = bind(
        clean_text(),
        lambda text: concat(*(_find_matches(text, rank, policy) for rank in ranks)),
    )
    scanned = docs.select(
        monotonically_increasing_id().alias("row"),
        passthrough.alias("carried"),
        xxhash64(policy.owner, policy.repository).alias("repository"),
        xxhash64(policy.owner).alias("owner"),
        matches.alias("matches"),
    )
    scanned = materialize(scanned, "secret-candidates")
    exploded = scanned.select("row", "repository", "owner", inline("matches"))
    candidates = exploded.dropna(subset="digest")
    ownership = candidates.groupBy("digest").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("row", "rank").orderBy("place"))
        .cast("int")
    )
    with_offsets = exploded.withColumn("end", end).dropna(subset="digest")
    enriched = join_lookup(
        with_offsets,
        materialize(ownership, "secret-owners"),
        ["digest"],
        profile=candidates,
    )

    has_many_owners = col("n_owners") >= policy.example_owners
    is_example = has_many_owners & (
        col("n_repositories") >= policy.example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    span = struct(
        (col("end") - col("match_chars")).alias("start"),
        "rank",
        "kind",
        "base",
        (col("end") - col("value_chars")).alias("value_start"),
        "end",
        verdict.alias("verdict"),
        "digest",
        "n_repositories",
        "n_owners",
    )
    findings = enriched.where(col("base") | (verdict == LIVE))
    spans = findings.groupBy("row").agg(sort_array(collect_list(span)).alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "carried", coalesce("spans", array()).alias("spans")
    )


def find_secrets(docs: DataFrame, policy: SecretPolicy = SecretPolicy()) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, ordered by start offset and then by detector.

    A span has ``start``, ``value_start`` and ``end`` in code points, end exclusive; its detector's
    ``rank``, ``kind`` and ``base``; and its value's ``verdict``, ``digest``, ``n_repositories`` and
    ``n_owners``, counted over all of ``docs``. Spans of different kinds may overlap. Null and empty texts
    have none. Duplicate rows are preserved but do not increase the counts. No text is shuffled.
    """
    return _scan(docs, struct("doc_id"), policy).select("carried.doc_id", "spans")


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of adjacent or overlapping secret values in ``text`` with a single ``marker``."""
    # With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    intervals = arrays_zip(
        array_prepend(sort_array(spans["end"]), 0).alias("start"),
        array_append(sort_array(spans["value_start"]), length(text)).alias("stop"),
    )
    gaps = F.filter(
        intervals, lambda x, i: (x["start"] < x["stop"]) | i.isin(0, size(spans))
    )

    def extract_gaps(blocks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start, stop = gap["start"], gap["stop"]
            block_indices = sequence(
                floor(start / _BLOCK_CHARS), floor(stop / _BLOCK_CHARS)
            )
            block_text = array_join(
                transform(block_indices, lambda i: get(blocks, i.cast("int"))), ""
            )
            return substring(block_text, start % _BLOCK_CHARS + 1, stop - start)

        return transform(gaps, extract_gap)

    return array_join(
        bind(regexp_extract_all(text, lit(_BLOCK_PATTERN), 0), extract_gaps), marker
    )


def redact_secrets(
    docs: DataFrame,
    policy: SecretPolicy = SecretPolicy(),
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace the value of every reported span with ``marker``, preserving all rows and columns of ``docs``.

    Texts without a span, including nulls, are unchanged. Rows without a match pass straight through;
    only matching rows are written to scratch space and shuffled.
    """
    has_match = bind(
        clean_text(),
        lambda text: reduce(or_, (_has_match(text, d) for d in policy.detectors)),
    )
    scanned = _scan(docs.where(has_match), struct("*"), policy)
    text = _redact_spans(clean_text("carried.text"), col("spans"), marker)
    redacted = scanned.select(
        col("carried").withField("text", text).alias("row")
    ).select("row.*")
    return docs.where(~has_match).union(redacted)
