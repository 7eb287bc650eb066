"""URL allowlisting and blocklisting by host and path rules, using only Spark SQL functions.

Each URL is expanded into the candidate expressions that a rule could match: a host suffix followed by a
path prefix. Candidates are equi-joined to the rules on the first four bytes of their SHA-256 digests,
so the cost does not grow with the number of rules. Each match is then verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    left,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from airtally.llm.expressions import clean_text
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path). Prefer reading long lists from files."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _with_hashes(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn(f"{column}_digest", unhex(sha2(column, 256)))
    return hashed.withColumn(
        "hash_prefix", substring(f"{column}_digest", 1, prefix_bytes)
    )


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    is_valid = (
        verdict.isin(ALLOW, BLOCK) & host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    )
    error_message = concat(
        lit("Not a valid URL rule: "), to_json(struct("verdict", "host", "path"))
    )
    validated = rules.select(
        when(is_valid, concat(host, path))
        .otherwise(raise_error(error_message))
        .alias("rule"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_chars"),
        "verdict",
    )
    return materialize(
        _with_hashes(validated.distinct(), "rule", prefix_bytes), "url-rules"
    )


def _candidate_expressions(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build every combination of host suffix and path prefix for the given label counts and path lengths."""
    suffixes = array(
        *(substring_index("host", ".", -count) for count in label_counts)
    ).cast("array<string>")
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left("path", length)
    )
    combined = transform(
        array_distinct(prefixes),
        lambda prefix: transform(
            array_distinct(suffixes), lambda suffix: concat(suffix, prefix)
        ),
    )
    return flatten(combined)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. The host runs from the first "://"
    to "/", "?" or "#", with A-Z lowercased, and the path continues up to "?" or "#". Both are empty if the
    URL is null or has no "://". Duplicate rows and rows with null ids are preserved.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null or empty rule path matches every path. The longest rule takes
    precedence, then the one with more host labels, then "block". If no rule matches, ``rule`` is null and
    the verdict is ``default``. A malformed rule raises an error. Rules are broadcast only if the table is
    small; otherwise hot hosts are salted.
    """
    compiled = _compile_rules(rules, prefix_bytes)
    label_counts, path_lengths = compiled.agg(
        collect_set("labels"), collect_set("path_chars")
    ).first()
    host, path = (
        regexp_extract(clean_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    # Count duplicate rows per input partition, so that heavily duplicated rows stay spread across tasks.
    page = struct(
        "page_id", "host", "path", spark_partition_id().alias("origin")
    ).alias("page")
    parsed_urls = pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )

    # Append a null sentinel expression so that the page is retained even if no rule matches.
    expressions = array_append(
        _candidate_expressions(label_counts, path_lengths), lit(None).cast("string")
    )
    candidates = parsed_urls.select("*", page).select(
        "page", explode(expressions).alias("expression")
    )
    joined = join_lookup(
        _with_hashes(candidates, "expression", prefix_bytes),
        compiled,
        ["hash_prefix"],
        "left",
    )
    is_sentinel = isnull("expression_digest")
    is_match = col("expression_digest") == col("rule_digest")
    precedence = struct(
        F.length("rule"), "labels", col("verdict") == BLOCK, "rule", "verdict"
    )
    return (
        joined.where(is_sentinel | is_match)
        .groupBy("page")
        .agg(F.max(precedence).alias("winner"), count_if(is_sentinel).alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "page.page_id", "page.host", "page.path", "winner.rule", "winner.verdict"
        )
        .fillna({"verdict": default})
    )
