"""Deduplicate cumulative conversation snapshots and apply a chat template.

Chat services often log the full conversation under a new id after every exchange. Training on all
snapshots would overweight the early turns, so conversations that are a prefix of another are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from airtally.llm.expressions import clean_text
from airtally.operators.running import with_preceding_sum
from airtally.operators.skew import join_lookup
from airtally.scratch import materialize

UNKNOWN_ROLE = "unknown"
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def escaped(self, content: Column) -> Column:
        """Escape turn markers in ``content`` by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            content = replace(content, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return content


def _extract_turns(chat_log: DataFrame) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    return chat_log.where(isnotnull("conv_id")).select(
        "conv_id", "turn", role, clean_text().alias("text")
    )


def _turn_key() -> Column:
    """Build the sort and deduplication key for turns within a conversation."""
    serialized = concat_ws(":", length("role"), "role", "text")
    content_hash = substring(unhex(sha2(serialized, 256)), 1, 12).alias("content")
    return struct(isnull("turn").alias("unnumbered"), "turn", content_hash).alias(
        "turn_key"
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position``, hash ``term`` and ``prefix`` hash of the preceding turns.

    A sequence of turns hashes to the sum of one 96-bit term per (position, role, text). The rolling
    hash is additive, so even a single very large conversation can be hashed in parallel.
    """

    def with_prefix_sum(df: DataFrame, name: str, value: Column) -> DataFrame:
        return with_preceding_sum(
            df, name, value, ["conv_id"], ["turn_key"], profile=turns
        )

    digest = sha2(concat_ws(":", "position", F.hex("turn_key.content")), 256)
    high, low = (
        conv(substring(digest, start, 12), 16, 10).cast("decimal(15,0)")
        for start in (1, 13)
    )
    size = (length("role") + length("text") + 1).alias("size")
    df = turns.select("conv_id", _turn_key(), size).distinct()
    df = with_prefix_sum(df, "position", lit(1)).withColumn(
        "term", high * (1 << 48) + low
    )
    df = with_prefix_sum(
        with_prefix_sum(df, "prefix", col("term")), "size_before", col("size")
    )
    return materialize(df, "turn-hashes")


def _drop_prefix_conversations(turn_hashes: DataFrame) -> DataFrame:
    """Drop prefixes of longer conversations; return the min ``conv_id`` and ``n_copies`` per distinct one."""
    conv_hashes = turn_hashes.groupBy("conv_id").agg(F.sum("term").alias("prefix"))
    deduped = conv_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefixes = turn_hashes.where(col("position") > 0).select("prefix").distinct()
    # Materialize first so Spark does not push the anti join below the deduplication.
    return (
        materialize(deduped, "conversations")
        .join(prefixes, "prefix", "anti")
        .drop("prefix")
    )


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), template.escaped(col("role")), lit("\n"))
    body = concat(template.escaped(col("text")), lit(template.closing))
    keyed = turns.select("*", _turn_key())
    rendered = keyed.withColumns(
        {"text": concat(header, body, lit("\n")), "body_chars": length(body)}
    )
    end = (
        F.sum(length("text")).over(Window.partitionBy(_PART_KEYS).orderBy("turn_key"))
        - 1
    )
    span = struct((col("end") - col("body_chars")).alias("start"), "end")
    loss_span = when(col("role").isin(*template.trained_roles), span)
    sorted_turns = sort_array(collect_list(struct("turn_key", "text")))
    return (
        rendered.withColumn("end", end)
        .groupBy(_PART_KEYS)
        .agg(
            count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def format_conversations(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render the conversations in ``chat_log`` (conv_id, turn, role, text), dropping prefixes of longer ones.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text`` and ``loss_spans``.
    Spans are end-exclusive code point offsets covering the trained roles' text and closing markers.
    Each conversation is one row (part 0) unless it exceeds ``part_chars``. Longer ones are split at turn
    boundaries, so nothing is truncated and no task has to hold all the parts. Text is shuffled once.

    Conversations are compared by their ordered roles and texts, ignoring turn numbers; duplicates keep
    the smallest id. Duplicate rows count once. Null turn numbers sort last, and ties are broken by
    content hash. Null text defaults to an empty string and a null role to "unknown".
    Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    turns = _extract_turns(chat_log)
    turn_hashes = _with_prefix_hashes(turns)
    part = floor(col("size_before") / part_chars).alias("part")
    overflow = materialize(
        turn_hashes.select("conv_id", "turn_key", part).where(col("part") > 0),
        "later-parts",
    )
    turns_with_part = join_lookup(
        turns.select("*", _turn_key()), overflow, ["conv_id", "turn_key"], "left"
    )
    distinct_turns = collect_set(struct("turn", "role", "text")).alias("said")
    parts = turns_with_part.fillna({"part": 0}).groupBy(_PART_KEYS).agg(distinct_turns)
    part_numbers = overflow.groupBy("conv_id").agg(collect_set("part").alias("later"))
    all_parts = explode(array_prepend(coalesce("later", array()), lit(0).cast("long")))
    deduped = (
        _drop_prefix_conversations(turn_hashes)
        .join(part_numbers, "conv_id", "left")
        .withColumn("part", all_parts)
    )
    return _render(
        parts.join(deduped, _PART_KEYS).select(*_PART_KEYS, "n_copies", inline("said")),
        template,
    )
