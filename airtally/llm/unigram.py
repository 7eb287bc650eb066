"""A word unigram model with add-one (Laplace) smoothing, used as the baseline for compression scores."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, zeroifnull

from airtally.llm.scoring import LanguageModel, count_keys
from airtally.scratch import materialize


@dataclass(frozen=True)
class UnigramModel(LanguageModel):
    """A unigram language model and its training token count."""

    train_tokens: int


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split into words and append an empty string as the end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


def train_unigram(docs: DataFrame) -> UnigramModel:
    """Train a unigram model on ``docs``. A token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``.

    ``N`` is the total token count and ``V`` the vocabulary size, both including the end-of-text token.
    Duplicate rows are counted each time. If ``docs`` is empty, every token has probability 1.
    """
    counts = materialize(count_keys(docs, _tokens, "string"), "word-counts")
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()

    def with_log_prob(keys: DataFrame, count: Column) -> DataFrame:
        return keys.withColumn(
            "log10_p", log10((count + 1) / (total_tokens + vocab_size + 1))
        )

    log_probs = with_log_prob(counts, col("count"))
    return UnigramModel(
        _tokens, log_probs, lambda keys: with_log_prob(keys, lit(0)), total_tokens
    )
