"""Queries that apply the corpus operators to a dataset's tables, as functions of ``(spark, data_dir)``.

To keep the reports compact, texts and token ids returned by an operator are replaced with digests.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    log10,
    sha2,
    size,
    transform,
)

from airtally.llm.bpe import BpeCodec
from airtally.llm.chat import format_conversations
from airtally.llm.expressions import in_fold
from airtally.llm.language_id import predict_language, train_language_classifier
from airtally.llm.packing import tokenize_and_chunk, pack_chunks
from airtally.llm.ppm import train_ppm
from airtally.llm.quality_rules import BASE_RULES, REPORTED_METRICS, evaluate_quality
from airtally.llm.scoring import score_documents
from airtally.llm.secret_scan import EXAMPLE, LIVE, find_secrets
from airtally.llm.simhash import near_duplicate_groups
from airtally.llm.tokenizing import ID_BYTES, tokenizer_path
from airtally.llm.unigram import train_unigram
from airtally.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from airtally.operators.skew import estimate_size_bytes
from airtally.scratch import materialize
from airtally.sources.dataset import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
_ROW_GROUP_BYTES = range(4 << 20, 128 << 20)

# The default URL rules: verdict, host and path.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars.

    Text processing is expensive per byte, so a single file about the size of one row group is first
    repartitioned across all cores.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    if estimate_size_bytes(docs) in _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return materialize(
            docs.repartition(spark.sparkContext.defaultParallelism), "documents"
        )
    return docs


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, dropping any that another conversation extends."""
    return format_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a unigram baseline, trained on 6 of 7 folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(col("doc_id"), folds=7, fold=2)
    train_docs = docs.where(~held_out)
    baseline = train_unigram(train_docs)
    return score_documents(
        docs, {"words": baseline, "ppm": train_ppm(train_docs)}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        lit(baseline.train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("ppm.log10_p").alias("score"),
        (-col("ppm.log10_p") / log10(lit(2)) / col("ppm.n_keys")).alias(
            "bits_per_byte"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, treating it as a repository and its source as the owner."""

    def filter_spans(field: str, value: str | bool) -> Column:
        return F.filter("spans", lambda span: span[field] == value)

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(format_spans(filter_spans("base", True)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *(count_spans("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(col("doc_id"), folds=3, fold=1)
    prediction = predict_language(
        spark, train_language_classifier(docs.where(~held_out))
    )
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id", held_out.alias("held_out"), "guess.*"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its ids."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    tokenized = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        (length("coded.token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("coded.token_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = {name: col(name) for name in REPORTED_METRICS}
    base_failed = reduce(or_, (rule.rejects(metrics) for rule in BASE_RULES))
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and by which rule. Unmatched pages are allowed."""
    return apply_url_rules(
        spark.read.parquet(table_path(data_dir, "pages")),
        create_rule_table(spark, URL_RULES),
    )
