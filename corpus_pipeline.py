"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT

Each stage reads the previous stage's output and fits any model it needs on that data alone. All but the
last preserve their input columns. Each stage documents how it handles nulls, empty texts, ties and
duplicate rows; all stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from airtally.llm.language_id import filter_by_language, train_language_classifier
from airtally.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from airtally.llm.quality_rules import filter_by_quality
from airtally.llm.queries import BYTE_TOKENIZER, read_documents
from airtally.llm.secret_scan import REDACTION_MARKER, redact_secrets
from airtally.llm.simhash import drop_near_duplicates
from airtally.llm.tokenizing import tokenizer_path
from airtally.scratch import materialize
from airtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicates are treated alike."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no letters, or with low confidence under a classifier trained on the labelled rows.

    A row's own ``lang`` is not used to classify it and is left unchanged, even if null.
    """
    return filter_by_language(docs, train_language_classifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars``. Other rows are unchanged."""
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a sequence.

    Every row is packed; a null or empty text produces only the end-of-document token.
    """
    chunks_df = tokenize_and_chunk(docs, tokenizer_path(BYTE_TOKENIZER))
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a dataset's documents into training sequences."
    )
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(build_session("corpus pipeline"), args.dataset)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
