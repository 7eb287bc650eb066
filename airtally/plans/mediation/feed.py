"""Batch mediation of the raw file feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.config import DEFAULT_RULES, FEED_START, NetworkRules
from airtally.operators.mediation import mediate
from airtally.scratch import new_scratch_path
from airtally.sources.dataset import table_path
from airtally.sources.store import read_cleaned, read_raw, write_cleaned


def mediate_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    cutoff: date | None = None,
    delivery_id: str | None = None,
    rules: NetworkRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the raw records at ``input_path``, append them to the store, and return its contents.

    Records dated before ``cutoff`` (default: today) are dropped. Passing a ``delivery_id`` makes
    the write idempotent, so reruns do not duplicate the delivery.
    """
    write_cleaned(
        mediate(read_raw(spark, input_path), cutoff, rules), store_path, delivery_id
    )
    return read_cleaned(spark, store_path)


def mediate_batch(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Mediate the dataset's file feed into a new cleaned store and return its contents."""
    store_path = new_scratch_path(spark, "cleaned")
    return mediate_files(spark, table_path(data_dir, "raw_cdrs"), store_path, cutoff)
