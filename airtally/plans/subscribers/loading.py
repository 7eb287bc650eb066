"""Load manually maintained CSV files line by line, so that a malformed line does not fail the load."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from airtally.operators.lookups import (
    ACCEPTED,
    CATALOG,
    RATE_PLANS,
    SUBSCRIPTIONS,
    Lookup,
    validate_lines,
    find_invalid_headers,
)
from airtally.operators.rating import Tariff
from airtally.schemas import CSV_LINE_SCHEMA, STRING, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.dataset import read_table

log = logging.getLogger(__name__)

NEXT_CATALOG_FILE = "next_catalog.csv"
NEXT_PLANS_FILE = "next_plans.csv"


def load_lines(
    lines: DataFrame, lookup: Lookup, path: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Validate CSV lines, write them to the new directory ``path``, and read them back.

    The output is partitioned by verdict, so rejected lines are quarantined with their raw text for
    the file's maintainer. A header that does not match the schema is logged; the file's lines are
    still parsed by position.
    """
    header_stats = find_invalid_headers(lines, lookup).agg(
        count("*"), F.min(struct("file_name", "line_text"))
    )
    mismatch_count, example = header_stats.first()
    if mismatch_count:
        log.warning(
            "%d %s file(s) lack the header %s; %s has %r",
            mismatch_count,
            lookup.name,
            ",".join(lookup.schema.names),
            *example,
        )
    validate_lines(lines, lookup, scope).write.partitionBy("verdict").parquet(path)
    schema = build_schema(CSV_LINE_SCHEMA, lookup.schema, verdict=STRING)
    return lines.sparkSession.read.schema(schema).parquet(path)


def accepted(judged: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return judged.where(col("verdict") == ACCEPTED)


def filter_rejected_lines(judged: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return judged.where(col("verdict") != ACCEPTED)


def load_extracts(lines: DataFrame, path: str) -> DataFrame:
    """Load subscriber extracts. Each customer may appear only once per file date."""
    return load_lines(lines, SUBSCRIPTIONS, path, scope=["file_date"])


def load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each line of the weekly subscriber extracts as a typed row with its verdict."""
    lines = read_table(spark, data_dir, "subscription_lines")
    validated = load_extracts(lines, new_scratch_path(spark, "extracts"))
    return validated.select(
        "line_id", "file_date", *SUBSCRIPTIONS.schema.names, "verdict"
    )


def _load_tariff_file(
    spark: SparkSession, data_dir: str, name: str, lookup: Lookup
) -> DataFrame:
    lines = read_table(spark, data_dir, "tariff_lines").where(col("file_name") == name)
    validated = load_lines(lines, lookup, new_scratch_path(spark, lookup.name))
    return validated.select("line_id", *lookup.schema.names, "verdict")


def load_product_catalog(
    spark: SparkSession, data_dir: str, file_name: str = NEXT_CATALOG_FILE
) -> DataFrame:
    """Load each line of the proposed product catalog as a typed row with its verdict."""
    return _load_tariff_file(spark, data_dir, file_name, CATALOG)


def load_rate_plans(
    spark: SparkSession, data_dir: str, file_name: str = NEXT_PLANS_FILE
) -> DataFrame:
    """Load each line of the proposed rate plans as a typed row with its verdict."""
    return _load_tariff_file(spark, data_dir, file_name, RATE_PLANS)


def load_proposed_tariff(spark: SparkSession, data_dir: str) -> Tariff:
    """Build a tariff from the accepted lines of the proposed catalog and rate plans."""
    return Tariff(
        accepted(load_product_catalog(spark, data_dir)).select(CATALOG.schema.names),
        accepted(load_rate_plans(spark, data_dir)).select(RATE_PLANS.schema.names),
    )
