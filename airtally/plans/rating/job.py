"""The rating job: rate a store of cleaned records using CSV lookup tables."""

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airtally.config import FEED_START
from airtally.functions.pricing import legacy_status, price_band
from airtally.operators.lookups import (
    CATALOG,
    LOOKUPS,
    RATE_PLANS,
    SUBSCRIPTIONS,
    conflicting_keys,
)
from airtally.operators.rating import RATED_COLUMNS, rate, rated_report
from airtally.plans.inputs import read_lookup_tables, rate_history
from airtally.scratch import new_scratch_path
from airtally.sources.channels import Channel
from airtally.sources.csv_files import (
    has_line_breaks,
    read_catalog,
    read_rate_plans,
    read_subscriptions,
    write_lookup,
)
from airtally.sources.dataset import open_message_archive, read_table
from airtally.sources.store import read_cleaned, write_cleaned
from airtally.streaming.mediation import start_mediation
from airtally.streaming.runner import StreamRun, await_termination

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupFiles:
    """Paths of the three CSV lookups; ``multiline`` names those whose fields may contain line breaks."""

    subscriptions: str
    catalog: str
    rate_plans: str
    multiline: Collection[str] = ()

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the subscriptions, catalog and rate plans."""
        return (
            read_subscriptions(
                spark, self.subscriptions, SUBSCRIPTIONS.name in self.multiline
            ),
            read_catalog(spark, self.catalog, CATALOG.name in self.multiline),
            read_rate_plans(spark, self.rate_plans, RATE_PLANS.name in self.multiline),
        )


def find_conflicting_lookup_keys(
    subscriptions: DataFrame, catalog: DataFrame, rate_plans: DataFrame
) -> DataFrame:
    """Find the keys in all three lookups that rating ignores because their rows conflict."""
    return reduce(
        DataFrame.union,
        map(conflicting_keys, (subscriptions, catalog, rate_plans), LOOKUPS),
    )


def rate_store(
    spark: SparkSession,
    store_path: str,
    files: LookupFiles,
    rejects_path: str | None = None,
) -> DataFrame:
    """Rate every stored record that belongs to an active postpaid subscriber.

    Lookup keys with conflicting rows are excluded and their counts are logged. The full list is
    written to the new directory ``rejects_path``, if one is given.
    """
    cleaned = read_cleaned(spark, store_path)
    lookups = files.read(spark)
    rejects = find_conflicting_lookup_keys(*lookups)
    if rejects_path:
        write_lookup(rejects, rejects_path)
    for summary in (
        rejects.groupBy("lookup").agg(count("*"), F.min("lookup_key")).collect()
    ):
        log.warning("%s: ignoring %d key(s) with differing rows, such as %r", *summary)
    return rated_report(rate(cleaned, *lookups))


def mediate_then_rate(
    spark: SparkSession,
    source: Channel,
    store_path: str,
    checkpoint: str,
    files: LookupFiles,
    cutoff: date | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Mediate the messages received since the last run, then rate the whole store.

    The whole store is re-rated because new volumes change a customer's mean, which changes the
    charge for earlier records with unknown volume.
    """
    await_termination(
        start_mediation(
            source.read_stream(spark), store_path, StreamRun(checkpoint), cutoff
        )
    )
    return rate_store(spark, store_path, files, rejects_path)


def stage_dataset(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[str, LookupFiles]:
    """Stage a dataset in a new ``folder`` as a cleaned store and CSV lookups, leaving rows unchanged."""
    store_path = f"{folder}/cleaned"
    paths = [f"{folder}/{lookup.name}" for lookup in LOOKUPS]
    tables = read_lookup_tables(spark, data_dir)
    with ThreadPoolExecutor(len(tables) + 1) as pool:
        exports = pool.map(write_lookup, tables, paths)
        line_breaks_future = pool.submit(has_line_breaks, tables[0])
        write_cleaned(read_table(spark, data_dir, "cdr_history"), store_path)
        list(exports)
    # Multiline CSV files are not splittable, which only matters for the subscriptions table.
    multiline = LOOKUPS if line_breaks_future.result() else (CATALOG, RATE_PLANS)
    return store_path, LookupFiles(
        *paths, multiline=[lookup.name for lookup in multiline]
    )


def rate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dataset as job input files and rate its usage history."""
    store_path, files = stage_dataset(
        spark, data_dir, new_scratch_path(spark, "rating")
    )
    return rate_store(spark, store_path, files)


def mediate_and_rate(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Stage the dataset's history, mediate its messages into the same store, and rate both."""
    staging_dir = new_scratch_path(spark, "mediate-and-rate")
    store_path, files = stage_dataset(spark, data_dir, staging_dir)
    source = open_message_archive(data_dir)
    return mediate_then_rate(
        spark, source, store_path, f"{staging_dir}/checkpoint", files, cutoff
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber, product and price keys that rating ignores because their rows conflict."""
    return find_conflicting_lookup_keys(*read_lookup_tables(spark, data_dir))


def explain_charges(rated: DataFrame) -> DataFrame:
    """Return each charge with its pricing inputs and the legacy status shown on older bills."""
    cost = col("cost")
    return rated.select(
        *RATED_COLUMNS,
        "record_type",
        "event_ts",
        "rate_plan_id",
        "unit",
        "rate_type",
        "free_units",
        "tier_threshold",
        "tier_price",
        "user_mean_mb",
        "units_source",
        price_band(col("billable_units"), cost).alias("band"),
        legacy_status(col("data_volume_mb"), col("duration_sec"), cost).alias(
            "legacy_status"
        ),
    )


def rating_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a breakdown of every charge in the usage history, for resolving billing disputes."""
    return explain_charges(rate_history(spark, data_dir))
