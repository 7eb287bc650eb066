"""Rate each record using the tariff in effect on its event date."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from airtally.functions.utc import midnight
from airtally.operators.lookups import CATALOG, RATE_PLANS, Lookup
from airtally.operators.rating import (
    RATED_COLUMNS,
    Tariff,
    join_subscriber_plan,
    final_status,
    compute_mean_volume,
    measure,
    select_tariff_columns,
    with_cost,
    with_customer_id,
)
from airtally.operators.skew import join_lookup
from airtally.plans.inputs import read_billed_subscribers, read_current_tariff
from airtally.plans.subscribers.loading import (
    NEXT_CATALOG_FILE,
    NEXT_PLANS_FILE,
    accepted,
    load_lines,
)
from airtally.schemas import DATE
from airtally.scratch import new_scratch_path
from airtally.sources.dataset import read_table

LookupVersions = Mapping[date, DataFrame]


@dataclass(frozen=True)
class ChangingTariff:
    """An initial tariff (``opening``) and later versions of its catalog and rate plans.

    Each version fully replaces the previous table at 00:00 UTC on its effective date.
    """

    opening: Tariff
    catalogs: LookupVersions = field(default_factory=dict)
    plans: LookupVersions = field(default_factory=dict)

    def price(self, usage: DataFrame) -> DataFrame:
        """Price usage enriched with plan and mean volume, in a single pass over all tariff versions.

        ``tariff_date`` is the effective date of a record's rate plans, or null for the initial version.
        """
        with_products = _join_lookup_version(
            measure(usage), CATALOG, self.opening.catalog, self.catalogs
        )
        with_terms = _join_lookup_version(
            with_products, RATE_PLANS, self.opening.plans, self.plans
        )
        effective_dates = array(lit(None).cast(DATE), *map(lit, sorted(self.plans)))
        return final_status(with_cost(with_terms)).withColumn(
            "tariff_date", effective_dates[col("edition")]
        )


def _join_lookup_version(
    usage: DataFrame, lookup: Lookup, initial: DataFrame, later: LookupVersions
) -> DataFrame:
    """Join each record to the lookup version in effect at its event time (``edition``, zero-based)."""
    tables = [initial, *(later[day] for day in sorted(later))]
    versioned_tables = (
        table.withColumn("edition", lit(index)) for index, table in enumerate(tables)
    )
    version_index = sum(
        ((col("event_ts") >= midnight(day)).cast("int") for day in later), lit(0)
    )
    all_versions = select_tariff_columns(
        reduce(DataFrame.unionByName, versioned_tables)
    )
    return join_lookup(
        usage.withColumn("edition", version_index),
        all_versions,
        [*lookup.keys, "edition"],
        "left",
    )


def load_lookup_version(lines: DataFrame, lookup: Lookup) -> LookupVersions:
    """Return a tariff file's accepted lines keyed by its earliest ``file_date``, or ``{}`` if it is empty."""
    effective_date = lines.agg(F.min("file_date")).first()[0]
    if effective_date is None:
        return {}
    validated_lines = load_lines(
        lines, lookup, new_scratch_path(lines.sparkSession, lookup.name)
    )
    return {effective_date: accepted(validated_lines).select(lookup.schema.names)}


def load_versioned_tariff(spark: SparkSession, data_dir: str) -> ChangingTariff:
    """Load the current tariff, with the proposed catalog and rate plan files as later versions."""
    lines = read_table(spark, data_dir, "tariff_lines")
    file_name = col("file_name")
    return ChangingTariff(
        read_current_tariff(spark, data_dir),
        load_lookup_version(lines.where(file_name == NEXT_CATALOG_FILE), CATALOG),
        load_lookup_version(lines.where(file_name == NEXT_PLANS_FILE), RATE_PLANS),
    )


def rate_with_versioned_tariff(
    cleaned: DataFrame, subscribers: DataFrame, tariff: ChangingTariff
) -> DataFrame:
    """Rate usage for the billed ``subscribers``. Only a record's start time determines its tariff version."""
    usage = join_subscriber_plan(
        with_customer_id(cleaned), subscribers, compute_mean_volume(cleaned)
    )
    return tariff.price(usage).select(*RATED_COLUMNS, "event_ts", "tariff_date")


def rate_with_tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate historical and later usage using the tariff in effect on each record's event date."""
    usage = read_table(spark, data_dir, "cdr_history").union(
        read_table(spark, data_dir, "cdr_later")
    )
    return rate_with_versioned_tariff(
        usage,
        read_billed_subscribers(spark, data_dir),
        load_versioned_tariff(spark, data_dir),
    )
