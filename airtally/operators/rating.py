"""Rating: join each record to its subscriber and tariff, impute missing volumes, and compute its cost.

The allowance and the tier threshold apply per record, and calls are charged by the second.
Usage is shuffled at most once, and only if the subscriber table is too large to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airtally.functions.aggregates import rounded_mean
from airtally.functions.pricing import (
    billable_units,
    impute_volume,
    clean_volume,
    legacy_status,
    rated_status,
    tariff_cost,
)
from airtally.functions.records import is_type, originator
from airtally.operators.lookups import (
    CATALOG,
    RATE_PLANS,
    SUBSCRIPTIONS,
    drop_conflicting_keys,
)
from airtally.operators.skew import join_lookup

RATED_COLUMNS = (
    "record_id",
    "customer_id",
    "product_code",
    "billable_units",
    "unit_price",
    "cost",
    "rating_status",
)
ACTIVE = "active"
POSTPAID = "postpaid"
RECORDED = "recorded"


@dataclass(frozen=True)
class Tariff:
    """A product catalog and its rate plans, each with unique keys."""

    catalog: DataFrame
    plans: DataFrame

    @classmethod
    def from_tables(cls, catalog: DataFrame, plans: DataFrame) -> "Tariff":
        """Build a tariff from two manually maintained tables, dropping keys with conflicting rows."""
        return cls(
            drop_conflicting_keys(catalog, CATALOG),
            drop_conflicting_keys(plans, RATE_PLANS),
        )


def with_customer_id(records: DataFrame) -> DataFrame:
    """Add ``customer_id``, the originating number billed for the record."""
    return records.withColumn("customer_id", originator())


def filter_eligible_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the subscribers eligible for billing: those both active and postpaid."""
    is_eligible = (col("status") == ACTIVE) & (col("subscription_type") == POSTPAID)
    return subscribers.where(is_eligible).drop("status", "subscription_type")


def aggregate_volume_totals(cleaned: DataFrame) -> DataFrame:
    """Aggregate each customer's known data volumes into ``volume_sum`` and ``volume_count``."""
    return (
        cleaned.where(is_type("data") & col("user_id").isNotNull())
        .select(col("user_id").alias("customer_id"), clean_volume().alias("volume"))
        .groupBy("customer_id")
        .agg(F.sum("volume").alias("volume_sum"), count("volume").alias("volume_count"))
    )


def compute_means_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``user_mean_mb`` for each row of volume totals; null where no volume is known."""
    mean = rounded_mean(col("volume_sum"), col("volume_count"))
    return totals.select("customer_id", mean.alias("user_mean_mb"))


def compute_mean_volume(cleaned: DataFrame) -> DataFrame:
    """Compute ``user_mean_mb``, each data customer's mean known volume across products and dates."""
    return compute_means_from_totals(aggregate_volume_totals(cleaned))


def join_mean_volume(usage: DataFrame, means: DataFrame) -> DataFrame:
    """Add the customer's ``user_mean_mb`` to records of every type."""
    return join_lookup(usage, means, ["customer_id"], "left")


def join_subscriber_plan(
    usage: DataFrame,
    subscribers: DataFrame,
    means: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join subscriber columns onto ``usage``. Unmatched usage is dropped unless ``how`` is ``left``.

    ``means`` are joined to the subscribers rather than to the usage, which avoids a second join of
    the large table.
    """
    accounts = (
        subscribers if means is None else subscribers.join(means, "customer_id", "left")
    )
    return join_lookup(usage, accounts, ["customer_id"], how, sized_like=subscribers)


def select_tariff_columns(lookup: DataFrame) -> DataFrame:
    """Drop ``service_type``, which appears in both tariff tables and is not used for pricing."""
    return lookup.drop("service_type")


def join_product_catalog(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the product's unit, rate type and description; nulls for an unknown product."""
    return join_lookup(usage, select_tariff_columns(catalog), CATALOG.keys, "left")


def join_rate_plans(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's prices and limits for the product; nulls if there is no match."""
    return join_lookup(usage, select_tariff_columns(plans), RATE_PLANS.keys, "left")


def measure(usage: DataFrame) -> DataFrame:
    """Add ``billable_units`` and ``units_source`` (``recorded``, ``mean`` or ``zero``)."""
    record_type = col("record_type")
    volume = clean_volume()
    mean = col("user_mean_mb")
    units = billable_units(
        record_type, col("duration_sec"), impute_volume(volume, mean)
    )
    units_source = (
        when(record_type.isin("voice", "sms") | volume.isNotNull(), RECORDED)
        .when(mean.isNotNull(), "mean")
        .otherwise("zero")
    )
    return usage.withColumns({"billable_units": units, "units_source": units_source})


def with_cost(usage_with_tariff: DataFrame) -> DataFrame:
    """Add ``cost``, computed from each row's ``billable_units`` and tariff columns."""
    return usage_with_tariff.withColumn("cost", tariff_cost(col("billable_units")))


def apply_tariff(measured: DataFrame, tariff: Tariff) -> DataFrame:
    """Add the tariff's columns and the ``cost`` of ``billable_units`` under the row's plan."""
    return with_cost(
        join_rate_plans(join_product_catalog(measured, tariff.catalog), tariff.plans)
    )


def final_status(priced: DataFrame, legacy: bool = False) -> DataFrame:
    """Set ``rating_status`` to ``rated``, ``imputed`` or ``unmatched``.

    The status assigned during mediation is preserved as ``mediation_status``.
    """
    if legacy:
        status = legacy_status(col("data_volume_mb"), col("duration_sec"), col("cost"))
    else:
        status = rated_status(col("rating_status"), col("cost"))
    return priced.withColumns(
        {"rating_status": status, "mediation_status": col("rating_status")}
    )


def price(usage: DataFrame, tariff: Tariff) -> DataFrame:
    """Price records that already have ``rate_plan_id`` and ``user_mean_mb`` columns."""
    return (
        usage.transform(measure).transform(apply_tariff, tariff).transform(final_status)
    )


def rate(
    cleaned: DataFrame, subscriptions: DataFrame, catalog: DataFrame, plans: DataFrame
) -> DataFrame:
    """Price every cleaned record of an active postpaid subscriber.

    The result includes the record, subscriber and tariff columns along with the cost, so
    reports can select what they need; ``rated_report`` selects the standard ones.
    """
    subscribers = filter_eligible_subscribers(
        drop_conflicting_keys(subscriptions, SUBSCRIPTIONS)
    )
    usage = join_subscriber_plan(
        with_customer_id(cleaned), subscribers, compute_mean_volume(cleaned)
    )
    return price(usage, Tariff.from_tables(catalog, plans))


def rated_report(rated: DataFrame) -> DataFrame:
    """Select the seven columns that describe a charge."""
    return rated.select(*RATED_COLUMNS)
