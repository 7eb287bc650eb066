"""Intermediate results of each rating stage, run on the usage history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from airtally.functions import pricing
from airtally.functions.aggregates import total
from airtally.functions.records import is_type
from airtally.operators import rating
from airtally.operators.metrics import preview
from airtally.plans.inputs import (
    read_billed_subscribers,
    read_current_tariff,
    rate_history,
    read_usage_history,
)
from airtally.schemas import AMOUNT

_ID_COLUMNS = ("record_id", "customer_id", "product_code")
_FLAT_RATE_COLUMNS = ("billable_units", "free_units", "unit_price")
_TIERED_RATE_COLUMNS = (*_FLAT_RATE_COLUMNS, "tier_threshold", "tier_price")


def subscriber_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active postpaid subscribers and their rate plans."""
    return read_billed_subscribers(spark, data_dir).select(
        "customer_id", "rate_plan_id"
    )


def usage_with_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join billed subscribers' usage to their rate plans."""
    usage = read_usage_history(spark, data_dir).select(*_ID_COLUMNS)
    return rating.join_subscriber_plan(usage, subscriber_plans(spark, data_dir))


def usage_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored records to the product catalog."""
    usage = read_usage_history(spark, data_dir).select(*_ID_COLUMNS)
    return rating.join_product_catalog(
        usage, read_current_tariff(spark, data_dir).catalog
    )


def usage_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join billed subscribers' usage to their plan's prices and limits."""
    plans = read_current_tariff(spark, data_dir).plans
    return rating.join_rate_plans(usage_with_plan(spark, data_dir), plans)


def usage_with_whole_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join billed subscribers' usage to both the rate plans and the product catalog."""
    catalog = read_current_tariff(spark, data_dir).catalog
    return rating.join_product_catalog(usage_with_prices(spark, data_dir), catalog)


def mean_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the known data volumes for each customer with data records."""
    return rating.compute_mean_volume(read_usage_history(spark, data_dir))


def usage_with_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored records to their customer's mean data volume."""
    usage = read_usage_history(spark, data_dir).select(
        *_ID_COLUMNS, "record_type", "data_volume_mb"
    )
    return rating.join_mean_volume(usage, mean_volumes(spark, data_dir))


def imputed_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data records with their billable volume after imputation."""
    imputed_volume = pricing.impute_volume(pricing.clean_volume(), col("user_mean_mb"))
    data_records = usage_with_mean_volume(spark, data_dir).where(is_type("data"))
    return data_records.withColumn("imputed_mb", imputed_volume)


def resolved_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by status and add the status each resolves to after volume imputation."""
    status_counts = (
        read_usage_history(spark, data_dir)
        .groupBy("rating_status")
        .agg(count("*").alias("records"))
    )
    return status_counts.withColumn(
        "resolved", pricing.resolve_review(col("rating_status"))
    )


def chargeable_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored calls with their billable duration."""
    calls = (
        read_usage_history(spark, data_dir)
        .where(is_type("voice"))
        .select(*_ID_COLUMNS, "duration_sec")
    )
    return calls.withColumn("charged_sec", pricing.clamp_duration(col("duration_sec")))


def usage_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable units and their source for all stored records, billed or not."""
    usage = rating.join_mean_volume(
        read_usage_history(spark, data_dir), mean_volumes(spark, data_dir)
    )
    return rating.measure(usage).select(*_ID_COLUMNS, "billable_units", "units_source")


def flat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of flat-rate products with their pricing inputs and computed cost."""
    flat_records = rate_history(spark, data_dir).where(col("rate_type") == pricing.FLAT)
    cost = pricing.flat_cost(*map(col, _FLAT_RATE_COLUMNS))
    return flat_records.select(
        *_ID_COLUMNS, *_FLAT_RATE_COLUMNS, cost.try_cast(AMOUNT).alias("cost")
    )


def tiered_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of tiered products with their pricing inputs and computed cost."""
    tiered_records = rate_history(spark, data_dir).where(
        col("rate_type") == pricing.TIERED
    )
    cost = pricing.tiered_cost(*map(col, _TIERED_RATE_COLUMNS))
    return tiered_records.select(
        *_ID_COLUMNS, *_TIERED_RATE_COLUMNS, cost.try_cast(AMOUNT).alias("cost")
    )


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record count and cost by mediation status and rating status."""
    by_status = rate_history(spark, data_dir).groupBy(
        "mediation_status", "rating_status"
    )
    return by_status.agg(count("*").alias("records"), total("cost").alias("cost"))


def dated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the history directly from the source tables, including record type, event time and plan."""
    rated = rate_history(spark, data_dir)
    return rated.select(
        *rating.RATED_COLUMNS, "record_type", "event_ts", "rate_plan_id"
    )


def reported_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the history directly from the source tables, in the rating job's report format."""
    return rating.rated_report(rate_history(spark, data_dir))


def first_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-row preview of charges that the rating job prints."""
    return preview(reported_charges(spark, data_dir))
