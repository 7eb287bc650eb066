"""Reports on charges that a customer could reasonably dispute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from airtally.functions.aggregates import ratio, total
from airtally.functions.records import NEEDS_REVIEW
from airtally.functions.utc import utc_date, utc_month
from airtally.operators.groups import find_duplicate_candidates
from airtally.operators.rating import RECORDED
from airtally.plans.inputs import rate_history, read_usage_history
from airtally.schemas import TOTAL


def summarize_imputed_revenue(rated_data: DataFrame) -> DataFrame:
    """Summarize imputed data records, volume and revenue by month and plan.

    ``flagged_only`` counts records that were flagged for review although their volume is known.
    """
    units_source = col("units_source")
    is_imputed = units_source != RECORDED
    return (
        rated_data.groupBy(utc_month().alias("usage_month"), "rate_plan_id")
        .agg(
            count("*").alias("records"),
            count_if(units_source == "mean").alias("mean_filled"),
            count_if(units_source == "zero").alias("zero_filled"),
            count_if(~is_imputed & (col("mediation_status") == NEEDS_REVIEW)).alias(
                "flagged_only"
            ),
            total(when(is_imputed, col("billable_units"))).alias("estimated_mb"),
            total(when(is_imputed, col("cost"))).alias("estimated_cost"),
            total("cost").alias("total_cost"),
        )
        .withColumn("estimated_share", ratio(col("estimated_cost"), col("total_cost")))
    )


def imputation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much historical data revenue comes from imputed rather than measured volume."""
    return summarize_imputed_revenue(rate_history(spark, data_dir, "data"))


def find_duplicate_charges(
    rated: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Find records charged to a customer more than once. The lowest charge is due; the rest are refunded.

    Pass the unrated records as ``profile`` to make finding duplicate IDs cheaper.
    """
    return (
        find_duplicate_candidates(
            rated.dropna(subset="record_id"), ["record_id"], profile
        )
        .groupBy("customer_id", "record_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("billable_units").alias("unit_versions"),
            total("cost").alias("billed"),
            coalesce(F.min("cost"), lit(0)).cast(TOTAL).alias("due"),
        )
        .where(col("copies") >= 2)
        .withColumn("refund", (col("billed") - col("due")).cast(TOTAL))
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the refunds owed because neither mediation nor rating deduplicates records."""
    return find_duplicate_charges(
        rate_history(spark, data_dir), read_usage_history(spark, data_dir)
    )


def find_charges_before_activation(rated: DataFrame) -> DataFrame:
    """Aggregate each customer's charges for usage dated before their activation date."""
    first_ts = F.min("event_ts")
    return (
        rated.where(utc_date() < col("activation_date"))
        .groupBy("customer_id", "activation_date")
        .agg(
            first_ts.alias("first_ts"),
            datediff("activation_date", utc_date(first_ts)).alias("days_early"),
            count("*").alias("records"),
            total("cost").alias("cost"),
        )
    )


def usage_before_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers charged for usage before their activation date, which rating does not check."""
    return find_charges_before_activation(rate_history(spark, data_dir))
