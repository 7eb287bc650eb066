"""Traffic totals by subscriber, destination and technology."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from airtally.config import FEED_START
from airtally.functions.aggregates import counts_by_service, rounded_mean, sum_or_zero
from airtally.functions.phone import foreign_country_code
from airtally.functions.pricing import clean_volume
from airtally.functions.records import call_seconds, counterparty, is_type
from airtally.functions.utc import midnight, utc_date, utc_month, utc_week
from airtally.plans.inputs import read_known_subscribers, read_usage_history


def build_usage_profiles(
    usage: DataFrame, subscribers: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate each subscriber's usage before ``as_of`` and compute days since their last activity.

    Subscribers with no usage get zero counts.
    """
    volume = when(is_type("data"), clean_volume())
    totals = (
        usage.where(col("event_ts") < midnight(as_of))
        .groupBy("customer_id")
        .agg(
            *counts_by_service(),
            F.sum(call_seconds()).alias("voice_sec"),
            count_distinct(utc_date()).cast("int").alias("active_days"),
            rounded_mean(F.sum(volume), count(volume)).alias("mean_mb"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return (
        subscribers.select("customer_id", "rate_plan_id")
        .join(totals, "customer_id", "left")
        .fillna(0, ["calls", "texts", "data_sessions", "voice_sec", "active_days"])
        .withColumn("idle_days", datediff(lit(as_of), utc_date("last_ts")))
    )


def subscriber_usage_profile(
    spark: SparkSession, data_dir: str, as_of: date = FEED_START
) -> DataFrame:
    """Return a usage profile for every subscriber, regardless of status or activity."""
    return build_usage_profiles(
        read_usage_history(spark, data_dir),
        read_known_subscribers(spark, data_dir),
        as_of,
    )


def aggregate_international_traffic(usage: DataFrame) -> DataFrame:
    """Aggregate calls and SMS to valid international numbers by month and country code."""
    return (
        usage.withColumn("country_code", foreign_country_code(counterparty()))
        .dropna(subset="country_code")
        .groupBy(utc_month().alias("usage_month"), "country_code")
        .agg(
            count_if(is_type("voice")).alias("calls"),
            count_if(is_type("sms")).alias("texts"),
            sum_or_zero(call_seconds()).alias("call_sec"),
            count_distinct("customer_id").alias("originators"),
        )
    )


def international_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical outbound traffic by destination country, for settlement with foreign carriers."""
    return aggregate_international_traffic(read_usage_history(spark, data_dir))


def compute_technology_shares(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute each technology's share of records by week and originator region (null if unknown).

    Records are pre-aggregated by originator to avoid hot keys in the join.
    """
    week_region_window = Window.partitionBy("week_start", "region")
    return (
        usage.groupBy("customer_id", utc_week().alias("week_start"), "technology")
        .count()
        .join(subscribers.select("customer_id", "region"), "customer_id", "left")
        .groupBy("week_start", "region", "technology")
        .agg(F.sum("count").alias("records"), count("customer_id").alias("originators"))
        .withColumn(
            "record_share", col("records") / F.sum("records").over(week_region_window)
        )
    )


def technology_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network generation's weekly share by region, for planning legacy network retirement."""
    return compute_technology_shares(
        read_usage_history(spark, data_dir), read_known_subscribers(spark, data_dir)
    )
