"""Alternative rating rules: pooled monthly allowances and point-in-time subscriber plans."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, greatest, lit
from pyspark.sql.types import DecimalType

from airtally.config import FEED_START
from airtally.functions.pricing import TARIFF_TERMS, tariff_cost
from airtally.functions.utc import utc_date, utc_month
from airtally.operators.mediation import mediate
from airtally.operators.rating import (
    RATED_COLUMNS,
    Tariff,
    join_subscriber_plan,
    filter_eligible_subscribers,
    compute_mean_volume,
    price,
    with_customer_id,
)
from airtally.operators.running import with_preceding_sum
from airtally.plans.inputs import read_billed_subscribers, read_current_tariff
from airtally.plans.subscribers.accounts import subscription_versions
from airtally.schemas import AMOUNT, TOTAL
from airtally.scratch import materialize
from airtally.sources.dataset import read_table

# The widest decimal type for units that Spark can multiply by a price without losing scale.
_POOL_UNITS_TYPE = DecimalType(25, 6)


def apply_pooled_allowances(
    rated: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Price records with allowances and tiers applied to cumulative monthly usage.

    A pool is one customer's usage of one product in one month. Each record is charged the marginal
    cost it adds to the pool's running total, ``used_units``, so record costs sum to the pool's cost.
    Pass unpriced usage as ``profile`` to make detecting skewed pools cheaper.
    """
    units = greatest("billable_units", lit(0))
    pools = with_preceding_sum(
        rated.select(
            *("record_id", "customer_id", "product_code", "event_ts", "billable_units"),
            *TARIFF_TERMS,
            utc_month().alias("usage_month"),
        ),
        "used_before",
        units,
        keys=["customer_id", "product_code", "usage_month"],
        order_by=["event_ts", asc_nulls_last("record_id"), "billable_units"],
        profile=(
            None if profile is None else profile.withColumn("usage_month", utc_month())
        ),
    ).withColumn("used_units", (col("used_before") + units).cast(TOTAL))

    def pool_cost(units_column: str) -> Column:
        return tariff_cost(col(units_column).try_cast(_POOL_UNITS_TYPE), TOTAL)

    cost = (pool_cost("used_units") - pool_cost("used_before")).try_cast(AMOUNT)
    return pools.select(
        *(
            "record_id",
            "customer_id",
            "product_code",
            "event_ts",
            "billable_units",
            "used_units",
        ),
        cost.alias("cost"),
    )


def rate_with_pooled_allowances(
    cleaned: DataFrame, subscribers: DataFrame, tariff: Tariff
) -> DataFrame:
    """Rate usage for the billed ``subscribers`` with monthly allowances.

    Skewed and non-skewed pools are scanned and processed in separate branches. Both need the
    accounts and their mean volumes, so these are materialized up front.
    """
    plans = subscribers.select("customer_id", "rate_plan_id")
    accounts = materialize(
        plans.join(compute_mean_volume(cleaned), "customer_id", "left"), "accounts"
    )
    usage = with_customer_id(cleaned)
    return apply_pooled_allowances(
        price(join_subscriber_plan(usage, accounts), tariff), usage
    )


def rate_pooled_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the usage history with monthly allowances instead of per-record allowances."""
    history = read_table(spark, data_dir, "cdr_history")
    return rate_with_pooled_allowances(
        history,
        read_billed_subscribers(spark, data_dir),
        read_current_tariff(spark, data_dir),
    )


def join_subscriber_version(cleaned: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each record to its mean volume and the subscriber version valid on its event date.

    Records without a billable version on that date are dropped. A customer has at most one version
    per extract, so all versions are joined and then filtered by validity period.
    """
    event_date = utc_date()
    has_started = col("valid_from").isNull() | (col("valid_from") <= event_date)
    not_expired = col("valid_to").isNull() | (event_date < col("valid_to"))
    usage = join_subscriber_plan(
        with_customer_id(cleaned),
        filter_eligible_subscribers(versions),
        compute_mean_volume(cleaned),
    )
    return usage.where(has_started & not_expired)


def rate_as_of_day(
    cleaned: DataFrame, versions: DataFrame, tariff: Tariff
) -> DataFrame:
    """Rate each record using the subscriber version valid on its event date."""
    priced = price(join_subscriber_version(cleaned, versions), tariff)
    return priced.select(*RATED_COLUMNS, "event_ts", "rate_plan_id", "version_no")


def rate_with_plan_changes(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Rate the file feed using each subscriber's plan and status as of the event date."""
    return rate_as_of_day(
        mediate(read_table(spark, data_dir, "raw_cdrs"), cutoff),
        subscription_versions(spark, data_dir),
        read_current_tariff(spark, data_dir),
    )
