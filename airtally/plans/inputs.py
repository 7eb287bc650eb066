"""Dataset readers shared by most reports."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.records import is_type
from airtally.operators.lookups import LOOKUPS, SUBSCRIPTIONS, drop_conflicting_keys
from airtally.operators.rating import (
    Tariff,
    filter_eligible_subscribers,
    rate,
    with_customer_id,
)
from airtally.sources.dataset import read_table


def read_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned usage history and add ``customer_id`` to each record."""
    return with_customer_id(read_table(spark, data_dir, "cdr_history"))


def read_lookup_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the subscriptions, product catalog and rate plans as stored."""
    return [read_table(spark, data_dir, lookup.name) for lookup in LOOKUPS]


def read_known_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscriber of any status, excluding subscribers with conflicting rows."""
    return drop_conflicting_keys(
        read_table(spark, data_dir, "subscriptions"), SUBSCRIPTIONS
    )


def read_billed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active postpaid subscriber."""
    return filter_eligible_subscribers(read_known_subscribers(spark, data_dir))


def read_current_tariff(spark: SparkSession, data_dir: str) -> Tariff:
    """Build a tariff from the current product catalog and rate plans."""
    return Tariff.from_tables(
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "rate_plans"),
    )


def rate_history(
    spark: SparkSession, data_dir: str, record_type: str | None = None
) -> DataFrame:
    """Rate the usage history, optionally filtered by ``record_type``, keeping all rating columns."""
    history = read_table(spark, data_dir, "cdr_history")
    usage = history.where(is_type(record_type)) if record_type else history
    return rate(usage, *read_lookup_tables(spark, data_dir))
