"""Revenue breakdown reports. Each pre-aggregates charges to a few rows per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    trunc,
)

from airtally.functions.aggregates import ratio, total
from airtally.functions.utc import utc_month
from airtally.operators.groups import top_n_per_group, null_safe_join
from airtally.plans.inputs import read_billed_subscribers, rate_history
from airtally.schemas import TOTAL


def build_revenue_cube(rated: DataFrame) -> DataFrame:
    """Build a cube of monthly revenue and exact customer counts by region, plan and product.

    Rolled-up dimensions are null. The ``total_mask`` bitmask distinguishes them from nulls in the
    data: 4 for region, 2 for plan and 1 for product.

    Each customer has one region and one plan, so customer counts are additive across both. Only the
    product rollup needs customer-level rows; the rest of the cube is built from a small aggregate.
    """
    segment_keys = ["usage_month", "region", "rate_plan_id"]
    measures = ("records", "unmatched_records", "customers", "revenue")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    customer_keys = [*segment_keys, "customer_id"]
    product_keys = ["product_code", "all_products"]
    per_customer = (
        rated.withColumn("usage_month", utc_month())
        .groupingSets(
            [[*customer_keys, "product_code"], customer_keys],
            *customer_keys,
            "product_code",
        )
        .agg(
            grouping("product_code").alias("all_products"),
            F.count("*").alias("records"),
            count_if(col("cost").isNull()).alias("unmatched_records"),
            lit(1).alias("customers"),
            total("cost").alias("revenue"),
        )
    )
    base_keys = ["usage_month", *product_keys]
    grouping_sets = [
        [*base_keys, *dims]
        for dims in ([], ["region"], ["rate_plan_id"], ["region", "rate_plan_id"])
    ]
    total_mask = (
        grouping("region") * 4 + grouping("rate_plan_id") * 2 + col("all_products")
    )
    return (
        per_customer.groupBy(*segment_keys, *product_keys)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *segment_keys, *product_keys)
        .agg(total_mask.cast("int").alias("total_mask"), *sum_exprs)
        .select(
            "usage_month",
            "total_mask",
            "region",
            "rate_plan_id",
            "product_code",
            *measures,
        )
        .withColumn("revenue", col("revenue").cast(TOTAL))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical monthly revenue by region, plan and product, including all subtotals."""
    return build_revenue_cube(rate_history(spark, data_dir))


def get_top_spenders(rated: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by spend per month and region, with their revenue share."""
    group_keys = ["usage_month", "region"]
    spenders = (
        rated.groupBy(utc_month().alias("usage_month"), "region", "customer_id")
        .agg(total("cost").alias("spend"))
        .where(col("spend") > 0)
    )
    top_customers = top_n_per_group(
        spenders, group_keys, [desc("spend"), "customer_id"], count, "place"
    )
    revenue = spenders.groupBy(group_keys).agg(F.sum("spend").alias("revenue"))
    share = ratio(col("spend"), col("revenue"))
    return null_safe_join(top_customers, revenue, group_keys).select(
        *group_keys, "place", "customer_id", "spend", share.alias("revenue_share")
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-spending customers per region and month in the usage history."""
    return get_top_spenders(rate_history(spark, data_dir))


def aggregate_revenue_by_cohort(rated: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Aggregate activity and revenue by activation month and usage month.

    Cohort size counts all billed ``subscribers`` in the cohort, including those with no usage.
    """
    cohort_month = trunc("activation_date", "month").alias("cohort_month")
    cohort_sizes = subscribers.groupBy(cohort_month).agg(
        F.count("*").alias("cohort_size")
    )
    activity = rated.groupBy(cohort_month, utc_month().alias("usage_month")).agg(
        count_distinct("customer_id").alias("active_customers"),
        total("cost").alias("revenue"),
    )
    cohort_size = col("cohort_size")
    return null_safe_join(activity, cohort_sizes, ["cohort_month"]).select(
        *("cohort_month", "usage_month", "cohort_size", "active_customers", "revenue"),
        ratio(col("active_customers"), cohort_size).alias("active_share"),
        ratio(col("revenue"), cohort_size).alias("revenue_per_subscriber"),
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity and revenue over time for each monthly activation cohort."""
    return aggregate_revenue_by_cohort(
        rate_history(spark, data_dir), read_billed_subscribers(spark, data_dir)
    )
