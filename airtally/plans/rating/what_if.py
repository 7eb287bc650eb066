"""What-if analysis: re-rate usage with per-minute billing, the proposed tariff, or other plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, pmod, struct, when

from airtally.functions.aggregates import total
from airtally.functions.evaluation import evaluate_once
from airtally.functions.pricing import TARIFF_TERMS, tariff_cost
from airtally.functions.utc import MINUTE
from airtally.operators.rating import Tariff, apply_tariff, select_tariff_columns
from airtally.operators.skew import join_lookup
from airtally.plans.inputs import read_current_tariff, rate_history
from airtally.plans.subscribers.loading import load_proposed_tariff
from airtally.schemas import AMOUNT, TOTAL


def compare_call_increments(
    rated_calls: DataFrame, increment_sec: int = MINUTE
) -> DataFrame:
    """Compare call revenue per plan and product under per-second and rounded-up increment billing.

    The allowance applies after rounding up. Only calls that can be priced both ways are included.
    Calls are pre-aggregated by duration so that each distinct duration is priced once.
    """
    seconds = col("billable_units").cast("long")
    call_count = col("calls")
    rounded_seconds = seconds + pmod(-seconds, lit(increment_sec))
    costs = struct(
        tariff_cost(col("billable_units")).alias("exact"),
        tariff_cost(col("rounded").cast(AMOUNT)).alias("rounded"),
    )
    exact_cost, rounded_cost = (
        total(col(f"costs.{field}") * call_count) for field in ("exact", "rounded")
    )
    return (
        rated_calls.groupBy(
            "rate_plan_id", "product_code", "billable_units", *TARIFF_TERMS
        )
        .agg(count("*").alias("calls"), rounded_seconds.alias("rounded"))
        .withColumn("costs", evaluate_once(costs))
        .where(col("costs.exact").isNotNull() & col("costs.rounded").isNotNull())
        .groupBy("rate_plan_id", "product_code")
        .agg(
            F.sum(call_count).alias("calls"),
            F.sum(seconds * call_count).alias("actual_sec"),
            F.sum(col("rounded") * call_count).alias("rounded_sec"),
            exact_cost.alias("cost_by_second"),
            rounded_cost.alias("cost_by_minute"),
            (rounded_cost - exact_cost).cast(TOTAL).alias("cost_change"),
        )
    )


def rate_per_started_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical voice revenue with the revenue from rounding calls up to whole minutes."""
    return compare_call_increments(rate_history(spark, data_dir, "voice"))


def compare_tariffs(rated: DataFrame, proposed_tariff: Tariff) -> DataFrame:
    """Compare each customer's usage cost under the current and proposed tariffs."""
    usage = rated.select(
        "customer_id",
        "rate_plan_id",
        "product_code",
        "billable_units",
        col("cost").alias("now"),
    )
    current_cost = col("now")
    next_cost = col("cost")
    return (
        apply_tariff(usage, proposed_tariff)
        .groupBy("customer_id", "rate_plan_id")
        .agg(
            count("*").alias("records"),
            total(current_cost).alias("current_cost"),
            total(next_cost).alias("next_cost"),
            (total(next_cost) - total(current_cost)).cast(TOTAL).alias("cost_change"),
            count_if(current_cost.isNull() & next_cost.isNotNull()).alias(
                "newly_priced"
            ),
            count_if(current_cost.isNotNull() & next_cost.isNull()).alias(
                "newly_unmatched"
            ),
        )
    )


def rerate_next_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rate the usage history with the proposed tariff files and return each customer's cost change."""
    return compare_tariffs(
        rate_history(spark, data_dir), load_proposed_tariff(spark, data_dir)
    )


def recommend_plans(rated: DataFrame, tariff: Tariff) -> DataFrame:
    """Return the cheapest plan for each customer's priced records.

    A plan is a candidate only if it can price all of those records. Ties go to the current plan,
    then are broken by plan id. Each record is joined to its product's few rates and partially
    aggregated in the same task, so only totals per customer and plan are shuffled.
    """
    priced = rated.dropna(subset="cost").select(
        "customer_id",
        col("rate_plan_id").alias("current_plan"),
        "product_code",
        "rate_type",
        "billable_units",
    )
    plan_costs = (
        join_lookup(priced, select_tariff_columns(tariff.plans), ["product_code"])
        .withColumn("cost", tariff_cost(col("billable_units")))
        .groupBy("customer_id", "current_plan", "rate_plan_id")
        .agg(total("cost").alias("cost"), count("cost").alias("priced"))
        .withColumn("records", F.max("priced").over(Window.partitionBy("customer_id")))
    )
    is_plan_change = col("rate_plan_id") != col("current_plan")
    return (
        plan_costs.where(col("priced") == col("records"))
        .groupBy("customer_id", "current_plan")
        .agg(
            F.max(when(~is_plan_change, col("cost"))).alias("current_cost"),
            count("*").cast("int").alias("candidates"),
            min_by(
                "rate_plan_id", struct("cost", is_plan_change, "rate_plan_id")
            ).alias("best_plan"),
            F.min("cost").alias("best_cost"),
        )
        .withColumn("saving", (col("current_cost") - col("best_cost")).cast(TOTAL))
    )


def cheapest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest plan for each customer's usage history and the resulting saving."""
    return recommend_plans(
        rate_history(spark, data_dir), read_current_tariff(spark, data_dir)
    )
