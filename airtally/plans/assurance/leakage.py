"""Revenue leakage reports that track usage lost between ingestion and rating."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
    when,
)

from airtally.config import FEED_START, UNKNOWN
from airtally.functions.aggregates import ratio, sum_or_zero, total
from airtally.functions.pricing import TIERED, has_known_rate_type, clean_volume
from airtally.functions.records import INTERNATIONAL_CALL, call_seconds, is_type
from airtally.functions.utc import utc_date, utc_month
from airtally.operators.lookups import (
    CATALOG,
    RATE_PLANS,
    SUBSCRIPTIONS,
    deduplicate_by_key,
    drop_conflicting_keys,
)
from airtally.operators.mediation import (
    mediate,
    mediate_without_cutoff,
    rejection_reason,
)
from airtally.operators.rating import (
    ACTIVE,
    POSTPAID,
    Tariff,
    apply_tariff,
    join_subscriber_plan,
    filter_eligible_subscribers,
    compute_mean_volume,
    price,
    rate,
    with_customer_id,
)
from airtally.operators.skew import fits_broadcast
from airtally.plans.inputs import (
    read_billed_subscribers,
    read_current_tariff,
    read_lookup_tables,
    rate_history,
    read_usage_history,
)
from airtally.scratch import materialize
from airtally.sources.dataset import read_table


def reconcile_raw_records(
    raw: DataFrame, subscribers: DataFrame, tariff: Tariff, cutoff: date | None = None
) -> DataFrame:
    """Aggregate raw record counts and revenue by received date and ``outcome``.

    The outcome is the mediation rejection reason, ``ineligible`` if the record matches none of the
    billed ``subscribers``, or otherwise its rating status. Every record is counted exactly once.
    """
    validated = raw.select("received_ts", rejection_reason(cutoff).alias("outcome"))
    cleaned = mediate(raw, cutoff)
    billed = subscribers.withColumn("billed", lit(True))
    priced = price(
        join_subscriber_plan(
            with_customer_id(cleaned), billed, compute_mean_volume(cleaned), "left"
        ),
        tariff,
    )
    outcome = when(col("billed"), col("rating_status")).otherwise("ineligible")
    return (
        priced.select("received_ts", outcome.alias("outcome"), "cost")
        .unionByName(validated.dropna(subset="outcome"), allowMissingColumns=True)
        .groupBy(utc_date("received_ts").alias("received_date"), "outcome")
        .agg(count("*").alias("records"), total("cost").alias("cost"))
    )


def record_reconciliation(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Reconcile every record in the dataset's raw feed from ingestion through rating."""
    raw = read_table(spark, data_dir, "raw_cdrs")
    return reconcile_raw_records(
        raw,
        read_billed_subscribers(spark, data_dir),
        read_current_tariff(spark, data_dir),
        cutoff,
    )


def compute_cutoff_losses(rated: DataFrame) -> DataFrame:
    """Sum the charges for late-arriving usage that a same-day cutoff drops, by received date.

    ``next_day_cost`` is the part of ``lost_cost`` that a one-day grace period would recover.
    """
    days_late = datediff(utc_date("received_ts"), utc_date())
    cost = col("cost")
    return (
        rated.groupBy(utc_date("received_ts").alias("received_date"))
        .agg(
            count("*").alias("records"),
            count_if(days_late > 0).alias("lost_records"),
            total(cost).alias("cost"),
            total(when(days_late > 0, cost)).alias("lost_cost"),
            total(when(days_late == 1, cost)).alias("next_day_cost"),
        )
        .withColumn("lost_share", ratio(col("lost_cost"), col("cost")))
    )


def cutoff_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw feed's daily revenue loss under mediation's default same-day cutoff."""
    cleaned = mediate_without_cutoff(read_table(spark, data_dir, "raw_cdrs"))
    return compute_cutoff_losses(rate(cleaned, *read_lookup_tables(spark, data_dir)))


def compute_unknown_destination_exposure(
    rated_calls: DataFrame, tariff: Tariff
) -> DataFrame:
    """Estimate revenue at risk from rating calls to unknown numbers as national, by month and plan.

    ``worst_loss`` is the additional charge if all of them were international. ``likely_loss`` scales
    it by the international share of each customer's calls to known numbers that month. For customers
    with no such calls, it falls back to the plan's monthly share, then the overall share, then 0.5.
    Only calls that can be priced at both rates contribute to the amounts.
    """
    is_unknown = col("callee_id") == UNKNOWN
    calls = rated_calls.select(
        *("customer_id", "rate_plan_id", "event_ts", "callee_id", "billable_units"),
        (col("product_code") == INTERNATIONAL_CALL).alias("abroad"),
        col("cost").alias("charged"),
        when(is_unknown, INTERNATIONAL_CALL).alias("product_code"),
    )
    per_customer = (
        apply_tariff(calls, tariff)
        .groupBy(utc_month().alias("usage_month"), "rate_plan_id", "customer_id")
        .agg(
            count_if(is_unknown).alias("calls"),
            total(col("cost") - col("charged")).alias("loss"),
            count_if(~is_unknown & col("abroad")).alias("abroad"),
            count_if(~is_unknown).alias("known"),
        )
    )
    intl_share = ratio(col("abroad"), col("known"))
    loss = col("loss").cast("double")
    per_plan = per_customer.groupBy("usage_month", "rate_plan_id").agg(
        count_if(col("calls") > 0).alias("customers"),
        *(F.sum(name).alias(name) for name in ("calls", "abroad", "known")),
        total("loss").alias("worst_loss"),
        sum_or_zero(loss * intl_share).alias("estimated"),
        sum_or_zero(when(intl_share.isNull(), loss)).alias("open"),
    )
    month_window = Window.partitionBy("usage_month")
    overall_share = ratio(
        F.sum("abroad").over(month_window), F.sum("known").over(month_window)
    )
    likely_loss = col("estimated") + col("open") * coalesce(
        intl_share, overall_share, lit(0.5)
    )
    output_cols = "usage_month", "rate_plan_id", "customers", "calls", "worst_loss"
    return per_plan.select(*output_cols, likely_loss.alias("likely_loss")).where(
        col("calls") > 0
    )


def unknown_callee_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate historical revenue lost by rating calls to unknown numbers as national."""
    return compute_unknown_destination_exposure(
        rate_history(spark, data_dir, "voice"), read_current_tariff(spark, data_dir)
    )


def summarize_unbilled_usage(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate usage for each originator excluded from rating, with the exclusion ``reason``."""
    per_customer = usage.groupBy("customer_id").agg(
        count("*").alias("records"),
        sum_or_zero(call_seconds()).alias("voice_sec"),
        count_if(is_type("sms")).alias("texts"),
        total(when(is_type("data"), clean_volume())).alias("data_mb"),
        F.max("event_ts").alias("last_ts"),
    )
    reason = (
        when(col("conflict").isNull(), "unknown")
        .when(col("conflict"), "conflict")
        .when(~col("status").eqNullSafe(ACTIVE), "not_active")
        .when(~col("subscription_type").eqNullSafe(POSTPAID), "not_postpaid")
    )
    return (
        per_customer.join(
            deduplicate_by_key(subscriptions, SUBSCRIPTIONS), "customer_id", "left"
        )
        .select("customer_id", reason.alias("reason"), *per_customer.columns[1:])
        .dropna(subset="reason")
    )


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored usage whose originator is unknown, ambiguous, inactive or not postpaid."""
    return summarize_unbilled_usage(
        read_usage_history(spark, data_dir),
        read_table(spark, data_dir, "subscriptions"),
    )


def summarize_unpriced_usage(rated: DataFrame, tariff: Tariff) -> DataFrame:
    """Aggregate unpriced usage by plan and product, with the ``reason`` the tariff lookup failed."""
    totals = (
        rated.where(col("cost").isNull())
        .groupBy(*RATE_PLANS.keys)
        .agg(
            count("*").alias("records"),
            count_distinct("customer_id").alias("customers"),
            total("billable_units").alias("units"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    products = tariff.catalog.select(
        "product_code", "rate_type", lit(True).alias("listed")
    )
    prices = tariff.plans.select(*RATE_PLANS.keys, lit(True).alias("priced"))
    reason = (
        when(col("listed").isNull(), "unknown_product")
        .when(~has_known_rate_type(), "unknown_rate_type")
        .when(col("priced").isNull(), "no_tariff")
        .otherwise("incomplete_tariff")
    )
    return (
        totals.join(products, "product_code", "left")
        .join(prices, list(RATE_PLANS.keys), "left")
        .select(*RATE_PLANS.keys, reason.alias("reason"), *totals.columns[2:])
    )


def unmatched_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's unpriced usage by plan, product and cause, so the tariff can be mended."""
    return summarize_unpriced_usage(
        rate_history(spark, data_dir), read_current_tariff(spark, data_dir)
    )


def _cross_join_plans_and_products(
    plan_ids: DataFrame, product_codes: DataFrame
) -> DataFrame:
    """Cross join plans and products, since the report needs one row per combination.

    Products are broadcast if their materialized size allows it. Otherwise a shuffle-and-replicate
    nested loop join is used.
    """
    products = materialize(product_codes, "product-codes")
    join_hint = "broadcast" if fits_broadcast(products) else "shuffle_replicate_nl"
    return plan_ids.crossJoin(products.hint(join_hint))


def check_tariff(
    subscriptions: DataFrame, catalog: DataFrame, plans: DataFrame
) -> DataFrame:
    """Validate every plan and product combination, returning its ``finding`` and subscriber count."""

    def union_distinct_values(
        column: str, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        return left.select(column).union(right.select(column)).dropna().distinct()

    plan_products = _cross_join_plans_and_products(
        union_distinct_values("rate_plan_id", subscriptions, plans),
        union_distinct_values("product_code", catalog, plans),
    )
    products = deduplicate_by_key(catalog, CATALOG).withColumnRenamed(
        "conflict", "product_conflict"
    )
    prices = deduplicate_by_key(plans, RATE_PLANS).withColumnRenamed(
        "conflict", "price_conflict"
    )
    billed = filter_eligible_subscribers(
        drop_conflicting_keys(subscriptions, SUBSCRIPTIONS)
    )

    is_tiered = col("rate_type") == TIERED
    missing_base = col("unit_price").isNull() | col("free_units").isNull()
    missing_tier = col("tier_threshold").isNull() | col("tier_price").isNull()
    finding = (
        when(col("product_conflict").isNull(), "unknown_product")
        .when(col("product_conflict") | col("price_conflict"), "conflict")
        .when(~has_known_rate_type(), "unknown_rate_type")
        .when(col("price_conflict").isNull(), "no_tariff")
        .when(missing_base | (is_tiered & missing_tier), "incomplete")
        .when(
            least("unit_price", "free_units", "tier_threshold", "tier_price") < 0,
            "negative",
        )
        .when(is_tiered & (col("tier_threshold") < col("free_units")), "inverted")
        .otherwise("ok")
    )
    return (
        plan_products.join(products, "product_code", "left")
        .join(prices, list(RATE_PLANS.keys), "left")
        .join(billed.groupBy("rate_plan_id").count(), "rate_plan_id", "left")
        .select(
            *RATE_PLANS.keys,
            finding.alias("finding"),
            coalesce("count", lit(0)).alias("subscribers"),
        )
    )


def tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every plan can price every product. Run this before rating."""
    return check_tariff(*read_lookup_tables(spark, data_dir))
