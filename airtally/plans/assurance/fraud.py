"""Rule-based detection of fraud and bill shock."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    unix_date,
    when,
    xxhash64,
)

from airtally.functions.aggregates import sum_or_zero, total
from airtally.functions.records import call_seconds, is_type, null_if_unknown
from airtally.functions.utc import micros_to_seconds, utc_date
from airtally.operators.intervals import merge_spans, with_span
from airtally.operators.skew import join_lookup
from airtally.plans.inputs import rate_history
from airtally.schemas import TOTAL
from airtally.scratch import materialize
from airtally.sources.dataset import read_table


def find_overlapping_calls(cleaned: DataFrame) -> DataFrame:
    """Find callers with overlapping calls, with their summed ``call_sec`` and wall-clock ``busy_sec``.

    Duplicate calls count once, and a call that starts exactly when another ends does not overlap it.
    Call intervals are merged instead of compared pairwise: in a merged interval with two or more
    calls, every call overlaps another.
    """
    calls = cleaned.where(is_type("voice") & (col("duration_sec") > 0)).dropna(
        subset="caller_id"
    )
    spans = (
        calls.select("caller_id", "callee_id", "event_ts", "duration_sec")
        .distinct()
        .transform(with_span, col("duration_sec"))
        .withColumn("calls", lit(1))
    )
    return (
        merge_spans(spans, "caller_id", -1, ["calls", "duration_sec"], profile=calls)
        .groupBy("caller_id")
        .agg(
            F.sum("calls").alias("calls"),
            sum_or_zero(when(col("calls") > 1, col("calls"))).alias("overlapping"),
            F.sum("duration_sec").alias("call_sec"),
            micros_to_seconds(F.sum(col("end_us") - col("start_us"))).alias("busy_sec"),
        )
        .where(col("overlapping") > 0)
    )


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report callers with concurrent calls, which suggest cloned SIMs, gateways or duplicate records."""
    return find_overlapping_calls(read_table(spark, data_dir, "cdr_history"))


def detect_bypass_fraud(cleaned: DataFrame, min_calls: int = 15) -> DataFrame:
    """Find days on which a caller made many calls to many callees from one cell and received none.

    There must be at least half as many distinct callees as calls; exact duplicates count once.
    A first pass over a few columns filters out nearly every caller, so full records and distinct
    callees are shuffled only for the remaining candidates.
    """
    calls = cleaned.where(is_type("voice")).withColumn("call_date", utc_date())
    keys = ["caller_id", "call_date"]
    cell = null_if_unknown(col("cell_id"))
    cell_hash = when(cell.isNotNull(), xxhash64("cell_id"))
    candidates = (
        calls.groupBy(keys)
        .agg(
            count("*").alias("calls"),
            F.min(cell_hash).eqNullSafe(F.max(cell_hash)).alias("still"),
        )
        .where(col("still") & (col("calls") >= min_calls))
    )
    candidates = materialize(candidates.select(keys), "bypass-shortlist")
    incoming_calls = calls.select(col("callee_id").alias("caller_id"), "call_date")
    return (
        join_lookup(calls, candidates, keys, "semi")
        .distinct()
        .groupBy(keys)
        .agg(
            count("*").alias("calls"),
            count_distinct(null_if_unknown(col("callee_id"))).alias("callees"),
            count_distinct(cell).alias("cells"),
            sum_or_zero(call_seconds()).alias("call_sec"),
        )
        .where(
            col("calls").between(min_calls, 2 * col("callees")) & (col("cells") <= 1)
        )
        .join(
            join_lookup(incoming_calls, candidates, keys, "semi").distinct(),
            keys,
            "anti",
        )
    )


def bypass_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report callers in the CDR history that resemble SIM boxes disguising international calls as local."""
    return detect_bypass_fraud(read_table(spark, data_dir, "cdr_history"))


def detect_spend_spikes(
    rated: DataFrame,
    min_cost: int = 20,
    spike_factor: int = 10,
    days: int = 28,
    min_active_days: int = 3,
) -> DataFrame:
    """Find days costing at least ``min_cost`` and over ``spike_factor`` times the customer's daily mean.

    The mean covers the preceding ``days`` calendar days, including those without usage. A spike is
    reported only if at least ``min_active_days`` of them had usage.
    """
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-days, -1)
    )
    return (
        rated.groupBy("customer_id", utc_date().alias("usage_date"))
        .agg(total("cost").alias("day_cost"))
        .withColumns(
            {
                "prior_cost": F.sum("day_cost").over(lookback_window).cast(TOTAL),
                "prior_days": count("*").over(lookback_window).cast("int"),
            }
        )
        .where((col("day_cost") >= min_cost) & (col("prior_days") >= min_active_days))
        .where(col("day_cost") * days > col("prior_cost") * spike_factor)
    )


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a customer's charges far exceed their recent daily mean."""
    return detect_spend_spikes(rate_history(spark, data_dir))
