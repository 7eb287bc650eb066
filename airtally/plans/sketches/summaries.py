"""Distinct counts, quantiles, heavy hitters and set membership using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    trunc,
    when,
    xxhash64,
)

from airtally.functions.records import counterparty, is_type, null_if_unknown
from airtally.functions.utc import utc_date
from airtally.operators.bloom import build_filter, probe_filter
from airtally.operators.skew import join_lookup
from airtally.plans.inputs import read_usage_history
from airtally.schemas import BINARY, DATE, LONG, STRING, build_schema
from airtally.scratch import materialize, new_scratch_path
from airtally.sources.dataset import read_table
from airtally.sources.table import ParquetTable

DAILY_SKETCH_SCHEMA = build_schema(
    cell_id=STRING, usage_date=DATE, records=LONG, originators=BINARY
)
# 2**13 registers: about 4 KB per sketch, with a standard error of 1.2%.
_HLL_PRECISION = 13


def store_daily_sketches(
    usage: DataFrame, path: str, delivery_id: str | None = None
) -> DataFrame:
    """Append a HyperLogLog sketch of originators per cell and day, and return the full table.

    Sketches are mergeable, so late-arriving usage is appended as another row for the same day. Phone
    numbers are hashed first because the sketch ignores empty strings.
    """
    sketches = (
        usage.dropna(subset="customer_id")
        .groupBy("cell_id", utc_date().alias("usage_date"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION).alias(
                "originators"
            ),
        )
    )
    table = ParquetTable(usage.sparkSession, path, DAILY_SKETCH_SCHEMA)
    table.append(sketches, delivery_id)
    return table.read()


def estimate_active_subscribers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct originators per cell and month. Subtotal rows have a null cell or month."""
    return (
        daily_sketches.groupBy(
            "cell_id", trunc("usage_date", "month").alias("usage_month")
        )
        .agg(
            F.sum("records").alias("records"),
            hll_union_agg("originators").alias("originators"),
        )
        .cube("cell_id", "usage_month")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("originators")).alias("subscribers"),
        )
    )


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active subscribers per cell and month from stored daily sketches of the usage history."""
    path = new_scratch_path(spark, "daily-sketches")
    return estimate_active_subscribers(
        store_daily_sketches(read_usage_history(spark, data_dir), path)
    )


def estimate_usage_quantiles(
    cleaned: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of call duration and data volume per product.

    The relative rank error is at most ``1 / accuracy``. Negative and non-finite values are excluded.
    Each result is an observed value, not an interpolation.
    """
    units = when(is_type("voice"), col("duration_sec")).when(
        is_type("data"), col("data_volume_mb")
    )
    quantiles = percentile_approx(
        units, [percent / 100 for percent in percentiles], accuracy
    )
    units_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        cleaned.where((units >= 0) & (units < float("inf")))
        .groupBy("record_type", "product_code")
        .agg(count("*").alias("records"), quantiles.alias("quantiles"))
        .select("*", explode(units_by_percentile).alias("percentile", "units"))
        .select("record_type", "product_code", "percentile", "records", "units")
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the historical usage distribution per product, to help set allowances and thresholds."""
    return estimate_usage_quantiles(read_table(spark, data_dir, "cdr_history"))


def find_heavy_hitter_counterparties(
    cleaned: DataFrame, threshold_divisor: int = 500
) -> DataFrame:
    """Return the phone numbers that receive at least ``1 / threshold_divisor`` of all calls and SMS.

    The first pass aggregates into a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, and at most ``threshold_divisor`` buckets can. The second pass counts only
    the phone numbers in those buckets, so the reported counts are exact.
    """
    counterparties = (
        cleaned.select(null_if_unknown(counterparty()).alias("phone_number"))
        .dropna()
        .withColumn("bucket", pmod(F.hash("phone_number"), lit(32 * threshold_divisor)))
    )
    bucket_counts = materialize(
        counterparties.groupBy("bucket").count(), "contact-buckets"
    )
    total_contacts = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_heavy_hitter = col("count") * threshold_divisor >= total_contacts
    return (
        join_lookup(
            counterparties, bucket_counts.where(is_heavy_hitter), ["bucket"], "semi"
        )
        .groupBy("phone_number")
        .count()
        .where(is_heavy_hitter)
        .withColumnRenamed("count", "contacts")
        .withColumn("total_contacts", lit(total_contacts).cast("long"))
    )


def approx_heavy_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent call and SMS recipients in the history without counting every number."""
    return find_heavy_hitter_counterparties(read_table(spark, data_dir, "cdr_history"))


def write_id_bloom_filter(cleaned: DataFrame, path: str) -> None:
    """Write a Bloom filter of the stored record ids to a new directory, using two bytes per id."""
    build_filter(cleaned, "record_id", cleaned.count()).write.parquet(path)


def probe_id_bloom_filter(raw: DataFrame, filter_path: str) -> DataFrame:
    """Return each incoming record id with its count (``arrivals``) and Bloom filter result (``maybe_stored``)."""
    id_counts = (
        raw.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(count("*").alias("arrivals"))
    )
    return probe_filter(
        id_counts,
        "record_id",
        raw.sparkSession.read.parquet(filter_path),
        "maybe_stored",
    )


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw record ids that may already be in the history, with no false negatives."""
    path = new_scratch_path(spark, "id-filter")
    write_id_bloom_filter(read_table(spark, data_dir, "cdr_history"), path)
    return probe_id_bloom_filter(read_table(spark, data_dir, "raw_cdrs"), path)
