"""Apply each mediation rule to the raw feed in isolation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from airtally.config import FEED_START
from airtally.functions import records
from airtally.functions.phone import valid_msisdn
from airtally.operators import mediation
from airtally.operators.metrics import count_accepted, count_by_type
from airtally.sources.dataset import read_table


def _read_raw_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_cdrs")


def _count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("records"))


def records_with_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have a record type and a timestamp."""
    return mediation.require_envelope(_read_raw_cdrs(spark, data_dir))


def fresh_records(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Return the raw records dated on or after ``cutoff``."""
    return mediation.filter_by_cutoff(_read_raw_cdrs(spark, data_dir), cutoff)


def routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of a known type, clearing fields that belong to other record types."""
    return mediation.route_by_type(_read_raw_cdrs(spark, data_dir))


def records_with_originator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have an originator (the billed party)."""
    return mediation.require_originator(_read_raw_cdrs(spark, data_dir))


def records_with_valid_originator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose originator is a valid phone number."""
    return mediation.keep_valid_originator(_read_raw_cdrs(spark, data_dir))


def records_without_empty_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records, excluding calls with a null, zero or negative duration."""
    return mediation.keep_positive_calls(_read_raw_cdrs(spark, data_dir))


def records_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with defaults for missing cells, technologies and counterparties."""
    return mediation.fill_defaults(_read_raw_cdrs(spark, data_dir))


def records_with_unknown_measures_marked(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the raw records with negative session durations set to null."""
    return mediation.mark_unknown_measures(_read_raw_cdrs(spark, data_dir))


def records_per_originator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by record type and originator."""
    return _count_by(
        _read_raw_cdrs(spark, data_dir),
        "record_type",
        records.originator().alias("customer_id"),
    )


def originator_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by originator and flag whether each originator is a valid MSISDN."""
    originator_counts = _count_by(
        _read_raw_cdrs(spark, data_dir), records.originator().alias("customer_id")
    )
    return originator_counts.withColumn("valid", valid_msisdn(col("customer_id")))


def technology_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by reported technology and add its normalized network generation."""
    technology_counts = _count_by(_read_raw_cdrs(spark, data_dir), "technology")
    return technology_counts.withColumn(
        "generation", records.network_generation(col("technology"))
    )


def counterparty_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw voice and SMS records by reported counterparty and add its cleaned value."""
    voice_and_sms = _read_raw_cdrs(spark, data_dir).where(
        col("record_type").isin("voice", "sms")
    )
    counterparty_counts = _count_by(
        voice_and_sms, records.counterparty().alias("reported")
    )
    return counterparty_counts.withColumn(
        "stored", records.clean_counterparty(col("reported"))
    )


def call_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw voice records by callee and add the product code derived from that number."""
    callee_counts = _count_by(
        _read_raw_cdrs(spark, data_dir).where(records.is_type("voice")), "callee_id"
    )
    product_code = records.voice_product(records.clean_counterparty(col("callee_id")))
    return callee_counts.withColumn("product_code", product_code)


def text_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw SMS records by reported product code and add the code assigned in its place."""
    product_counts = _count_by(
        _read_raw_cdrs(spark, data_dir).where(records.is_type("sms")), "product_code"
    )
    return product_counts.withColumn("assigned", records.sms_product())


def review_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records of each known type by mediation status (ready or needs review)."""
    status = records.mediation_status(
        col("record_type"), col("data_volume_mb"), col("session_duration_sec")
    )
    return _count_by(
        routed_records(spark, data_dir), "record_type", status.alias("rating_status")
    )


def accepted_count(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Count the raw records that pass the ingestion checks."""
    return count_accepted(_read_raw_cdrs(spark, data_dir), cutoff)


def cleaned_calls(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Mediate the raw voice records, keeping only the voice columns."""
    return mediation.clean_voice(_read_raw_cdrs(spark, data_dir), cutoff)


def cleaned_texts(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Mediate the raw SMS records, keeping only the SMS columns."""
    return mediation.clean_sms(_read_raw_cdrs(spark, data_dir), cutoff)


def cleaned_sessions(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Mediate the raw data records, keeping only the data session columns."""
    return mediation.clean_data(_read_raw_cdrs(spark, data_dir), cutoff)


def combined_services(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Union the cleaned voice, SMS and data records."""
    cleaning_steps = cleaned_calls, cleaned_texts, cleaned_sessions
    return mediation.union_feeds(
        *(step(spark, data_dir, cutoff) for step in cleaning_steps)
    )


def cleaned_feed(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Return the fully mediated feed with arrival timestamps, without writing it to the store."""
    return mediation.mediate(_read_raw_cdrs(spark, data_dir), cutoff)


def cleaned_counts(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Count the records that pass mediation, by record type."""
    return count_by_type(cleaned_feed(spark, data_dir, cutoff))
