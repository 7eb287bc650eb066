"""Expressions that extract, clean and classify usage record fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from airtally.config import DEFAULT_RULES, UNKNOWN, NetworkRules
from airtally.functions.phone import valid_msisdn

# Product codes assigned by mediation. Data records already include a product code.
NATIONAL_CALL = "VOICE_NAT"
INTERNATIONAL_CALL = "VOICE_INT"
TEXT_MESSAGE = "SMS_STD"

# Statuses of a cleaned record.
READY = "ready"
NEEDS_REVIEW = "needs_review"


def is_type(record_type: str) -> Column:
    """Check whether the record's type exactly matches ``record_type``."""
    return col("record_type") == record_type


def originator() -> Column:
    """Return the billed number, selected by record type because raw records may populate unrelated fields."""
    return (
        when(is_type("voice"), col("caller_id"))
        .when(is_type("sms"), col("sender_id"))
        .otherwise(col("user_id"))
    )


def counterparty() -> Column:
    """Return the callee or SMS recipient, or null for other record types."""
    return when(is_type("voice"), col("callee_id")).when(
        is_type("sms"), col("receiver_id")
    )


def null_if_unknown(value: Column) -> Column:
    """Replace the ``UNKNOWN`` placeholder for a cell or phone number with null."""
    return when(value != UNKNOWN, value)


def call_seconds() -> Column:
    """Return a call's duration if it is positive, or null for all other records."""
    return when(is_type("voice") & (col("duration_sec") > 0), col("duration_sec"))


def network_generation(
    technology: Column, rules: NetworkRules = DEFAULT_RULES
) -> Column:
    """Map a radio standard such as LTE to its network generation, leaving other values unchanged."""
    cases = (
        when(technology == alias, generation)
        for alias, generation in rules.technology_aliases.items()
    )
    return coalesce(*cases, technology)


def clean_counterparty(number: Column, rules: NetworkRules = DEFAULT_RULES) -> Column:
    """Replace a missing or invalid phone number with the ``UNKNOWN`` placeholder."""
    return when(valid_msisdn(number, rules), number).otherwise(UNKNOWN)


def voice_product(callee: Column, rules: NetworkRules = DEFAULT_RULES) -> Column:
    """Return the product code for a call, given its cleaned callee. Unknown callees are rated as national."""
    is_national = callee.startswith(rules.home_country_code) | (callee == UNKNOWN)
    return when(is_national, NATIONAL_CALL).otherwise(INTERNATIONAL_CALL)


def sms_product() -> Column:
    """Return the SMS product code, which is the same for every destination."""
    return lit(TEXT_MESSAGE)


def mediation_status(
    record_type: Column, volume: Column, session_seconds: Column
) -> Column:
    """Return ``needs_review`` for data records missing a volume or valid session duration, otherwise ``ready``."""
    has_valid_measures = volume.isNotNull() & (session_seconds >= 0)
    return when((record_type != "data") | has_valid_measures, READY).otherwise(
        NEEDS_REVIEW
    )
