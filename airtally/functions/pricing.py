"""Rating expressions for billable units, costs and statuses, using decimal arithmetic.

A missing tariff value must propagate as a null cost. The rules therefore use conditionals rather
than ``greatest`` and ``least``, which skip nulls and would mask the missing value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nvl2, when
from pyspark.sql.types import DecimalType

from airtally.functions.records import NEEDS_REVIEW
from airtally.schemas import AMOUNT

FLAT = "flat"
TIERED = "tiered"
TARIFF_TERMS = ("rate_type", "free_units", "unit_price", "tier_threshold", "tier_price")

# Statuses of a rated record.
RATED = "rated"
IMPUTED = "imputed"
UNMATCHED = "unmatched"


def clean_volume(volume_col: str = "data_volume_mb") -> Column:
    """Round the volume half-up to six decimal places, returning null if it is missing, NaN or out of range."""
    return col(volume_col).try_cast(AMOUNT)


def impute_volume(volume: Column, mean_volume: Column) -> Column:
    """Fill a missing volume with the customer's mean, falling back to 0."""
    return coalesce(volume, mean_volume, lit(0))


def clamp_duration(seconds: Column) -> Column:
    """Replace null and negative call durations with 0."""
    return when(seconds > 0, seconds).otherwise(0)


def billable_units(record_type: Column, seconds: Column, megabytes: Column) -> Column:
    """Return the billable units: seconds for a call, 1 for an SMS and megabytes otherwise."""
    return (
        when(record_type == "voice", clamp_duration(seconds))
        .when(record_type == "sms", 1)
        .otherwise(megabytes)
        .cast(AMOUNT)
    )


def flat_cost(units: Column, free_units: Column, unit_price: Column) -> Column:
    """Return the unrounded cost of the units above the free allowance at a flat unit price."""
    return when(units <= free_units, 0).otherwise((units - free_units) * unit_price)


def tiered_cost(
    units: Column,
    free_units: Column,
    unit_price: Column,
    threshold: Column,
    tier_price: Column,
) -> Column:
    """Return the flat cost up to ``threshold`` plus ``tier_price`` for each unit above it."""
    is_below_tier = (units <= free_units) | (units <= threshold)
    base_band_cost = (threshold.cast("long") - free_units) * unit_price
    return when(is_below_tier, flat_cost(units, free_units, unit_price)).otherwise(
        base_band_cost + (units - threshold) * tier_price
    )


def tariff_cost(units: Column, result_type: DecimalType = AMOUNT) -> Column:
    """Compute the cost of ``units`` from the row's ``TARIFF_TERMS``, rounding half-up once.

    Returns null if the rate type is unknown, a required tariff value is missing, or the cost
    overflows ``result_type``.
    """
    rate_type, free_units, unit_price, threshold, tier_price = map(col, TARIFF_TERMS)
    return (
        when(rate_type == FLAT, flat_cost(units, free_units, unit_price))
        .when(
            rate_type == TIERED,
            tiered_cost(units, free_units, unit_price, threshold, tier_price),
        )
        .try_cast(result_type)
    )


def has_known_rate_type() -> Column:
    """Check whether the row's rate type is supported. Never returns null."""
    return coalesce(col("rate_type").isin(FLAT, TIERED), lit(False))


def price_band(units: Column, cost: Column) -> Column:
    """Return the highest price band reached (``free``, ``base`` or ``tier``), or null if ``cost`` is null."""
    is_in_tier = (col("rate_type") == TIERED) & (units > col("tier_threshold"))
    band = (
        when(units <= col("free_units"), "free")
        .when(is_in_tier, "tier")
        .otherwise("base")
    )
    return when(cost.isNotNull(), band)


def resolve_review(status: Column) -> Column:
    """Map mediation's ``needs_review`` status to ``imputed`` after rating."""
    return when(status == NEEDS_REVIEW, IMPUTED).otherwise(status)


def rated_status(status: Column, cost: Column) -> Column:
    """Return the rating status. ``unmatched`` takes precedence so that unpriced usage is always visible."""
    return (
        when(cost.isNull(), UNMATCHED)
        .when(resolve_review(status) == IMPUTED, IMPUTED)
        .otherwise(RATED)
    )


def legacy_status(volume: Column, seconds: Column, cost: Column) -> Column:
    """Return the status shown on legacy bills.

    The legacy rule requires both a volume and a call duration regardless of record type, so it marks
    nearly every record as ``imputed``. It is retained to explain those bills.
    """
    has_all_measures = volume.isNotNull() & seconds.isNotNull()
    return when(has_all_measures, nvl2(cost, lit(RATED), lit(UNMATCHED))).otherwise(
        IMPUTED
    )
