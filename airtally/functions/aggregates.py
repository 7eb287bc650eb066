"""Aggregate expressions that preserve the precision of monetary amounts and volumes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count_if,
    lit,
    try_divide,
    when,
)

from airtally.functions.records import is_type
from airtally.schemas import AMOUNT, TOTAL

_ONE_MILLIONTH = Decimal("0.000001")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts as ``decimal(28,6)``, returning 0 if there are none."""
    return sum_or_zero(amount).cast(TOTAL)


def rounded_mean(amount_sum: Column, count: Column) -> Column:
    """Return ``amount_sum / count`` rounded half-up to six decimal places, or null if ``count`` is 0.

    Uses integer division in millionths to avoid double rounding. ``avg`` rounds to ten decimal places,
    and rounding that result again is off by a millionth for some large counts.
    """
    doubled_millionths = F.abs(amount_sum.cast(TOTAL)) * 2_000_000
    mean_millionths = call_function("div", doubled_millionths + count, count * 2)
    signed_millionths = when(amount_sum < 0, -mean_millionths).otherwise(
        mean_millionths
    )
    return when(count > 0, (signed_millionths * lit(_ONE_MILLIONTH)).cast(AMOUNT))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def counts_by_service() -> list[Column]:
    """Return the count aggregates ``calls``, ``texts`` and ``data_sessions``."""
    return [
        count_if(is_type("voice")).alias("calls"),
        count_if(is_type("sms")).alias("texts"),
        count_if(is_type("data")).alias("data_sessions"),
    ]
