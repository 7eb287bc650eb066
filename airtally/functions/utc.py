"""UTC date and time expressions, computed from epoch time to be independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from airtally.schemas import TOTAL

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_NAIVE_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
_ISO_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / bucket_seconds)


def utc_date(ts: Column | str = "event_ts") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_week(ts: Column | str = "event_ts") -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(ts), "week")


def utc_month(ts: Column | str = "event_ts") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str = "event_ts") -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(ts, HOUR), lit(24)).cast("int")


def is_night(ts: Column | str = "event_ts") -> Column:
    """Check whether a timestamp falls between midnight and 06:00 UTC."""
    return utc_hour(ts) < 6


def midnight(day: date | None) -> Column:
    """Return midnight UTC on ``day``. ``None`` uses the current date, which advances in a streaming query."""
    if day is None:
        return timestamp_seconds(time_bucket(current_timestamp(), DAY) * DAY)
    return lit(datetime.combine(day, time.min, timezone.utc))


def in_date_range(first_day: date, last_day: date, ts_col: str = "event_ts") -> Column:
    """Build an inclusive UTC date range filter on ``ts_col`` that supports Parquet predicate pushdown."""
    if last_day < first_day:
        raise ValueError(f"The last day, {last_day}, is before the first, {first_day}")
    return (col(ts_col) >= midnight(first_day)) & (
        col(ts_col) < midnight(last_day + timedelta(days=1))
    )


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the microseconds from ``start_ts`` to ``end_ts``."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the seconds from ``start_ts`` to ``end_ts``, rounded towards negative infinity."""
    return unix_seconds(timestamp_micros(micros_between(start_ts, end_ts)))


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to exact decimal seconds."""
    return (micros.cast("decimal(28,0)") / MICROS).cast(TOTAL)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast would also accept ``2024`` and ``12:30``, and would apply the session time zone.
    """
    with_seconds = regexp_replace(text, r"^(.{16})(?=[Z+-]|\z)", "$1:00")
    return (
        when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), concat(text, lit("Z")))
        .when(text.rlike(_ISO_DATETIME_PATTERN + r"\z"), concat(with_seconds, lit("Z")))
        .when(text.rlike(_ISO_DATETIME_PATTERN + _ISO_OFFSET_PATTERN), with_seconds)
        .try_cast("timestamp_ltz")
    )
