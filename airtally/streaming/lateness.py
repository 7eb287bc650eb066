"""Late-data filtering and watermarks for event-time jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from airtally.functions.utc import micros_between

MAX_DELAY = timedelta(hours=24)
MISSING_ARRIVAL_TIME_MESSAGE = "This job needs each record's received_ts; read a topic, or Parquet files that have it"


def filter_on_time(df: DataFrame, max_delay: timedelta = MAX_DELAY) -> DataFrame:
    """Keep records received 0 to ``max_delay`` after their event time. A null ``received_ts`` fails the job.

    Lateness depends only on each record's event and arrival times, so the result is independent of
    batch boundaries, and a future-dated record cannot advance the watermark past all others.
    """
    delay_micros = micros_between(
        "event_ts", coalesce("received_ts", raise_error(MISSING_ARRIVAL_TIME_MESSAGE))
    )
    return df.where(delay_micros.between(0, max_delay // timedelta(microseconds=1)))


def with_watermark(
    on_time_df: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Add a watermark that evicts old state but drops no ``filter_on_time`` records if they arrive in order."""
    return on_time_df.withWatermark(
        "event_ts", f"{max_delay // timedelta(seconds=1) + 1} seconds"
    )
