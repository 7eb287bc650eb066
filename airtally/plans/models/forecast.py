"""Forecast daily record counts per cell, to plan capacity and detect missing usage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    datediff,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    zip_with,
)

from airtally.config import HISTORY_START, UNKNOWN
from airtally.functions.aggregates import sum_or_zero
from airtally.functions.utc import in_date_range, utc_date
from airtally.plans.models.reporting import log_model_metrics
from airtally.scratch import materialize
from airtally.sources.dataset import read_table

_WEEKDAYS = range(7)
_HALF_LIFE_DAYS = 21
# Weight of the network-wide weekly seasonality prior, in records of the cell's own traffic.
_PRIOR_RECORDS = 2_000


def _sum_by_weekday(value: Column) -> Column:
    weekday = F.weekday("traffic_date")
    return array(*(sum_or_zero(when(weekday == day, value)) for day in _WEEKDAYS))


def _fit_cell_models(training_df: DataFrame, origin: date) -> DataFrame:
    """Compute each cell's ``weekly_level``, weekly seasonality (``rhythm``) and ``last_week`` counts."""
    record_count = col("records")
    weekday_totals = training_df.agg(_sum_by_weekday(record_count)).first()[0]
    network_seasonality = lit(
        [
            (total + 1) / (sum(weekday_totals) + len(weekday_totals))
            for total in weekday_totals
        ]
    )

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    age_days = datediff(lit(origin), "traffic_date")
    cell_stats = training_df.groupBy("cell_id").agg(
        F.sum(record_count).alias("records"),
        _sum_by_weekday(record_count).alias("by_weekday"),
        _sum_by_weekday(when(age_days <= 7, record_count)).alias("last_week"),
        F.sum(record_count * F.pow(decay, age_days)).alias("weighted_records"),
        F.max(age_days).alias("days_known"),
    )
    seasonality = zip_with(
        "by_weekday",
        network_seasonality,
        lambda count, prior_share: (count + _PRIOR_RECORDS * prior_share)
        / (record_count + _PRIOR_RECORDS),
    )
    # Days without traffic have no row, so include them in the denominator to count them as zeros.
    weighted_weeks = aggregate(
        sequence(lit(1), greatest("days_known", lit(7))),
        lit(0.0),
        lambda acc, days_ago: acc
        + F.pow(decay, days_ago)
        * get("rhythm", pmod(origin.weekday() - days_ago, lit(7))),
    )
    return cell_stats.withColumn("rhythm", seasonality).select(
        "cell_id",
        "rhythm",
        "last_week",
        (col("weighted_records") / weighted_weeks).alias("weekly_level"),
    )


def forecast_cells(
    cleaned: DataFrame, first_day: date, origin: date, days: int = 14
) -> DataFrame:
    """Forecast each known cell's traffic for ``days`` days from ``origin``, training on earlier days.

    ``forecast`` is the cell's exponentially weighted level times its weekly seasonality. For low-traffic
    cells, seasonality shrinks toward the network average. The output also includes the ``actual`` count
    and a seasonal naive ``baseline``: the count on the same weekday in the week before ``origin``.
    """
    last_day = origin + timedelta(days=days - 1)
    daily_counts = (
        cleaned.where(in_date_range(first_day, last_day) & (col("cell_id") != UNKNOWN))
        .groupBy("cell_id", utc_date().alias("traffic_date"))
        .agg(F.count("*").alias("records"))
    )
    daily_counts = materialize(daily_counts, "daily-traffic")
    weekday = F.weekday("traffic_date")
    return (
        _fit_cell_models(daily_counts.where(col("traffic_date") < origin), origin)
        .withColumn("traffic_date", explode(sequence(lit(origin), lit(last_day))))
        .join(daily_counts, ["cell_id", "traffic_date"], "left")
        .select(
            "cell_id",
            "traffic_date",
            coalesce("records", lit(0)).alias("actual"),
            get("last_week", weekday).alias("baseline"),
            (col("weekly_level") * get("rhythm", weekday)).alias("forecast"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> Row:
    """Return total actual ``records`` and the sum of absolute errors for ``model`` and ``baseline``."""
    actual = col("actual")
    return forecasts.agg(
        sum_or_zero(actual).alias("records"),
        F.sum(F.abs(col("forecast") - actual)).alias("model"),
        F.sum(F.abs(col("baseline") - actual)).alias("baseline"),
    ).first()


def forecast_cell_traffic(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    origin: date = date(2023, 12, 20),
) -> DataFrame:
    """Return a two-week forecast with actuals for each cell, and log the model and baseline errors."""
    forecasts = forecast_cells(
        read_table(spark, data_dir, "cdr_history"), first_day, origin
    )
    log_model_metrics(
        "Summed absolute error of the cell forecast",
        evaluate_forecasts(forecasts).asDict(),
    )
    return forecasts
