"""Subscriber segmentation by network usage, to inform rate plan design."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
)

from airtally.functions.records import INTERNATIONAL_CALL, is_type
from airtally.functions.utc import is_night
from airtally.plans.inputs import read_usage_history
from airtally.scratch import materialize, new_scratch_path

SHARE_COLUMNS = ("sms_share", "data_share", "international_share", "night_share")
GRID_STEPS = 40
_KMEANS_RUNS = 3


def usage_shares(usage: DataFrame, min_records: int = 10) -> DataFrame:
    """Compute the ``SHARE_COLUMNS`` for each customer with enough records for reliable shares."""
    conditions = (
        is_type("sms"),
        is_type("data"),
        col("product_code") == INTERNATIONAL_CALL,
        is_night(),
    )
    shares = [
        (count_if(cond) / count("*")).alias(name)
        for name, cond in zip(SHARE_COLUMNS, conditions)
    ]
    return (
        usage.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*shares, count("*").alias("records"))
        .where(col("records") >= min_records)
        .drop("records")
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col(name) - float(value)) ** 2
            for name, value in zip(SHARE_COLUMNS, centroid)
        )

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances)).cast("int") - 1


def _fit_segments(shares: DataFrame, num_segments: int, grid_steps: int) -> Column:
    """Fit k-means with several seeds and return the best model's cluster assignment expression.

    Customers are first binned on a grid, so k-means iterates over a bounded number of weighted
    points.
    """
    grid_cells = shares.groupBy(
        *(floor(col(name) * grid_steps) for name in SHARE_COLUMNS)
    ).agg(
        array_to_vector(array(*map(avg, SHARE_COLUMNS))).alias("features"),
        count("*").alias("weight"),
    )
    points = materialize(grid_cells.select("features", "weight"), "segment-points")
    if points.isEmpty():
        return lit(0)
    estimators = (
        KMeans(k=num_segments, weightCol="weight", tol=0.002, seed=seed)
        for seed in range(_KMEANS_RUNS)
    )
    best_model = min(
        (kmeans.fit(points) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return _nearest_centroid(best_model.clusterCenters())


def segment_customers(
    usage: DataFrame,
    summary_path: str,
    num_segments: int = 5,
    grid_steps: int = GRID_STEPS,
) -> DataFrame:
    """Return each customer's usage shares and k-means ``segment``.

    Centroids are fitted on all customers, binned on a grid with ``grid_steps`` steps per share.
    The size and mean shares of each segment are written to the new directory ``summary_path``.
    """
    shares = materialize(usage_shares(usage), "usage-shares")
    segmented = shares.withColumn(
        "segment", _fit_segments(shares, num_segments, grid_steps)
    )
    means = [avg(name).alias(name) for name in SHARE_COLUMNS]
    segmented.groupBy("segment").agg(
        count("*").alias("customers"), *means
    ).write.parquet(summary_path)
    return segmented


def segment_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by historical SMS, data, international and night shares."""
    return segment_customers(
        read_usage_history(spark, data_dir), new_scratch_path(spark, "segments")
    )
