"""Exact percentiles of groups too large for ``percentile``, which holds a group in memory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

_BIN_BITS = 14


def exact_percentiles(
    histogram: DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key, one column for each entry in ``percentiles``.

    ``histogram`` holds the row count for each non-null key and integer value. Ranks combine a
    cumulative count within fixed-width bins with one across bins, so neither window grows with the
    number of rows counted.
    """
    binned = histogram.withColumn("bin", shiftright(value_col, _BIN_BITS))
    key_window = Window.partitionBy(key_col)
    bin_offsets = (
        binned.groupBy(key_col, "bin")
        .agg(F.sum(count_col).alias("in_bin"))
        .select(
            key_col,
            "bin",
            (F.sum("in_bin").over(key_window.orderBy("bin")) - col("in_bin")).alias(
                "below_bin"
            ),
            F.sum("in_bin").over(key_window).alias("in_group"),
        )
    )
    rank = col("below_bin") + F.sum(count_col).over(
        Window.partitionBy(key_col, "bin").orderBy(value_col)
    )
    percentile_exprs = [
        F.min(
            when(col("rank") * 100 >= col("in_group") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        binned.join(bin_offsets, [key_col, "bin"])
        .withColumn("rank", rank)
        .groupBy(key_col)
        .agg(*percentile_exprs)
    )
