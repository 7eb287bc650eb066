"""Prediction of missing network generations, which mediation otherwise fills with a default."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from airtally.config import DEFAULT_RULES, FEED_START
from airtally.functions.utc import midnight
from airtally.operators.mediation import mediate
from airtally.operators.rating import with_customer_id
from airtally.operators.skew import join_lookup
from airtally.plans.models.reporting import log_model_metrics
from airtally.scratch import materialize
from airtally.sources.dataset import read_table

GENERATIONS = ("2G", "3G", "4G", "5G")
# Smoothing pseudo-count: at each level, the coarser estimate has the weight of this many records.
_PRIOR_RECORDS = 2.0


def predict_generations(labelled: DataFrame, train_before: date) -> DataFrame:
    """Return the held-out records and those without ``actual``, with a ``predicted`` column added.

    The generation is limited by the customer's handset and by the cell's equipment, so their
    generation shares are combined as in naive Bayes. That estimate is the prior for the
    customer-cell pair, whose own records outweigh it as they accumulate. Unseen customers and cells
    fall back to the network-wide shares.
    """
    is_training = col("actual").isNotNull() & (col("event_ts") < midnight(train_before))
    count_exprs = [
        count_if(col("actual") == generation).alias(generation)
        for generation in GENERATIONS
    ]
    pair_counts = (
        labelled.where(is_training).groupBy("customer_id", "cell_id").agg(*count_exprs)
    )
    pair_counts = materialize(pair_counts, "generation-counts")
    sum_exprs = [F.sum(generation).alias(generation) for generation in GENERATIONS]
    network_counts = pair_counts.agg(*sum_exprs).fillna(0).first()

    scored = to_score = labelled.where(~is_training)
    keys_by_level = {
        "cell": ["cell_id"],
        "customer": ["customer_id"],
        "pair": ["customer_id", "cell_id"],
    }
    for level, keys in keys_by_level.items():
        counts = struct(*sum_exprs, sum(map(F.sum, GENERATIONS)).alias("all"))
        level_counts = materialize(
            pair_counts.groupBy(keys).agg(counts.alias(level)), f"{level}-counts"
        )
        scored = join_lookup(scored, level_counts, keys, "left", profile=to_score)

    def smoothed_share(level: str, generation: str, prior: Column | float) -> Column:
        count, total_count = (
            coalesce(col(level)[name], lit(0)) for name in (generation, "all")
        )
        return (count + _PRIOR_RECORDS * prior) / (total_count + _PRIOR_RECORDS)

    candidates = []
    for generation in GENERATIONS:
        prior = (network_counts[generation] + 1) / (
            sum(network_counts) + len(GENERATIONS)
        )
        pair_prior = (
            smoothed_share("customer", generation, prior)
            * smoothed_share("cell", generation, prior)
            / prior
        )
        likelihood = smoothed_share("pair", generation, pair_prior)
        candidates.append(
            struct(likelihood.alias("likelihood"), lit(generation).alias("name"))
        )
    return scored.select(
        *labelled.columns, greatest(*candidates)["name"].alias("predicted")
    )


def evaluate_generation_predictions(predictions: DataFrame) -> Row:
    """Compute the accuracy of the ``model`` and the default-value ``baseline`` on held-out ``records``."""
    actual = col("actual")
    return predictions.agg(
        F.count(actual).alias("records"),
        avg((actual == col("predicted")).cast("int")).alias("model"),
        avg((actual == DEFAULT_RULES.default_technology).cast("int")).alias("baseline"),
    ).first()


def learn_missing_technology(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FEED_START,
    train_before: date = date(2024, 1, 24),
) -> DataFrame:
    """Predict generations for unlabelled and held-out feed records; log model and baseline accuracy."""
    raw = read_table(spark, data_dir, "raw_cdrs")
    technology = col("technology")
    cleaned = with_customer_id(
        mediate(raw.withColumn("reported", technology.isNotNull()), cutoff)
    )
    actual = when(col("reported") & technology.isin(*GENERATIONS), technology)
    labelled = cleaned.select(
        "record_id", "customer_id", "cell_id", "event_ts", actual.alias("actual")
    )
    predictions = predict_generations(labelled, train_before).drop("cell_id")
    predictions = materialize(predictions, "generation-predictions")
    log_model_metrics(
        "Accuracy of the network generation",
        evaluate_generation_predictions(predictions).asDict(),
    )
    return predictions
