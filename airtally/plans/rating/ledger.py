"""A persistent charge ledger that rates new usage incrementally.

Only charges for estimated volumes can change, when new records shift the customer's mean. Those
charges have their own partition and volume totals are stored in a separate table, so a delivery
never reads or rewrites the measured charges, which make up most of the ledger.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from airtally.config import FEED_START
from airtally.functions.aggregates import total
from airtally.functions.pricing import rated_status
from airtally.operators.mediation import mediate
from airtally.operators.rating import (
    RECORDED,
    Tariff,
    apply_tariff,
    join_mean_volume,
    join_subscriber_plan,
    compute_means_from_totals,
    price,
    aggregate_volume_totals,
    with_customer_id,
)
from airtally.plans.inputs import read_billed_subscribers, read_current_tariff
from airtally.schemas import (
    AMOUNT,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    PRICE,
    STRING,
    TOTAL,
    build_schema,
)
from airtally.scratch import materialize, new_scratch_path
from airtally.sources.dataset import read_table
from airtally.sources.table import ParquetTable

CHARGE_SCHEMA = build_schema(
    record_id=STRING,
    customer_id=STRING,
    event_ts=TIMESTAMP,
    rate_plan_id=STRING,
    product_code=STRING,
    billable_units=AMOUNT,
    unit_price=PRICE,
    cost=AMOUNT,
    rating_status=STRING,
    first_cost=AMOUNT,
    mediation_status=STRING,
    delivery_id=STRING,
    estimated=BOOLEAN,
)
VOLUME_TOTALS_SCHEMA = build_schema(
    customer_id=STRING, volume_sum=TOTAL, volume_count=LONG
)


class RatedLedger:
    """Charges for all posted deliveries, equivalent to rating them in a single batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.charges = ParquetTable(
            spark, f"{path}/charges", CHARGE_SCHEMA, ["estimated"]
        )
        self.volumes = ParquetTable(spark, f"{path}/volumes", VOLUME_TOTALS_SCHEMA)

    def post(
        self,
        delivery_id: str,
        cleaned: DataFrame,
        subscribers: DataFrame,
        tariff: Tariff,
    ) -> None:
        """Add a delivery's charges and reprice stale estimates. Idempotent per ``delivery_id``."""
        self.volumes.append(aggregate_volume_totals(cleaned), delivery_id)
        if not self.charges.needs(delivery_id):
            return
        means = self._current_means()
        usage = join_subscriber_plan(with_customer_id(cleaned), subscribers, means)
        new_charges = price(usage, tariff).withColumns(
            {
                "first_cost": col("cost"),
                "delivery_id": lit(delivery_id),
                "estimated": col("units_source") != RECORDED,
            }
        )
        current_estimate = coalesce("user_mean_mb", lit(0))
        is_stale = col("billable_units") != current_estimate

        def find_stale_charges(stored_charges: DataFrame) -> DataFrame:
            return join_mean_volume(stored_charges.where("estimated"), means).where(
                is_stale
            )

        def reprice_and_merge(estimated_charges: DataFrame) -> DataFrame:
            unchanged = join_mean_volume(estimated_charges, means).where(~is_stale)
            repriced = (
                find_stale_charges(estimated_charges)
                .drop("unit_price")
                .withColumn("billable_units", current_estimate)
                .transform(apply_tariff, tariff)
                .withColumn(
                    "rating_status", rated_status(col("mediation_status"), col("cost"))
                )
            )
            charge_dfs = (
                df.select(CHARGE_SCHEMA.names)
                for df in (unchanged, repriced, new_charges)
            )
            return reduce(DataFrame.union, charge_dfs)

        self.charges.rewrite(find_stale_charges, reprice_and_merge, delivery_id)

    def movements(self, delivery_id: str) -> DataFrame:
        """Return each customer's cost for one delivery and adjustments to all others since posting."""
        is_new = col("delivery_id") == delivery_id
        cost = col("cost")
        first_cost = col("first_cost")
        cost_before = total(when(~is_new, first_cost))
        return (
            self.charges.read()
            .groupBy("customer_id")
            .agg(
                count_if(~is_new).alias("old_records"),
                count_if(is_new).alias("new_records"),
                count_if(~is_new & ~cost.eqNullSafe(first_cost)).alias(
                    "adjusted_records"
                ),
                cost_before.alias("cost_before"),
                (total(when(~is_new, cost)) - cost_before)
                .cast(TOTAL)
                .alias("adjustment"),
                total(when(is_new, cost)).alias("new_cost"),
                total(cost).alias("cost_after"),
            )
        )

    def _current_means(self) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("volume_sum", "volume_count")]
        return materialize(
            compute_means_from_totals(
                self.volumes.read().groupBy("customer_id").agg(*sums)
            ),
            "means",
        )


def rate_incrementally(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Post the history and then the file feed to a new ledger; return the feed's impact per customer."""
    rating_inputs = read_billed_subscribers(spark, data_dir), read_current_tariff(
        spark, data_dir
    )
    ledger = RatedLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.post("history", read_table(spark, data_dir, "cdr_history"), *rating_inputs)
    ledger.post(
        "feed", mediate(read_table(spark, data_dir, "raw_cdrs"), cutoff), *rating_inputs
    )
    return ledger.movements("feed")
