"""Streaming jobs for usage rating, balances and spend alerts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airtally.config import FEED_START
from airtally.functions.aggregates import total
from airtally.functions.utc import utc_month
from airtally.operators.lookups import CATALOG, RATE_PLANS, SUBSCRIPTIONS
from airtally.operators.mediation import mediate
from airtally.operators.messages import decode_messages
from airtally.operators.rating import (
    Tariff,
    final_status,
    compute_mean_volume,
    measure,
    select_tariff_columns,
    with_cost,
    with_customer_id,
)
from airtally.operators.running import with_preceding_sum
from airtally.operators.skew import ReusableLookupJoin, join_lookup
from airtally.plans.inputs import read_billed_subscribers, read_current_tariff
from airtally.schemas import (
    AMOUNT,
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    PRICE,
    STRING,
    TOTAL,
    build_schema,
)
from airtally.scratch import cached, materialize, new_scratch_path
from airtally.sources.dataset import read_table
from airtally.sources.journal import Journal
from airtally.sources.table import ParquetTable
from airtally.streaming.ordering import OrderedQuery
from airtally.streaming.replay import replay_messages
from airtally.streaming.runner import StreamRun

SPEND_THRESHOLDS = (10, 50, 200)

LIVE_CHARGE_SCHEMA = build_schema(
    message_id=LONG,
    event_ts=TIMESTAMP,
    record_id=STRING,
    customer_id=STRING,
    product_code=STRING,
    billable_units=AMOUNT,
    unit_price=PRICE,
    cost=AMOUNT,
    rating_status=STRING,
)
_CUSTOMER_MONTH_SCHEMA = build_schema(customer_id=STRING, usage_month=DATE)
_BALANCE_KEY_SCHEMA = build_schema(_CUSTOMER_MONTH_SCHEMA, product_code=STRING)
BALANCE_SCHEMA = build_schema(
    _BALANCE_KEY_SCHEMA,
    records=LONG,
    unmatched_records=LONG,
    units=TOTAL,
    cost=TOTAL,
    last_ts=TIMESTAMP,
)
ALERT_SCHEMA = build_schema(
    _CUSTOMER_MONTH_SCHEMA,
    spend_level=INT,
    message_id=LONG,
    received_ts=TIMESTAMP,
    spend=TOTAL,
)
_MONTH_TO_DATE_SCHEMA = build_schema(_CUSTOMER_MONTH_SCHEMA, spent=TOTAL, peak=TOTAL)


@dataclass(frozen=True)
class PriceList:
    """A snapshot of subscribers, their mean volumes and a tariff, so that prices never change later."""

    accounts: ReusableLookupJoin
    products: ReusableLookupJoin
    plans: ReusableLookupJoin

    @classmethod
    def fix(
        cls, history_df: DataFrame, subscribers_df: DataFrame, tariff: Tariff
    ) -> "PriceList":
        """Snapshot the lookup tables and detect hot join keys from ``history_df``."""
        subscriptions_df = subscribers_df.select("customer_id", "rate_plan_id")
        join_specs = [
            (
                subscriptions_df.join(
                    compute_mean_volume(history_df), "customer_id", "left"
                ),
                SUBSCRIPTIONS,
                "inner",
            ),
            (select_tariff_columns(tariff.catalog), CATALOG, "left"),
            (select_tariff_columns(tariff.plans), RATE_PLANS, "left"),
        ]
        lookups = []
        usage_df = with_customer_id(history_df)
        for lookup_df, lookup, how in join_specs:
            lookups.append(
                ReusableLookupJoin(
                    materialize(lookup_df, lookup.name), lookup.keys, how, usage_df
                )
            )
            usage_df = lookups[-1].join(usage_df)
        return cls(*lookups)

    def charge(self, cleaned_df: DataFrame) -> DataFrame:
        """Rate the records of billed subscribers in a single pass."""
        enriched_df = self.plans.join(
            self.products.join(
                measure(self.accounts.join(with_customer_id(cleaned_df)))
            )
        )
        return final_status(with_cost(enriched_df))

    def release(self) -> None:
        """Release the cached lookup tables."""
        for lookup in (self.accounts, self.products, self.plans):
            lookup.release()


@contextmanager
def dataset_prices(spark: SparkSession, data_dir: str) -> Iterator[PriceList]:
    """Yield a price list built from a dataset's history, subscribers and tariff, and release it on exit."""
    history_df = read_table(spark, data_dir, "cdr_history")
    prices = PriceList.fix(
        history_df,
        read_billed_subscribers(spark, data_dir),
        read_current_tariff(spark, data_dir),
    )
    try:
        yield prices
    finally:
        prices.release()


def _prepare_usage_for_rating(messages: DataFrame, cutoff: date | None) -> DataFrame:
    """Mediate messages and select only the rating columns, as column pruning stops at ``foreachBatch``."""
    return mediate(decode_messages(messages), cutoff).select(
        *(
            "message_id",
            "received_ts",
            "record_id",
            "record_type",
            "event_ts",
            "rating_status",
        ),
        *(
            "caller_id",
            "sender_id",
            "user_id",
            "duration_sec",
            "data_volume_mb",
            "product_code",
        ),
    )


def start_rating(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    prices: PriceList,
    cutoff: date | None = None,
) -> StreamingQuery:
    """Append the charge for each valid message to the table at ``path``, exactly once."""
    table = ParquetTable(messages.sparkSession, path, LIVE_CHARGE_SCHEMA)
    return run.for_each_batch(
        _prepare_usage_for_rating(messages, cutoff),
        lambda batch_df, batch_id: table.append(prices.charge(batch_df), batch_id),
    )


def stream_rate_usage(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Replay and rate the dataset's messages, imputing missing volumes from its history."""
    path = new_scratch_path(spark, "live-charges")
    with dataset_prices(spark, data_dir) as prices:
        replay_messages(
            spark,
            data_dir,
            lambda stream, run: start_rating(stream, path, run, prices, cutoff),
        )
    return ParquetTable(spark, path, LIVE_CHARGE_SCHEMA).read()


def balance_table(spark: SparkSession, path: str) -> Journal:
    """Open the journal of units and charges per customer, month and product, summed from batch deltas."""
    return Journal(
        ParquetTable(spark, path, BALANCE_SCHEMA, ["usage_month"]), _merge_balances
    )


def _aggregate_balances(charges_df: DataFrame) -> DataFrame:
    return charges_df.groupBy(
        "customer_id", utc_month().alias("usage_month"), "product_code"
    ).agg(
        count("*").alias("records"),
        count_if(col("cost").isNull()).alias("unmatched_records"),
        total("billable_units").alias("units"),
        total("cost").alias("cost"),
        F.max("event_ts").alias("last_ts"),
    )


def _merge_balances(entries: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("records", "unmatched_records", "units", "cost")
    ]
    return entries.groupBy(_BALANCE_KEY_SCHEMA.names).agg(
        *sum_exprs, F.max("last_ts").alias("last_ts")
    )


def initialize_balances(history_df: DataFrame, path: str, prices: PriceList) -> None:
    """Backfill the balance table from historical usage, unless it is already initialized."""
    opening_balances_df = _aggregate_balances(prices.charge(history_df))
    balance_table(history_df.sparkSession, path).add(
        opening_balances_df, "opening-balances"
    )


def start_balances(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    prices: PriceList,
    cutoff: date | None = None,
) -> StreamingQuery:
    """Add each batch's charges to the balances of their event month, however late they arrive."""
    table = balance_table(messages.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.add(_aggregate_balances(prices.charge(batch_df)), batch_id)

    return run.for_each_batch(
        _prepare_usage_for_rating(messages, cutoff), process_batch
    )


def stream_usage_balances(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Return balances initialized from the dataset's history and updated by replaying its messages."""
    path = new_scratch_path(spark, "balances")
    with dataset_prices(spark, data_dir) as prices:
        initialize_balances(read_table(spark, data_dir, "cdr_history"), path, prices)
        replay_messages(
            spark,
            data_dir,
            lambda stream, run: start_balances(stream, path, run, prices, cutoff),
        )
    return balance_table(spark, path).read()


def alert_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of alerts that ``start_spend_alerts`` writes under ``path``."""
    return ParquetTable(spark, f"{path}/alerts", ALERT_SCHEMA)


def _merge_spend_totals(entries: DataFrame) -> DataFrame:
    spent = F.sum("spent").cast(TOTAL).alias("spent")
    peak = F.max("peak").alias("peak")
    return entries.groupBy(_CUSTOMER_MONTH_SCHEMA.names).agg(spent, peak)


def spend_table(spark: SparkSession, path: str) -> Journal:
    """Open the journal of total and peak spend per customer and month, maintained by ``start_spend_alerts``."""
    return Journal(
        ParquetTable(spark, f"{path}/totals", _MONTH_TO_DATE_SCHEMA, ["usage_month"]),
        _merge_spend_totals,
    )


def _get_month_to_date_spend(
    spend_journal: Journal, charges_df: DataFrame
) -> DataFrame:
    """Return the stored totals for only the customers and months in ``charges_df``."""
    months = charges_df.agg(collect_set("usage_month")).first()[0]
    entries = spend_journal.entries.read().where(col("usage_month").isin(months))
    customer_months_df = charges_df.select(_CUSTOMER_MONTH_SCHEMA.names).distinct()
    return _merge_spend_totals(
        join_lookup(entries, customer_months_df, _CUSTOMER_MONTH_SCHEMA.names, "semi")
    )


def _compute_spend_updates(
    charges_df: DataFrame, month_to_date_df: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Compute the spend delta, new peak and triggered ``alerts`` for each customer and month with charges.

    The peak is tracked because a misordered tariff can produce negative costs, and a total that falls
    and rises again must not trigger the same alert twice.
    """
    keys = _CUSTOMER_MONTH_SCHEMA.names
    running_totals_df = with_preceding_sum(
        charges_df, "before", col("cost"), keys, ["received_ts", "message_id"]
    )
    previous_spend = coalesce("spent", lit(0))
    previous_peak = coalesce("peak", lit(0))
    spend = (previous_spend + col("before") + col("cost")).cast(TOTAL).alias("spend")
    alert_exprs = [
        F.min(
            when(
                (spend >= threshold) & (previous_peak < threshold),
                struct(
                    "received_ts",
                    "message_id",
                    spend,
                    lit(threshold).alias("spend_level"),
                ),
            )
        )
        for threshold in levels
    ]
    return (
        join_lookup(
            running_totals_df,
            month_to_date_df,
            keys,
            "left",
            sized_like=charges_df,
            profile=charges_df,
        )
        .groupBy(keys)
        .agg(
            F.sum("cost").alias("spent"),
            greatest(F.max(previous_peak), F.max(spend)).alias("peak"),
            array_compact(array(*alert_exprs)).alias("alerts"),
        )
    )


def start_spend_alerts(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    prices: PriceList,
    cutoff: date | None = None,
    levels: Sequence[int] = SPEND_THRESHOLDS,
) -> OrderedQuery:
    """Alert once when a customer's streamed charges for a month reach each positive threshold in ``levels``.

    A batch writes its alerts before updating the totals. On replay, either the totals are still
    those the alerts were computed from, or both steps are skipped.
    """
    spark = messages.sparkSession
    alert_sink = alert_table(spark, path)
    spend_journal = spend_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not spend_journal.entries.needs(batch_id):
            return
        charges_df = (
            prices.charge(batch_df)
            .where(col("cost") != 0)
            .select(
                "customer_id",
                utc_month().alias("usage_month"),
                "received_ts",
                "message_id",
                "cost",
            )
        )
        with cached(charges_df):
            month_to_date_df = _get_month_to_date_spend(spend_journal, charges_df)
            with cached(
                _compute_spend_updates(charges_df, month_to_date_df, levels)
            ) as updates_df:
                alert_sink.append(
                    updates_df.select(*_CUSTOMER_MONTH_SCHEMA.names, inline("alerts")),
                    batch_id,
                )
                spend_journal.add(updates_df, batch_id)

    def start_query(usage_df: DataFrame, query_run: StreamRun) -> StreamingQuery:
        return query_run.for_each_batch(usage_df, process_batch)

    return OrderedQuery(_prepare_usage_for_rating(messages, cutoff), run, start_query)


def stream_spend_alerts(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START, batches: int = 1
) -> DataFrame:
    """Replay the dataset's messages in arrival order and return the resulting spend alerts."""
    path = new_scratch_path(spark, "spend")
    with dataset_prices(spark, data_dir) as prices:
        replay_messages(
            spark,
            data_dir,
            lambda stream, run: start_spend_alerts(stream, path, run, prices, cutoff),
            batches,
        )
    return alert_table(spark, path).read()
