"""Billing period close: rate all usage as of its event date and adjust previously issued bills."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from airtally.config import FEED_START, HISTORY_START
from airtally.functions.aggregates import sum_or_zero, total
from airtally.functions.utc import utc_month
from airtally.operators.mediation import mediate
from airtally.plans.billing.bills import MONEY, monthly_bills
from airtally.plans.rating.tariff_changes import ChangingTariff, load_versioned_tariff
from airtally.plans.rating.variants import join_subscriber_version
from airtally.plans.store.corrections import (
    mediate_date_range,
    quarantine_changes_without_id,
    winning_changes,
)
from airtally.plans.subscribers.accounts import subscription_versions
from airtally.schemas import DATE, LONG, STRING, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.dataset import read_table
from airtally.sources.store import CleanedStore, open_cleaned_store
from airtally.sources.table import ParquetTable

BILLING_DOCUMENT_SCHEMA = build_schema(
    customer_id=STRING,
    usage_month=DATE,
    records=LONG,
    amount_due=MONEY,
    issued_amount=MONEY,
    balance=MONEY,
    document=STRING,
)


@dataclass(frozen=True)
class Closing:
    """Parameters for one billing close. ``name`` is the idempotency key for its steps.

    Raw records dated ``cutoff`` or later are new usage. Those from ``reopened_from`` up to the cutoff
    are late-arriving and replace stored records with the same ID.
    """

    name: str
    reopened_from: date
    cutoff: date


def settle(rated: DataFrame, issued: DataFrame) -> DataFrame:
    """Reconcile charges with ``issued`` bills per customer and month, and set the ``document`` type."""
    charges = rated.select(
        "customer_id", utc_month().alias("usage_month"), "cost", lit(1).alias("record")
    )
    bills = issued.select(
        "customer_id", "usage_month", col("amount_due").alias("asked")
    )
    balance = (col("amount_due") - col("issued_amount")).cast(MONEY)
    document_type = (
        when(col("bills") == 0, "invoice")
        .when(balance > 0, "debit_note")
        .when(balance < 0, "credit_note")
        .otherwise("unchanged")
    )
    return (
        charges.unionByName(bills, allowMissingColumns=True)
        .groupBy("customer_id", "usage_month")
        .agg(
            count("record").alias("records"),
            total("cost").cast(MONEY).alias("amount_due"),
            sum_or_zero("asked").cast(MONEY).alias("issued_amount"),
            count("asked").alias("bills"),
        )
        .withColumns({"balance": balance, "document": document_type})
        .select(BILLING_DOCUMENT_SCHEMA.names)
    )


def run_billing_close(
    closing: Closing,
    store: CleanedStore,
    raw: DataFrame,
    deliveries: Mapping[str, DataFrame],
    versions: DataFrame,
    tariff: ChangingTariff,
    issued: DataFrame,
    path: str,
) -> DataFrame:
    """Update ``store``, rate all its records, then write and return the documents for this close.

    New usage from ``raw`` and the named ``deliveries`` of cleaned records are appended first, then late
    records are upserted. Each record is rated with the subscriber version and tariff effective on its
    event date. The ``issued`` bills are not modified. Invoices and credit or debit notes are written to
    ``<path>/documents``, where documents from previous closes also count as issued. Late records without
    an ID are quarantined in ``<path>/unidentified``. Rerunning a close is idempotent.
    """
    late_records = mediate_date_range(
        raw, closing.reopened_from, closing.cutoff - timedelta(days=1)
    )
    store.append(mediate(raw, closing.cutoff), f"closing-{closing.name}")
    for delivery_id, cleaned in deliveries.items():
        store.append(cleaned, delivery_id)
    quarantine_changes_without_id(late_records, f"{path}/unidentified")
    store.correct(winning_changes(late_records), f"closing-{closing.name}")

    schema = build_schema(BILLING_DOCUMENT_SCHEMA, closing=STRING)
    is_current_close = col("closing") == closing.name
    documents = ParquetTable(
        store.spark, f"{path}/documents", schema, ["closing", "document"]
    )
    if documents.needs(closing.name):
        prior_documents = documents.read().select(
            "customer_id", "usage_month", col("balance").alias("amount_due")
        )
        rated = tariff.price(join_subscriber_version(store.read(), versions))
        settled = settle(
            rated, prior_documents.union(issued.select(prior_documents.columns))
        )
        documents.append(settled.withColumn("closing", lit(closing.name)), closing.name)
    return (
        documents.read().where(is_current_close).select(BILLING_DOCUMENT_SCHEMA.names)
    )


def close_billing_period(
    spark: SparkSession,
    data_dir: str,
    reopened_from: date = HISTORY_START,
    cutoff: date = FEED_START,
) -> DataFrame:
    """Generate invoices and adjustments for the raw feed and later usage, treating history as billed."""
    store = open_cleaned_store(spark, new_scratch_path(spark, "cleaned"))
    store.append(read_table(spark, data_dir, "cdr_history"))
    return run_billing_close(
        Closing(cutoff.isoformat(), reopened_from, cutoff),
        store,
        raw=read_table(spark, data_dir, "raw_cdrs"),
        deliveries={"later": read_table(spark, data_dir, "cdr_later")},
        versions=subscription_versions(spark, data_dir),
        tariff=load_versioned_tariff(spark, data_dir),
        issued=monthly_bills(spark, data_dir),
        path=new_scratch_path(spark, "closing"),
    )
