"""Upsert or backfill late-arriving and corrected records for dates that were already mediated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from airtally.config import HISTORY_END, HISTORY_START
from airtally.functions.utc import in_date_range, utc_date
from airtally.operators.mediation import mediate
from airtally.operators.skew import join_lookup
from airtally.schemas import CLEANED_SCHEMA, TIMESTAMP, build_schema
from airtally.scratch import materialize, new_scratch_path
from airtally.sources.dataset import read_table
from airtally.sources.store import CleanedStore, open_cleaned_store
from airtally.sources.table import ParquetTable

CHANGE_SCHEMA = build_schema(CLEANED_SCHEMA, received_ts=TIMESTAMP)


def mediate_date_range(raw: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Mediate records with event dates from ``first_day`` to ``last_day``, regardless of arrival time."""
    return mediate(raw.where(in_date_range(first_day, last_day)), cutoff=first_day)


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the most recently received change per record id, breaking ties by greatest column values."""
    latest = F.max(struct("received_ts", *CLEANED_SCHEMA.names)).alias("latest")
    return (
        changes.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(latest)
        .select("latest.*")
    )


def quarantine_changes_without_id(changes: DataFrame, path: str) -> None:
    """Upsert changes with a null record id into a quarantine table, since they can never be matched."""
    changes_without_id = changes.where(col("record_id").isNull())
    ParquetTable(changes.sparkSession, path, CHANGE_SCHEMA).upsert(
        changes_without_id, CHANGE_SCHEMA.names
    )


def merge_corrections(
    store: CleanedStore, changes: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert cleaned ``changes`` by record id and return each id with its ``merge_action``.

    The latest change replaces every stored row with the same id. Only the latest changes are written,
    and the stored ids are scanned once to distinguish updates from inserts. Changes without an id go
    to the table at ``quarantine_path`` instead.
    """
    latest_changes = materialize(winning_changes(changes), "winning-changes")
    changed_ids = latest_changes.select("record_id")

    existing_ids = join_lookup(
        store.read().select("record_id"), changed_ids, ["record_id"], "semi"
    )
    action = when(count("*") > 1, "updated").otherwise("inserted")
    actions = (
        changed_ids.union(existing_ids)
        .groupBy("record_id")
        .agg(action.alias("merge_action"))
    )
    actions = materialize(actions, "merge-actions")

    quarantine_changes_without_id(changes, quarantine_path)
    store.correct(latest_changes)
    return actions


def merge_late_cdrs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Load the history into a scratch store, upsert late and corrected records, and return the result."""
    store = open_cleaned_store(spark, new_scratch_path(spark, "cleaned"))
    store.append(read_table(spark, data_dir, "cdr_history"))
    changes = mediate_date_range(
        read_table(spark, data_dir, "raw_cdrs"), first_day, last_day
    )
    actions = merge_corrections(store, changes, new_scratch_path(spark, "unidentified"))
    return join_lookup(store.read(), actions, ["record_id"], "left").select(
        *CLEANED_SCHEMA.names,
        coalesce("merge_action", lit("kept")).alias("merge_action")
    )


def rebuild_days(
    store: CleanedStore, raw: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Backfill an event date range from ``raw`` and return before/after counts per date and record type.

    Pending corrections are applied first. Apart from that, files for other dates are not rewritten.
    """
    keys = ["event_date", "record_type"]
    records = mediate_date_range(raw, first_day, last_day)

    def count_records(output_column: str) -> DataFrame:
        return (
            store.read()
            .withColumn("event_date", utc_date())
            .groupBy(keys)
            .agg(count("*").alias(output_column))
        )

    store.fold_corrections()
    counts_before = materialize(count_records("records_before"), "daily-counts")
    in_range = col("event_date").between(first_day, last_day)
    store.replace_where(in_range, records)
    return (
        counts_before.join(count_records("records_after"), keys, "full")
        .fillna(0)
        .withColumn("rebuilt", in_range)
    )
