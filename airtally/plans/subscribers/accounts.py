"""Update the subscriber table and its SCD Type 2 history from weekly extracts.

Both take *states* as input: subscriber rows with the ``file_date`` of their source extract.
Rows from the initial snapshot have a null date, which sorts before any other date.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, max_by, struct, when

from airtally.plans.inputs import read_known_subscribers
from airtally.plans.subscribers.loading import accepted, load_subscriptions
from airtally.schemas import DATE, BOOLEAN, INT, SUBSCRIPTION_SCHEMA, build_schema
from airtally.scratch import new_scratch_path
from airtally.sources.table import ParquetTable

SUBSCRIBER_STATE_SCHEMA = build_schema(SUBSCRIPTION_SCHEMA, file_date=DATE)
ACCOUNT_SCHEMA = build_schema(SUBSCRIPTION_SCHEMA, last_file_date=DATE)
VERSION_SCHEMA = build_schema(
    SUBSCRIPTION_SCHEMA, version_no=INT, valid_from=DATE, valid_to=DATE
)


def _fields() -> Column:
    return struct(*SUBSCRIPTION_SCHEMA.names)


def _load_subscriber_states(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts = accepted(load_subscriptions(spark, data_dir)).select(
        SUBSCRIBER_STATE_SCHEMA.names
    )
    return (
        read_known_subscribers(spark, data_dir)
        .to(SUBSCRIBER_STATE_SCHEMA)
        .union(extracts)
    )


def update_accounts(states: DataFrame, path: str) -> DataFrame:
    """Upsert ``states`` into the subscriber table at ``path``, and return the table.

    The latest row for each customer is kept in full, including nulls, and no customer is deleted.
    The upsert is idempotent, and extracts can be applied in any order, together or individually.
    """
    table = ParquetTable(states.sparkSession, path, ACCOUNT_SCHEMA)
    incoming = states.select(SUBSCRIBER_STATE_SCHEMA.names).toDF(*ACCOUNT_SCHEMA.names)

    def keep_latest_records(existing: DataFrame) -> DataFrame:
        combined = existing.withColumn("new", lit(False)).union(
            incoming.withColumn("new", lit(True))
        )
        latest_row = max_by(
            struct(*ACCOUNT_SCHEMA.names), struct("last_file_date", "new")
        )
        return (
            combined.groupBy("customer_id").agg(latest_row.alias("row")).select("row.*")
        )

    table.merge(incoming, ["customer_id"], keep_latest_records)
    return table.read()


def upsert_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all extracts and return the subscriber table with each customer's merge action."""
    path = new_scratch_path(spark, "accounts")
    initial_snapshot = read_known_subscribers(spark, data_dir)
    update_accounts(initial_snapshot.to(SUBSCRIBER_STATE_SCHEMA), path)
    accounts = update_accounts(accepted(load_subscriptions(spark, data_dir)), path)
    merge_action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == _fields(), "unchanged")
        .otherwise("updated")
    )
    initial_states = initial_snapshot.select("customer_id", _fields().alias("before"))
    return accounts.join(initial_states, "customer_id", "left").select(
        *ACCOUNT_SCHEMA.names, merge_action.alias("merge_action")
    )


def _assign_version_numbers(states: DataFrame) -> DataFrame:
    """Assign version numbers and end dates. Expects at most one state per customer and extract."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    following_rows = customer_window.rowsBetween(1, Window.unboundedFollowing)
    has_changed = ~_fields().eqNullSafe(lag(_fields()).over(customer_window))
    next_valid_from = F.min(when(col("opens_version"), col("valid_from"))).over(
        following_rows
    )
    return states.withColumn("opens_version", has_changed).withColumns(
        {
            "version_no": count_if("opens_version").over(customer_window),
            "valid_to": next_valid_from,
        }
    )


def _open_version_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(
        spark,
        path,
        build_schema(VERSION_SCHEMA, opens_version=BOOLEAN),
        ["opens_version"],
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read all versions from the table at ``path``."""
    return (
        _open_version_table(spark, path)
        .read()
        .where("opens_version")
        .select(VERSION_SCHEMA.names)
    )


def update_versions(states: DataFrame, path: str) -> DataFrame:
    """Merge ``states`` into the version table at ``path``, and return all versions.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null is open-ended.
    A state identical to the previous one does not start a version. It is still stored, in a separate
    partition, because a late-arriving extract dated between the two could make it start one.
    """
    table = _open_version_table(states.sparkSession, path)
    incoming = states.select(SUBSCRIBER_STATE_SCHEMA.names).withColumnRenamed(
        "file_date", "valid_from"
    )

    def rebuild_versions(existing: DataFrame) -> DataFrame:
        existing_states = existing.select(*incoming.columns, lit(False).alias("new"))
        deduplicated = (
            existing_states.union(incoming.withColumn("new", lit(True)))
            .repartition("customer_id")
            .groupBy("customer_id", "valid_from")
            .agg(max_by(struct(*SUBSCRIPTION_SCHEMA.names[1:]), "new").alias("row"))
        )
        return _assign_version_numbers(
            deduplicated.select("customer_id", "row.*", "valid_from")
        )

    table.merge(incoming, ["customer_id"], rebuild_versions)
    return read_versions(states.sparkSession, path)


def subscription_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's plan and status history, for point-in-time pricing of usage."""
    return update_versions(
        _load_subscriber_states(spark, data_dir), new_scratch_path(spark, "versions")
    )
