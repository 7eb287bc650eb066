"""Read a dataset: a directory containing the operator's tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from airtally import schemas
from airtally.sources.channels import MessageFolder

TABLE_SCHEMAS = {
    "cdr_messages": schemas.MESSAGE_SCHEMA,
    "raw_cdrs": schemas.RAW_SCHEMA,
    "cdr_history": schemas.CLEANED_SCHEMA,
    "cdr_later": schemas.CLEANED_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTION_SCHEMA,
    "product_catalog": schemas.PRODUCT_SCHEMA,
    "rate_plans": schemas.RATE_PLAN_SCHEMA,
    "subscription_lines": schemas.CSV_LINE_SCHEMA,
    "tariff_lines": schemas.CSV_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or an optionally partitioned directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(*schema.names)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a stream."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def open_message_archive(data_dir: str) -> MessageFolder:
    """Open the message table as a channel. Uses a glob, as streams do not accept a single file path."""
    return MessageFolder(table_path(data_dir, "{cdr_messages}"))
