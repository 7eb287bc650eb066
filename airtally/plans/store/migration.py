"""Migrate a store that was written in a legacy layout.

The untyped layout uses the JSON keys as column names, and stores data volumes and session durations
as strings so that they can hold the sentinel for unknown values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from airtally.functions.records import null_if_unknown
from airtally.schemas import CLEANED_SCHEMA, JSON_KEYS, STRING

_STRING_TYPED_FIELDS = ("data_volume_mb", "session_duration_sec")


def _untyped_field(field: StructField) -> StructField:
    data_type = STRING if field.name in _STRING_TYPED_FIELDS else field.dataType
    return StructField(JSON_KEYS.get(field.name, field.name), data_type)


def _cast_field(field: StructField) -> Column:
    value = col(_untyped_field(field).name)
    if field.name in _STRING_TYPED_FIELDS:
        value = null_if_unknown(value).cast(field.dataType)
    return value.alias(field.name)


def read_untyped_store(spark: SparkSession, path: str) -> DataFrame:
    """Read an untyped store as cleaned records, converting unknown measures to null."""
    untyped_df = spark.read.schema(
        StructType(list(map(_untyped_field, CLEANED_SCHEMA)))
    ).parquet(path)
    return untyped_df.select(*map(_cast_field, CLEANED_SCHEMA))


def read_typed_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store that already has the cleaned schema, regardless of its partitioning."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(path).select(CLEANED_SCHEMA.names)
