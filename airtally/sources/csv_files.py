"""Read and write subscriber and tariff files as RFC 4180 CSV with a header."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructField

from airtally.functions.csv_text import parse_value
from airtally.operators.lookups import CATALOG, RATE_PLANS, SUBSCRIPTIONS, Lookup
from airtally.operators.skew import join_lookup
from airtally.schemas import STRING, build_schema
from airtally.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads nullValue as null even when it is quoted. With a sentinel that never occurs in the data,
# an empty field is still null, while "" remains an empty string.
_NULL_SENTINEL = "\0null\0"


def read_lookup(
    spark: SparkSession, path: str, lookup: Lookup, multiline: bool = False
) -> DataFrame:
    """Read a lookup table as typed rows. An invalid header or a malformed line fails the job.

    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    For files that may contain malformed lines, prefer ``read_lines`` and ``validate_lines``.
    """
    string_schema = build_schema(**dict.fromkeys(lookup.schema.names, STRING))
    reader = spark.read.schema(string_schema).options(
        nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    raw_df = reader.csv(path, mode="FAILFAST", enforceSchema=False, multiLine=multiline)
    return raw_df.select([_cast_or_fail(field, lookup) for field in lookup.schema])


def _cast_or_fail(field: StructField, lookup: Lookup) -> Column:
    """Parse a field strictly. Spark's CSV parser would drop the comma and read the price ``0,5`` as 5."""
    raw_value = col(field.name)
    if field.dataType == STRING:
        return raw_value
    parse_error = raise_error(
        concat(lit(f"Unreadable {field.name} in {lookup.name}: "), raw_value)
    )
    parsed_value = coalesce(parse_value(raw_value, field.dataType), parse_error)
    return when(raw_value != "", parsed_value).alias(field.name)


def read_subscriptions(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read subscriber accounts from CSV."""
    return read_lookup(spark, path, SUBSCRIPTIONS, multiline)


def read_catalog(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the product catalog from CSV."""
    return read_lookup(spark, path, CATALOG, multiline)


def read_rate_plans(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the product prices for each rate plan from CSV."""
    return read_lookup(spark, path, RATE_PLANS, multiline)


def has_line_breaks(rows: DataFrame) -> bool:
    """Return whether ``rows`` contain line breaks, so that an export must be read with ``multiline``."""
    return not rows.where(concat_ws("", *rows.columns).rlike(r"[\r\n]")).isEmpty()


def write_lookup(rows: DataFrame, path: str) -> None:
    """Export a lookup table to a new directory of CSV files that ``read_lookup`` can read back."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_lines(spark: SparkSession, path: str, file_date: date) -> DataFrame:
    """Read text files as numbered lines in ``schemas.CSV_LINE_SCHEMA``, all effective on ``file_date``.

    Large files are read in parallel blocks. A line's number is its position within its block plus
    the line count of all preceding blocks.
    """
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("position"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "csv-lines")

    def compute_line_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - col("lines") - col("first_position")

    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            "file_path",
            "block",
            compute_line_offset(Window.orderBy("file_path", "block")).alias("id_shift"),
            compute_line_offset(Window.partitionBy("file_path").orderBy("block")).alias(
                "number_shift"
            ),
        )
    )
    return join_lookup(lines, block_offsets, ["file_path", "block"]).select(
        (col("position") + col("id_shift") + 1).alias("line_id"),
        "file_name",
        lit(file_date).alias("file_date"),
        (col("position") + col("number_shift") + 1).cast("int").alias("line_no"),
        "line_text",
    )
