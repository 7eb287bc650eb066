"""Data quality checks on the message topic, for issues that mediation silently ignores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lag,
    lead,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    shiftright,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import MapType

from airtally.functions.json_text import with_json_object
from airtally.schemas import JSON_KEYS, STRING
from airtally.sources.dataset import read_table

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _infer_json_type(first_char: Column) -> Column:
    json_type = when(first_char.isNull(), "null")
    for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Report each top-level JSON key and value type, when it was seen, and whether it is decoded.

    Every string, including keys, is prefixed with ``s`` so that a value's first character
    identifies its type. There are few distinct message schemas, so messages are aggregated by
    schema before the keys are exploded. If a key repeats within a message, its last value is used.
    """
    prefixed_json = regexp_replace("msg_value", _JSON_STRING, '"s$1"')
    parsed = with_json_object(
        messages, "members", prefixed_json, MapType(STRING, STRING), "checksum"
    )
    first_chars = transform(map_values("members"), lambda value: substring(value, 1, 1))
    schema_stats = parsed.groupBy(
        map_keys("members").alias("keys"), first_chars.alias("initials")
    ).agg(
        count("*").alias("messages"),
        F.min("received_ts").alias("first_seen"),
        F.max("received_ts").alias("last_seen"),
    )
    position_from_end = array_position(reverse("keys"), col("key")).cast("int")
    return (
        schema_stats.withColumn("key", explode(array_distinct("keys")))
        .groupBy(
            substr("key", lit(2)).alias("json_key"),
            _infer_json_type(element_at("initials", -position_from_end)).alias(
                "json_kind"
            ),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("json_key").isin(*JSON_KEYS.values()))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the dataset's messages, to show what the decoder ignores."""
    return profile_json_keys(read_table(spark, data_dir, "cdr_messages"))


def find_offset_gaps(messages: DataFrame, block_bits: int = 18) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    A topic has only a few partitions, so each is split into blocks of ``2 ** block_bits`` offsets
    for parallelism. Gaps are first detected within each block. Only the first and last message of
    each block are then compared across the partition.
    """
    offset = col("msg_offset")
    message = struct("msg_offset", "received_ts")
    block = shiftright(offset, block_bits)
    block_window = Window.partitionBy("topic_partition", "block").orderBy(offset)
    is_boundary = col("previous").isNull() | col("following").isNull()
    gap_size = offset - col("previous.msg_offset") - 1
    return (
        messages.select(
            "topic_partition", "msg_offset", "received_ts", block.alias("block")
        )
        .withColumns(
            {
                "previous": lag(message).over(block_window),
                "following": lead(offset).over(block_window),
            }
        )
        .where(is_boundary | (gap_size > 0))
        # Group boundary rows into one null block, so lag() finds the predecessor of each block's first row.
        .withColumn("block", when(~is_boundary, col("block")))
        .withColumn("previous", coalesce("previous", lag(message).over(block_window)))
        .where(gap_size > 0)
        .select(
            "topic_partition",
            (offset - gap_size).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            gap_size.alias("missing"),
            col("previous.received_ts").alias("before_ts"),
            col("received_ts").alias("after_ts"),
        )
    )


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the dataset's messages, with their bounding timestamps."""
    return find_offset_gaps(read_table(spark, data_dir, "cdr_messages"))
