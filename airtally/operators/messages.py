"""JSON serialization and deserialization of usage records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, to_json, transform, when
from pyspark.sql.types import StructField

from airtally.functions.evaluation import evaluate_once
from airtally.functions.json_text import (
    json_integer,
    json_number,
    tag_value_types,
    needs_type_tags,
    unmarked,
    with_json_object,
)
from airtally.functions.utc import parse_instant
from airtally.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    JSON_KEYS,
    RECORD_SCHEMA,
    STRING,
    build_schema,
)

# Read every field as a string, which accepts any JSON value. A type mismatch then affects
# only that field, and a parse error always means malformed JSON.
_WIRE_SCHEMA = build_schema(**dict.fromkeys(JSON_KEYS.values(), STRING))
_NUMBER_KEYS = [
    JSON_KEYS[field.name] for field in RECORD_SCHEMA if field.dataType in (INT, DOUBLE)
]
_TEXT_KEYS = [key for key in JSON_KEYS.values() if key not in _NUMBER_KEYS]
_CONVERTERS = {INT: json_integer, DOUBLE: json_number, TIMESTAMP: parse_instant}
_WIRE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _with_wire_fields(messages: DataFrame) -> DataFrame:
    """Add ``_json``, a struct of string fields. The few messages with type mismatches take a slow path."""
    payload = col("msg_value")
    needs_tags = col("_marked")

    def untag_text_fields(fields: Column) -> Column:
        def rebuild_struct(text_values: Column) -> Column:
            values = {key: text_values[i] for i, key in enumerate(_TEXT_KEYS)}
            values |= {key: fields[key] for key in _NUMBER_KEYS}
            return struct(*(values[key].alias(key) for key in _WIRE_SCHEMA.names))

        text_values = transform(array(*(fields[key] for key in _TEXT_KEYS)), unmarked)
        return when(
            needs_tags, transform(array(text_values), rebuild_struct)[0]
        ).otherwise(fields)

    flagged = messages.withColumn(
        "_marked", needs_type_tags(payload, _TEXT_KEYS, _NUMBER_KEYS)
    )
    json_input = when(needs_tags, tag_value_types(payload)).otherwise(payload)
    return with_json_object(
        flagged,
        "_json",
        json_input,
        _WIRE_SCHEMA,
        JSON_KEYS["record_id"],
        untag_text_fields,
    )


def _cast_field(field: StructField) -> Column:
    value = col(f"_json.{JSON_KEYS[field.name]}")
    convert = _CONVERTERS.get(field.dataType)
    return (convert(value) if convert else value).alias(field.name)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``msg_value``, adding the 14 record fields and a ``decodable`` flag.

    No message is dropped. If it is not exactly one JSON object, all 14 fields are null; otherwise a
    missing or invalid value nulls only that field. Keys are case-sensitive and extra keys are ignored.
    """
    parsed = _with_wire_fields(messages)
    record = struct(
        *map(_cast_field, RECORD_SCHEMA), col("_json").isNotNull().alias("decodable")
    )
    return parsed.withColumn("_record", evaluate_once(record)).select(
        *messages.columns, "_record.*"
    )


def encode_records(
    records: DataFrame, key_col: str = "record_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each record to a JSON ``msg_value``, with ``key_col`` as its ``msg_key``.

    Columns in ``keep`` are passed through. Records round-trip exactly, except that JSON cannot
    represent an infinite or NaN volume, which is omitted like a null.
    """
    values = {name: col(name) for name in RECORD_SCHEMA.names}
    volume = values["data_volume_mb"]
    values["data_volume_mb"] = when(F.abs(volume) < float("inf"), volume)
    payload = struct(*(value.alias(JSON_KEYS[name]) for name, value in values.items()))
    return records.select(
        col(key_col).cast("string").alias("msg_key"),
        to_json(payload, _WIRE_TIMESTAMP_OPTIONS).alias("msg_value"),
        *keep,
    )
