"""Strict JSON parsing built on ``from_json``."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_KEY_PATTERN = rf'"{_STRING_TAIL_PATTERN}(?=\s*+:)'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema: DataType,
    checksum_field: str,
    postprocess: Callable[[Column], Column] = lambda parsed: parsed,
) -> DataFrame:
    """Add ``output_col`` with ``text`` parsed as a struct or map, or null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as
    the first element of an array whose second element is a sentinel with a checksum under the key
    ``checksum_field``. The sentinel is parsed as the second element only if the text is a single value.
    ``postprocess`` is applied to each valid object. A generator prevents downstream steps from re-parsing.
    """
    array_parts = (
        lit("["),
        "_text",
        lit(f',{{"{checksum_field}":"'),
        "_checksum",
        lit('"}]'),
    )
    parsed_array = from_json("_text", ArrayType(schema), _STRICT_JSON_OPTIONS)

    def extract_if_valid(parsed: Column) -> Column:
        obj = get(parsed, 0)
        return when(
            (get(parsed, 1)[checksum_field] == col("_checksum")) & obj.isNotNull(),
            postprocess(obj),
        )

    return (
        df.withColumn("_text", text)
        .withColumn("_checksum", xxhash64("_text").cast("string"))
        .withColumn("_text", concat(*array_parts))
        .select(
            *df.columns,
            explode(transform(array(parsed_array), extract_if_valid)).alias(output_col),
        )
    )


def needs_type_tags(
    text: Column, string_keys: Iterable[str], numeric_keys: Iterable[str]
) -> Column:
    """Check whether parsing all values as strings could lose type or formatting information for these keys.

    ``from_json`` parses ``7`` and ``"7"`` as the same string, and round-trips ``1.50`` through a double. This
    only matters if a numeric key holds a string, a string key holds another type, or a key contains escapes.
    For speed, only key suffixes are matched, and whitespace before a colon is treated as ambiguous.
    """

    def key_lookbehind(keys: Iterable[str]) -> str:
        return f'(?<=(?:{"|".join(sorted({key[-2:] for key in keys}))})":)'

    patterns = (
        rf'(?=\s*+[^"n]){key_lookbehind(string_keys)}',
        rf'{key_lookbehind(numeric_keys)}\s*+"',
        r"(?<=\s:)",
    )
    return text.contains("\\u00") | text.rlike(f':(?:{"|".join(patterns)})')


def tag_value_types(text: Column) -> Column:
    """Tag value types in JSON ``text`` by prefixing string values with ``s`` and quoting numbers."""
    tagged_text = regexp_replace(
        text, rf'\G((?:[^"]++|{_KEY_PATTERN})*+)"({_STRING_TAIL_PATTERN})', '$1"s$2'
    )
    next_number_pattern = rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
    return regexp_replace(tagged_text, next_number_pattern, '$1"$2"')


def unmarked(value: Column) -> Column:
    """Strip type tags from ``value``, returning the content of a string or the JSON text of any other type."""
    unquoted = regexp_replace(
        value,
        rf'\G((?:[^"]++|{_KEY_PATTERN}|"s{_STRING_TAIL_PATTERN})*+)"([^"]*+)"',
        "$1$2",
    )
    untagged = regexp_replace(
        unquoted, rf'\G((?:[^"]++|{_KEY_PATTERN})*+)"s({_STRING_TAIL_PATTERN})', '$1"$2'
    )
    return when(value.startswith("s"), substr(value, lit(2))).otherwise(untagged)


def json_integer(value: Column) -> Column:
    """Parse the JSON text ``value`` as a 32-bit integer, returning null if it is not one."""
    return value.try_cast("int")


def json_number(value: Column) -> Column:
    """Parse the JSON text ``value`` as a double, or null if non-numeric. Overflows arrive quoted as "Infinity"."""
    return btrim(value, lit('"')).try_cast("double")
