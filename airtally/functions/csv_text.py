"""Strict CSV parsing.

``from_csv`` tolerates stray quotes and parses the price ``0,005`` as 5. Tariff files are maintained
manually, so malformed or ambiguous values must be rejected instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_TYPE_PATTERNS = {
    DateType: r"(?!0000)\d{4}-\d\d-\d\d",
    IntegerType: r"[+-]?\d+",
    DecimalType: r"-?(?:\d+\.?\d*|\.\d+)",
}


def split_fields(line: Column, num_fields: int) -> Column:
    """Split an RFC 4180 line, preserving quotes; return null unless it has ``num_fields`` well-formed fields."""
    is_well_formed = line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it has an unexpected format or is out of range."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"^{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
