"""Lookup tables used for rating, and the validation that keeps their keys unique.

A duplicate key would bill its usage twice. Identical rows are therefore deduplicated, and a key with
conflicting rows is dropped entirely, because there is no way to tell which row is correct.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.functions.csv_text import parse_value, split_fields, unquote
from airtally.functions.evaluation import evaluate_once
from airtally.operators.skew import join_lookup

ACCEPTED = "accepted"


@dataclass(frozen=True)
class Lookup:
    """The name, schema and key columns of a lookup table."""

    name: str
    schema: StructType
    keys: tuple[str, ...]

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.schema.names if name not in self.keys]


SUBSCRIPTIONS = Lookup("subscriptions", schemas.SUBSCRIPTION_SCHEMA, ("customer_id",))
CATALOG = Lookup("product_catalog", schemas.PRODUCT_SCHEMA, ("product_code",))
RATE_PLANS = Lookup(
    "rate_plans", schemas.RATE_PLAN_SCHEMA, ("rate_plan_id", "product_code")
)
LOOKUPS = (SUBSCRIPTIONS, CATALOG, RATE_PLANS)


def _has_conflict(lookup: Lookup) -> Column:
    values = struct(*lookup.values)
    return F.min(values) != F.max(values)


def deduplicate_by_key(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return one row per non-null key, with ``conflict`` set if the key's rows differ."""
    return (
        rows.dropna(subset=lookup.keys)
        .groupBy(*lookup.keys)
        .agg(
            F.min(struct(*lookup.values)).alias("row"),
            _has_conflict(lookup).alias("conflict"),
        )
        .select(*lookup.keys, "row.*", "conflict")
    )


def drop_conflicting_keys(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows that are safe to use for rating: one per non-null key without conflicts."""
    return deduplicate_by_key(rows, lookup).where(~col("conflict")).drop("conflict")


def conflicting_keys(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the keys dropped for having conflicting rows, as ``lookup`` and ``lookup_key``."""
    return (
        deduplicate_by_key(rows, lookup)
        .where("conflict")
        .select(
            lit(lookup.name).alias("lookup"),
            concat_ws("/", *lookup.keys).alias("lookup_key"),
        )
    )


def _fields(lookup: Lookup) -> Column:
    return transform(split_fields(col("line_text"), len(lookup.schema)), unquote)


def find_invalid_headers(lines: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the header lines that do not list the lookup's columns in schema order."""
    expected_header = lit(lookup.schema.names)
    return lines.where(
        (col("line_no") == 1) & ~_fields(lookup).eqNullSafe(expected_header)
    )


def validate_lines(
    lines: DataFrame, lookup: Lookup, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the lookup's typed columns and a ``verdict`` to each CSV line, skipping headers and blank lines.

    The verdict is the first of these that applies:

    * ``malformed``: a wrong field count, bad quoting, an empty key or an unparseable value. All
      typed columns are then null.
    * ``conflict``: another well-formed line has the same key but different values.
    * ``repeat``: a duplicate of a line with a smaller ``line_id``.
    * ``accepted``.

    Lines are only compared with those that have the same values in ``scope_cols``.
    """
    keys = [*scope_cols, *lookup.keys]
    parsed = _parse_lines(lines, lookup)
    key_stats = (
        parsed.where("sound")
        .groupBy(*keys)
        .agg(
            _has_conflict(lookup).alias("conflict"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    verdict = (
        when(~col("sound"), "malformed")
        .when(col("conflict"), "conflict")
        .when(col("line_id") > col("first_line_id"), "repeat")
        .otherwise(ACCEPTED)
    )
    return join_lookup(parsed, key_stats, keys, "left").select(
        *lines.columns, *lookup.schema.names, verdict.alias("verdict")
    )


def _parse_lines(lines: DataFrame, lookup: Lookup) -> DataFrame:
    values, checks = {}, []
    for index, field in enumerate(lookup.schema):
        text = get("fields", index)
        value = values[field.name] = parse_value(text, field.dataType)
        is_key = field.name in lookup.keys
        checks.append(
            value.isNotNull() if is_key else text.isNull() | value.isNotNull()
        )
    return (
        lines.where((col("line_no") != 1) & (trim("line_text") != ""))
        .withColumn("fields", evaluate_once(_fields(lookup)))
        .withColumn("sound", reduce(and_, checks))
        .withColumns(
            {name: when(col("sound"), value) for name, value in values.items()}
        )
    )
