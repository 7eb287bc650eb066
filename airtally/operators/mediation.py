"""Mediation: filter out unbillable records, then clean and classify the rest.

Every step is a filter or a projection conditioned on the record type, so all three services are
cleaned in one pass with no shuffle, in both batch and streaming jobs. Columns other than the record
fields are passed through. Strings are never trimmed or case-folded, and duplicates are not removed.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from airtally.config import DEFAULT_RULES, UNKNOWN, NetworkRules
from airtally.functions.phone import valid_msisdn
from airtally.functions.records import (
    clean_counterparty,
    is_type,
    mediation_status,
    network_generation,
    originator,
    sms_product,
    voice_product,
)
from airtally.functions.utc import midnight
from airtally.schemas import (
    CLEANED_SCHEMA,
    FIELDS_BY_RECORD_TYPE,
    RECORD_SCHEMA,
    RECORD_TYPES,
    SHARED_FIELDS,
)

_COUNTERPARTY_FIELDS = {"voice": "callee_id", "sms": "receiver_id"}


def _has_required_fields() -> Column:
    return col("record_type").isNotNull() & col("event_ts").isNotNull()


def _is_on_or_after_cutoff(cutoff: date | None) -> Column:
    return col("event_ts") >= midnight(cutoff)


def _has_known_type() -> Column:
    return col("record_type").isin(*RECORD_TYPES)


def _has_valid_call_duration() -> Column:
    return ~is_type("voice") | (col("duration_sec") > 0)


def is_accepted(cutoff: date | None = None) -> Column:
    """Return whether a record passes ingestion: it has a non-null type and is dated ``cutoff`` or later."""
    return _has_required_fields() & _is_on_or_after_cutoff(cutoff)


def rejection_reason(
    cutoff: date | None = None, rules: NetworkRules = DEFAULT_RULES
) -> Column:
    """Return the first validation check a raw record fails, or null if ``mediate`` keeps it."""
    return (
        when(~_has_required_fields(), "no_envelope")
        .when(~_is_on_or_after_cutoff(cutoff), "stale")
        .when(~_has_known_type(), "unknown_type")
        .when(originator().isNull(), "no_originator")
        .when(~valid_msisdn(originator(), rules), "invalid_originator")
        .when(~_has_valid_call_duration().eqNullSafe(True), "bad_duration")
    )


def require_envelope(records: DataFrame) -> DataFrame:
    """Keep records that have a type and a timestamp, which also excludes undecodable messages."""
    return records.where(_has_required_fields())


def filter_by_cutoff(records: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Keep records dated on or after the UTC date ``cutoff``, which defaults to today."""
    return records.where(_is_on_or_after_cutoff(cutoff))


def _nullify_inapplicable_fields(records: DataFrame) -> DataFrame:
    type_specific_cols = {
        name: when(is_type(record_type), col(name))
        for record_type, names in FIELDS_BY_RECORD_TYPE.items()
        for name in names
    }
    return records.withColumns(type_specific_cols)


def route_by_type(records: DataFrame) -> DataFrame:
    """Keep voice, SMS and data records, and null the fields that belong to another type."""
    return _nullify_inapplicable_fields(records.where(_has_known_type()))


def require_originator(records: DataFrame) -> DataFrame:
    """Keep records with a non-null originator (the billed party)."""
    return records.where(originator().isNotNull())


def keep_valid_originator(
    records: DataFrame, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Keep records whose originator is a valid domestic or international MSISDN."""
    return records.where(valid_msisdn(originator(), rules))


def keep_positive_calls(records: DataFrame) -> DataFrame:
    """Drop calls with a null, zero or negative duration, keeping all other records."""
    return records.where(col("record_type").isNull() | _has_valid_call_duration())


def fill_defaults(records: DataFrame, rules: NetworkRules = DEFAULT_RULES) -> DataFrame:
    """Fill null cells and counterparties with ``UNKNOWN``, and null technologies with the default."""
    defaults = {"cell_id": lit(UNKNOWN), "technology": lit(rules.default_technology)}
    for record_type, name in _COUNTERPARTY_FIELDS.items():
        defaults[name] = when(is_type(record_type), UNKNOWN)
    return records.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def standardise(records: DataFrame, rules: NetworkRules = DEFAULT_RULES) -> DataFrame:
    """Map technologies to network generations, and mark invalid counterparties as unknown."""
    standardised_cols = {"technology": network_generation(col("technology"), rules)}
    for record_type, name in _COUNTERPARTY_FIELDS.items():
        standardised_cols[name] = when(
            is_type(record_type), clean_counterparty(col(name), rules)
        )
    return records.withColumns(standardised_cols)


def mark_unknown_measures(records: DataFrame) -> DataFrame:
    """Set negative session durations to null. Unknown measures are always null, never a sentinel string."""
    session_duration = col("session_duration_sec")
    return records.withColumn(
        "session_duration_sec", when(session_duration >= 0, session_duration)
    )


def classify(records: DataFrame, rules: NetworkRules = DEFAULT_RULES) -> DataFrame:
    """Set ``product_code`` for voice and SMS records, and ``rating_status`` for all records."""
    product = (
        when(is_type("voice"), voice_product(col("callee_id"), rules))
        .when(is_type("sms"), sms_product())
        .otherwise(col("product_code"))
    )
    status = mediation_status(
        col("record_type"), col("data_volume_mb"), col("session_duration_sec")
    )
    return records.withColumns({"product_code": product, "rating_status": status})


def _clean_and_classify(routed: DataFrame, rules: NetworkRules) -> DataFrame:
    return (
        routed.transform(fill_defaults, rules)
        .transform(standardise, rules)
        .transform(mark_unknown_measures)
        .transform(classify, rules)
    )


def mediate_without_cutoff(
    raw: DataFrame, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Clean, classify and return the billable records in ``raw``, regardless of date."""
    return (
        raw.transform(require_envelope)
        .transform(require_originator)
        .transform(keep_positive_calls)
        .transform(keep_valid_originator, rules)
        .transform(route_by_type)
        .transform(_clean_and_classify, rules)
    )


def mediate(
    raw: DataFrame, cutoff: date | None = None, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Clean, classify and return the billable records in ``raw`` dated ``cutoff`` or later."""
    return mediate_without_cutoff(filter_by_cutoff(raw, cutoff), rules)


def mediate_with_flags(
    raw: DataFrame, cutoff: date | None = None, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``mediate``, but add ``accepted`` and ``kept`` flags for metrics instead of dropping rows."""
    flags = {
        "accepted": is_accepted(cutoff),
        "kept": rejection_reason(cutoff, rules).isNull(),
    }
    return _clean_and_classify(
        _nullify_inapplicable_fields(raw.withColumns(flags)), rules
    )


def _clean_feed(
    feed: DataFrame, record_type: str, cutoff: date | None, rules: NetworkRules
) -> DataFrame:
    feed_cols = [*SHARED_FIELDS, *FIELDS_BY_RECORD_TYPE[record_type]]
    cleaned = mediate(
        feed.where(is_type(record_type)).select(feed_cols).to(RECORD_SCHEMA),
        cutoff,
        rules,
    )
    return cleaned.select(*dict.fromkeys([*feed_cols, "product_code", "rating_status"]))


def clean_voice(
    feed: DataFrame, cutoff: date | None = None, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Mediate a voice feed. Only the shared and voice columns are required."""
    return _clean_feed(feed, "voice", cutoff, rules)


def clean_sms(
    feed: DataFrame, cutoff: date | None = None, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Mediate an SMS feed. Only the shared and SMS columns are required."""
    return _clean_feed(feed, "sms", cutoff, rules)


def clean_data(
    feed: DataFrame, cutoff: date | None = None, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Mediate a data session feed. Only the shared and data columns are required."""
    return _clean_feed(feed, "data", cutoff, rules)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union cleaned feeds, aligning them to ``CLEANED_SCHEMA`` by name with nulls for missing columns."""
    return reduce(DataFrame.union, (feed.to(CLEANED_SCHEMA) for feed in feeds))


def mediate_feeds(
    voice: DataFrame,
    sms: DataFrame,
    data: DataFrame,
    cutoff: date | None = None,
    rules: NetworkRules = DEFAULT_RULES,
) -> DataFrame:
    """Mediate separate voice, SMS and data feeds, each with its own schema, and union the results."""
    return union_feeds(
        clean_voice(voice, cutoff, rules),
        clean_sms(sms, cutoff, rules),
        clean_data(data, cutoff, rules),
    )
