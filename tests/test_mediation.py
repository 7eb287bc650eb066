"""Tests for the mediation rules, with manually derived expected results."""

from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import col

from airtally import NetworkRules, mediate
from airtally.functions.phone import foreign_country_code, valid_msisdn
from airtally.operators.mediation import (
    clean_sms,
    clean_voice,
    union_feeds,
    mediate_feeds,
    rejection_reason,
)
from airtally.plans.mediation.feed import mediate_files
from airtally.schemas import (
    CLEANED_SCHEMA,
    FIELDS_BY_RECORD_TYPE,
    RAW_SCHEMA,
    SHARED_FIELDS,
)
from airtally.sources.dataset import read_table
from tests.builders import (
    FOREIGN_NUMBER,
    BOB,
    DAY,
    utc_timestamp,
    make_call,
    data,
    create_df,
    collect_sorted_rows,
    text,
    write_parquet_file,
)
from tests.comparison import assert_same_rows

TOTAL_DIGITS = {
    "2126": 12,
    "2127": 12,
    "1": 11,
    "7": 11,
    "33": 11,
    "34": 11,
    "39": 12,
    "44": 12,
}
TOTAL_DIGITS |= {"49": 13, "81": 12, "966": 12, "971": 12}


def create_raw_df(spark, records):
    return create_df(
        spark,
        [row | {"record_id": f"{n:02d}"} for n, row in enumerate(records)],
        RAW_SCHEMA,
    )


def test_msisdn_requires_known_prefix_and_exact_ascii_digit_count(spark):
    expected = {
        prefix.ljust(digits + delta, "0"): (
            delta == 0,
            prefix if delta == 0 and len(prefix) < 4 else None,
        )
        for prefix, digits in TOTAL_DIGITS.items()
        for delta in (-1, 0, 1)
    }
    invalid_numbers = [
        "",
        "212500000000",
        "+212600000000",
        "212600000000\n",
        " 33600000000",
        "3360000000٣",
    ]
    expected |= dict.fromkeys(invalid_numbers, (False, None)) | {None: (None, None)}
    numbers_df = spark.createDataFrame(
        [(number,) for number in expected], "number string"
    )
    validated_df = numbers_df.select(
        "number", valid_msisdn(col("number")), foreign_country_code(col("number"))
    )
    assert {
        number: (valid, code) for number, valid, code in validated_df.collect()
    } == expected


def test_records_are_rejected_by_first_failed_check(spark):
    cases = [
        (make_call(record_type=None), "no_envelope"),
        (make_call(event_ts=None, caller_id=None), "no_envelope"),
        (
            make_call(
                event_ts=utc_timestamp("2024-01-03", microseconds=-1), record_type="mms"
            ),
            "stale",
        ),
        (make_call(record_type="VOICE"), "unknown_type"),
        (text(sender_id=None, user_id=BOB), "no_originator"),
        (make_call(caller_id="0600000001", duration_sec=0), "invalid_originator"),
        *(
            (make_call(duration_sec=seconds), "bad_duration")
            for seconds in (None, 0, -5)
        ),
        (make_call(event_ts=utc_timestamp("2024-01-03")), None),
        (
            make_call(event_ts=utc_timestamp("2030-01-01"), caller_id=FOREIGN_NUMBER),
            None,
        ),
        (text(duration_sec=-5), None),
    ]
    raw_df = create_raw_df(spark, [record for record, _ in cases])
    reasons = collect_sorted_rows(
        raw_df.withColumn("reason", rejection_reason(DAY)), "record_id", "reason"
    )
    assert [reason for _, reason in reasons] == [reason for _, reason in cases]
    assert collect_sorted_rows(mediate(raw_df, DAY), "record_id") == [
        (record_id,) for record_id, reason in reasons if not reason
    ]


def test_valid_records_are_normalized_and_classified(spark):
    cases = [
        (
            make_call(cell_id=None, technology=None),
            {"cell_id": "inconnu", "technology": "4G"},
        ),
        (make_call(cell_id="", technology="lte"), {"cell_id": "", "technology": "lte"}),
        (
            make_call(technology="UMTS"),
            {"technology": "3G", "product_code": "VOICE_NAT"},
        ),
        (text(technology="NR"), {"technology": "5G", "callee_id": None}),
        (
            make_call(callee_id=None),
            {"callee_id": "inconnu", "product_code": "VOICE_NAT"},
        ),
        (
            make_call(callee_id="33"),
            {"callee_id": "inconnu", "product_code": "VOICE_NAT"},
        ),
        (
            make_call(callee_id=FOREIGN_NUMBER, product_code="X"),
            {"product_code": "VOICE_INT"},
        ),
        (
            make_call(user_id=BOB, data_volume_mb=1.0),
            {"user_id": None, "data_volume_mb": None},
        ),
        (
            text(receiver_id=FOREIGN_NUMBER, product_code="X"),
            {"product_code": "SMS_STD"},
        ),
        (
            data(data_volume_mb=None),
            {"data_volume_mb": None, "rating_status": "needs_review"},
        ),
        (
            data(session_duration_sec=-1),
            {"session_duration_sec": None, "rating_status": "needs_review"},
        ),
        (data(session_duration_sec=0, data_volume_mb=-1.0), {"rating_status": "ready"}),
        (data(product_code=None), {"product_code": None, "rating_status": "ready"}),
    ]
    cleaned_rows = (
        mediate(create_raw_df(spark, [record for record, _ in cases]), DAY)
        .sort("record_id")
        .collect()
    )
    actual = [
        {name: row[name] for name in expected}
        for row, (_, expected) in zip(cleaned_rows, cases)
    ]
    assert actual == [expected for _, expected in cases]


def test_cutoff_defaults_to_today(spark):
    now = datetime.now(timezone.utc)
    raw_df = create_raw_df(
        spark, [make_call(event_ts=now + timedelta(days=days)) for days in (-1, 1)]
    )
    assert collect_sorted_rows(mediate(raw_df), "record_id") == [("01",)]


def test_mediate_applies_custom_network_rules(spark):
    rules = NetworkRules(
        "33", {"336": 8}, {"212": 9}, {"EDGE": "2G"}, default_technology="5G"
    )
    records = [
        make_call(caller_id=FOREIGN_NUMBER, technology="EDGE"),
        make_call(callee_id=FOREIGN_NUMBER, technology=None),
    ]
    cleaned_df = mediate(create_raw_df(spark, records), DAY, rules)
    assert collect_sorted_rows(cleaned_df, "technology", "product_code") == [
        ("2G", "VOICE_INT"),
        ("5G", "VOICE_NAT"),
    ]


def test_mediate_is_idempotent(spark, awkward_dir):
    cleaned_df = mediate(read_table(spark, awkward_dir, "raw_cdrs"), DAY)
    assert_same_rows(mediate(cleaned_df, DAY), cleaned_df)


def test_separate_feeds_match_combined_feed(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_cdrs")
    feeds = {
        record_type: raw_df.select(*fields[::-1], *SHARED_FIELDS)
        for record_type, fields in FIELDS_BY_RECORD_TYPE.items()
    }
    assert_same_rows(
        mediate_feeds(**feeds, cutoff=DAY),
        mediate(raw_df, DAY).select(CLEANED_SCHEMA.names),
    )
    voice_df = clean_voice(feeds["voice"], DAY)
    sms_df = clean_sms(feeds["sms"], DAY)
    assert_same_rows(union_feeds(voice_df, sms_df), union_feeds(sms_df, voice_df))


def test_mediate_files_is_idempotent_per_batch_name(spark, tmp_path):
    write_parquet_file(tmp_path / "raw.parquet", [make_call(), text()], RAW_SCHEMA)
    paths = str(tmp_path / "raw.parquet"), str(tmp_path / "store")
    counts = [
        mediate_files(spark, *paths, DAY, name).count()
        for name in ("mon/1", "mon/1", "tue/1")
    ]
    assert counts == [2, 2, 4]
