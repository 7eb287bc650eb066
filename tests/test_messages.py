"""Tests for decoding, encoding and publishing messages. The corrupted messages are synthetic."""

import json
import math
import random
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col

from airtally import cli
from airtally.operators.messages import decode_messages, encode_records
from airtally.plans.mediation.messages import publish, publish_cdrs, start_publishing
from airtally.plans.quality.topic import profile_json_keys, find_offset_gaps
from airtally.schemas import JSON_KEYS, MESSAGE_SCHEMA, RAW_SCHEMA, RECORD_SCHEMA
from airtally.session import session_settings
from airtally.sources.channels import (
    KafkaTopic,
    MessageFolder,
    from_kafka_rows,
    open_channel,
    to_kafka_rows,
)
from airtally.sources.dataset import read_table
from airtally.sources.store import stream_raw
from airtally.streaming.runner import StreamRun, await_termination
from tests.builders import (
    utc_timestamp,
    make_call,
    data,
    create_df,
    collect_sorted_rows,
    text,
    write_parquet_file,
)
from tests.comparison import assert_same_rows


def create_messages_df(spark, payloads):
    rows = [
        {"message_id": i, "received_ts": utc_timestamp(), "msg_value": payload}
        for i, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


def assert_decodes(spark, field, cases):
    """Assert that each JSON value decodes to the expected field value without affecting adjacent fields."""
    key = JSON_KEYS[field]
    payloads = [
        f'{{"cell_id": "A", "{key}": {value}, "technology": "B"}}' for value in cases
    ]
    rows = collect_sorted_rows(
        decode_messages(create_messages_df(spark, payloads)),
        "message_id",
        field,
        "cell_id",
        "technology",
    )
    assert {value: row[1] for value, row in zip(cases, rows)} == cases
    assert {row[2:] for row in rows} == {("A", "B")}


def test_payloads_other_than_single_json_object_decode_to_nulls(spark):
    valid_json = '{"record_ID": "x"}'
    payloads = [
        None,
        "",
        "  ",
        "null",
        "7",
        '"x"',
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        "{'record_ID': 'x'}",
    ]
    payloads += [
        valid_json + suffix
        for suffix in (" x", valid_json, f",{valid_json}", "]", f",{valid_json}]", "}")
    ]
    payloads += ['{"record_ID": "x",}', '{"record_ID": "x", "data_volume_mb": NaN}']
    payloads += ['{"record_ID": "x", "duration_sec": "n/a", "cell_id": ']
    decoded_df = decode_messages(create_messages_df(spark, payloads))
    assert collect_sorted_rows(decoded_df, "decodable", *RECORD_SCHEMA.names) == [
        (False, *[None] * 14)
    ] * len(payloads)


def test_keys_match_exactly_and_duplicate_keys_use_last_value(spark):
    payloads = [
        ' {\n"record_id": "x", "Duration_sec": 1, "more": {"record_ID": "y"} } ',
        '{"record_ID": "x", "record_ID": "y", "duration_sec": 1, "duration_sec": "2"}',
        '{"record\\u005fID": "x", "duration_sec": [], "duration_sec": 2}',
    ]
    decoded_df = decode_messages(create_messages_df(spark, payloads))
    assert collect_sorted_rows(
        decoded_df, "message_id", "decodable", "record_id", "duration_sec"
    ) == [
        (0, True, None, None),
        (1, True, "y", None),
        (2, True, "x", 2),
    ]


def test_integer_fields_require_32_bit_json_integers(plain_spark):
    valid_cases = {"7": 7, "-2147483648": -(2**31), "0": 0}
    invalid_cases = dict.fromkeys(
        ["2147483648", "7.0", "7.5", "1e2", '"7"', "true", "[7]", "{}", "null"]
    )
    assert_decodes(
        plain_spark,
        "duration_sec",
        valid_cases | invalid_cases | {'{"x": {"k": 1, "k": 2}}': None},
    )


def test_volumes_must_be_json_numbers(plain_spark):
    valid_cases = {
        "7": 7.0,
        "-0.1": -0.1,
        "1e-7": 1e-7,
        "0.30000000000000004": 0.1 + 0.2,
    }
    invalid_cases = dict.fromkeys(
        ['"7"', '"NaN"', "true", "[7]", '{"mb": 7}', '{"a": {"b": 7, "b": 8}}', "null"]
    )
    assert_decodes(
        plain_spark,
        "data_volume_mb",
        valid_cases | invalid_cases | {"1e400": math.inf, '"Infinity"': None},
    )


def test_string_fields_preserve_non_string_values_as_json_text(plain_spark):
    cases = {
        '" x "': " x ",
        '""': "",
        "212600000001": "212600000001",
        "true": "true",
        "[1]": "[1]",
    }
    verbatim_values = [
        "212600000001.0",
        "12345678901234567890.5",
        "1e400",
        "-0",
        '{"s":[1.50,"s\\"2",null]}',
    ]
    assert_decodes(
        plain_spark,
        "caller_id",
        cases | {"null": None} | dict(zip(verbatim_values, verbatim_values)),
    )


def test_decoding_matches_python_json_parser_on_fuzzed_messages(plain_spark):
    class NumberLiteral(str):
        """The source text of a JSON number."""

    def decode_reference(payload: str) -> tuple:
        try:
            record = json.loads(
                payload, parse_int=NumberLiteral, parse_float=NumberLiteral
            )
            cell, seconds, volume = map(
                record.get, ("cell_id", "duration_sec", "data_volume_mb")
            )
        except (ValueError, AttributeError):
            return False, None, None, None
        is_integer = (
            isinstance(seconds, NumberLiteral) and seconds.lstrip("-").isdigit()
        )
        cell = cell if cell is None or isinstance(cell, str) else json.dumps(cell)
        return (
            True,
            cell,
            int(seconds) if is_integer else None,
            float(volume) if type(volume) is NumberLiteral else None,
        )

    rng = random.Random(3)
    keys = [
        "cell_id",
        "duration_sec",
        "data_volume_mb",
        "duration\\u005fsec",
        'x\\"cell_id',
        "other",
    ]
    json_values = [
        "7",
        "-10",
        "1.50",
        "2E3",
        '"7"',
        '"s"',
        '"a\\": 1.0, \\\\"',
        '""',
        "true",
        "null",
        "[]",
    ]
    payloads = []
    for _ in range(4_000):
        members = (
            f'"{rng.choice(keys)}"{rng.choice([":", " : "])}{rng.choice(json_values)}'
            for _ in range(3)
        )
        payload, mutation_pos = "{" + ",".join(members) + "}", rng.randrange(120)
        payloads.append(
            payload[:mutation_pos]
            + rng.choice(["", "", *'"0.,: '])
            + payload[mutation_pos + 1 :]
        )
    decoded_df = decode_messages(create_messages_df(plain_spark, payloads))
    actual = collect_sorted_rows(
        decoded_df,
        "message_id",
        "decodable",
        "cell_id",
        "duration_sec",
        "data_volume_mb",
    )
    assert dict(zip(payloads, (row[1:] for row in actual))) == {
        payload: decode_reference(payload) for payload in payloads
    }


def test_timestamps_without_offset_default_to_utc(spark, either_size):
    valid_cases = {
        '"2024-01-03T12:00:00"': utc_timestamp(),
        '"2024-01-03T12:00"': utc_timestamp(),
        '"2024-01-03T12:00:00.000001"': utc_timestamp(microseconds=1),
        '"2024-01-03T12:00:00.5Z"': utc_timestamp(seconds=0.5),
        '"2024-01-03T13:00:00+01:00"': utc_timestamp(),
        '"2024-01-03T09:30-02:30"': utc_timestamp(),
    }
    invalid_values = [
        '""',
        '"now"',
        '"2024"',
        '"12:30"',
        '"2024-02-30T00:00:00"',
        '"03/01/2024 12:00"',
        "17",
    ]
    assert_decodes(spark, "event_ts", valid_cases | dict.fromkeys(invalid_values))


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert_decodes(
            spark,
            "event_ts",
            {'"2024-03-31T02:30:00"': utc_timestamp("2024-03-31T02:30")},
        )


def test_encode_decode_round_trip_is_lossless(spark, either_size):
    rng = random.Random(1)
    texts = [None, "", " ", 'a"b\\c', "line\nbreak", "\x00", "é😀 ", "null"]
    records = [
        data(
            record_id=rng.choice(texts),
            cell_id=rng.choice(texts),
            event_ts=utc_timestamp(microseconds=rng.randrange(-(10**15), 10**15)),
            data_volume_mb=rng.uniform(-1, 1) * 10 ** rng.randrange(-30, 30),
            duration_sec=rng.choice([None, -(2**31), 2**31 - 1]),
        )
        for _ in range(300)
    ]
    original_df = create_df(spark, [*records, {}], RECORD_SCHEMA)
    assert collect_sorted_rows(
        decode_messages(encode_records(original_df)), *RECORD_SCHEMA.names
    ) == collect_sorted_rows(original_df)


def test_encoded_messages_are_plain_json_keyed_by_record_id(spark):
    record = data(data_volume_mb=math.inf, event_ts=utc_timestamp(microseconds=10))
    [(key, value)] = collect_sorted_rows(
        encode_records(create_df(spark, [record], RAW_SCHEMA))
    )
    payload = json.loads(value)
    assert key == payload["record_ID"] == "r1"
    assert payload["timestamp"] == "2024-01-03T12:00:00.000010"
    assert not {"data_volume_mb", "received_ts"} & set(payload)


def test_published_cdrs_decode_to_source_records(spark, sample_dir):
    decoded_df = decode_messages(publish_cdrs(spark, sample_dir)).select(
        "msg_key", *RECORD_SCHEMA.names
    )
    raw_df = read_table(spark, sample_dir, "raw_cdrs")
    assert_same_rows(
        decoded_df,
        raw_df.select(col("record_id").alias("msg_key"), *RECORD_SCHEMA.names),
    )


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_restarted_publisher_sends_each_record_exactly_once(
    spark, tmp_path, file_format
):
    sink = MessageFolder(str(tmp_path / "out"), file_format)
    run = StreamRun(str(tmp_path / "run"))
    for name, record in {
        "a": make_call(record_id="a"),
        "b": text(record_id="b"),
    }.items():
        write_parquet_file(tmp_path / "raw" / f"{name}.parquet", [record], RAW_SCHEMA)
        await_termination(
            start_publishing(stream_raw(spark, str(tmp_path / "raw")), sink, run)
        )
    assert collect_sorted_rows(decode_messages(sink.read(spark)), "record_id") == [
        ("a",),
        ("b",),
    ]


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "taken").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="taken"):
        publish(
            create_df(spark, [make_call()], RAW_SCHEMA),
            MessageFolder(str(tmp_path / "taken" / "out")),
        )


def test_open_channel_selects_type_from_uri():
    topic = open_channel("kafka://one:9092,two:9092/usage")
    assert topic == KafkaTopic("one:9092,two:9092", "usage")
    assert topic.source_options()["failOnDataLoss"] == "false"
    assert topic.sink_options()["kafka.acks"] == "all"
    assert open_channel("/feeds/usage", "text") == MessageFolder("/feeds/usage", "text")
    with pytest.raises(ValueError, match="topic"):
        open_channel("kafka://one:9092")


@pytest.mark.parametrize(
    ("line", "offsets"),
    [
        ("mediate-and-rate kafka://b:1/t store s c p --checkpoint k", "earliest"),
        ("mediate-stream kafka://b:1/t store --checkpoint k --once", "earliest"),
        ("mediate-stream kafka://b:1/t store --checkpoint k", "latest"),
        (
            'quarantine kafka://b:1/t table --starting-offsets {"t":{"0":5}}',
            '{"t":{"0":5}}',
        ),
    ],
)
def test_starting_offsets_are_passed_to_kafka_reader(monkeypatch, line, offsets):
    mock_spark = MagicMock()
    mock_options = mock_spark.readStream.format("kafka").options
    mock_options.side_effect = ValueError("no broker in the tests")
    monkeypatch.setattr(cli, "build_session", lambda name: mock_spark)
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert mock_options.call_args.kwargs["startingOffsets"] == offsets


def test_kafka_rows_convert_to_messages_with_unique_ids(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    rows = [
        (b"k", "é".encode(), partition, offset, utc_timestamp())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    messages_df = from_kafka_rows(spark.createDataFrame(rows, schema))
    assert messages_df.schema == MESSAGE_SCHEMA
    assert len(set(collect_sorted_rows(messages_df, "message_id"))) == 4
    assert set(collect_sorted_rows(to_kafka_rows(messages_df))) == {("k", "é")}


def test_profile_json_keys_distinguishes_types_and_skips_nested_keys(spark):
    payloads = [
        '{"a": "7", "b": 7, "c": "true", "": null}',
        '{"a": 1, "a": {"x": "\\"", "x": 2}}',
        "[1]",
    ]
    assert collect_sorted_rows(
        profile_json_keys(create_messages_df(spark, payloads)),
        "json_key",
        "json_kind",
        "messages",
    ) == [
        ("", "null", 1),
        ("a", "object", 1),
        ("a", "string", 1),
        ("b", "number", 1),
        ("c", "string", 1),
    ]


@pytest.mark.parametrize("block_bits", [0, 2, 18])
def test_offset_gaps_are_independent_of_block_size(spark, block_bits):
    offsets = sorted(random.Random(2).sample(range(-50, 100), 70))
    rows = [
        {"topic_partition": 0, "msg_offset": n, "received_ts": utc_timestamp(seconds=n)}
        for n in offsets
    ]
    expected = [
        (
            0,
            low + 1,
            high - 1,
            high - low - 1,
            utc_timestamp(seconds=low),
            utc_timestamp(seconds=high),
        )
        for low, high in zip(offsets, offsets[1:])
        if high > low + 1
    ]
    assert (
        collect_sorted_rows(
            find_offset_gaps(create_df(spark, rows, MESSAGE_SCHEMA), block_bits)
        )
        == expected
    )
