"""Tests for CSV lookups and the subscriber tables. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from airtally.operators.lookups import RATE_PLANS, validate_lines
from airtally.plans.subscribers.accounts import (
    SUBSCRIBER_STATE_SCHEMA,
    update_accounts,
    update_versions,
)
from airtally.plans.subscribers.loading import load_lines
from airtally.schemas import CSV_LINE_SCHEMA, SUBSCRIPTION_SCHEMA
from airtally.session import session_settings
from airtally.sources.csv_files import (
    read_lines,
    read_rate_plans,
    read_subscriptions,
    write_lookup,
)
from tests.builders import (
    ALICE,
    BOB,
    DAY,
    make_csv_lines,
    create_df,
    collect_sorted_rows,
    subscriber,
)
from tests.comparison import assert_same_rows

HEADER = ",".join(RATE_PLANS.schema.names)
WEEKS = [date(2024, 1, day) for day in (5, 12, 19, 26)]


def test_validate_lines_assigns_first_matching_verdict(spark):
    cases = [
        ("A,WEB,data,0.024,5,,", "accepted"),
        ('A,"WEB",data,0.0240,05,"",', "repeat"),
        ("A,WEB,data,x,5,,", "malformed"),
        ("B,WEB,data,1,5,,", "conflict"),
        ("B,WEB,data,1,5,,", "conflict"),
        ("B,WEB,,1,5,,", "conflict"),
        ("b,WEB ,data,-.0000005,-5,,", "accepted"),
        *(
            (f"C,WEB,data,{price},5,,", "malformed")
            for price in ('"0,5"', "1e-3", " 1", "999.9999995")
        ),
        *(
            (f"C,WEB,data,1,{limit},,", "malformed")
            for limit in ("7.0", "none", "2147483648", "٣")
        ),
        *(
            (line, "malformed")
            for line in (",WEB,,,,,", "C,WEB,,,,", "C,WEB,,,,,,", 'C,"W"B,,,,,')
        ),
    ]
    lines_df = create_df(
        spark,
        make_csv_lines([HEADER, "", "  ", None, *(line for line, _ in cases)]),
        CSV_LINE_SCHEMA,
    )
    validated_rows = validate_lines(lines_df, RATE_PLANS).sort("line_id").collect()
    assert [(row.line_text, row.verdict) for row in validated_rows] == cases
    assert (validated_rows[6].product_code, validated_rows[6].unit_price) == (
        "WEB ",
        Decimal("-0.000001"),
    )
    assert {
        row.rate_plan_id for row in validated_rows if row.verdict == "malformed"
    } == {None}


def test_long_quoted_field_is_not_truncated(spark):
    lines = make_csv_lines([HEADER, 'A,WEB,"' + 'a"",' * 50_000 + '",1,1,,'])
    validated_df = validate_lines(create_df(spark, lines, CSV_LINE_SCHEMA), RATE_PLANS)
    assert collect_sorted_rows(validated_df, "service_type") == [('a",' * 50_000,)]


def test_load_lines_logs_invalid_header_and_quarantines_rejects(
    spark, tmp_path, caplog
):
    lines = make_csv_lines([HEADER, "A,WEB,,,,,"], "good.csv") + make_csv_lines(
        ["a,b", "A"], "bad.csv", first_id=9
    )
    load_lines(
        create_df(spark, lines, CSV_LINE_SCHEMA), RATE_PLANS, str(tmp_path / "judged")
    )
    assert "bad.csv" in caplog.text and "good.csv" not in caplog.text
    rejected_df = spark.read.parquet(str(tmp_path / "judged" / "verdict=malformed"))
    assert collect_sorted_rows(rejected_df, "file_name", "line_no", "line_text") == [
        ("bad.csv", 2, "A")
    ]


def test_typed_reader_skips_blank_lines_and_reads_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "plans.csv").write_text(
        f'{HEADER}\r\n\r\n"A, ""new""",WEB,,0.5,7,,\r\n', newline=""
    )
    assert collect_sorted_rows(read_rate_plans(spark, str(tmp_path))) == [
        ('A, "new"', "WEB", None, Decimal("0.5"), 7, None, None)
    ]


@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\nA,WEB,data,cheap,0,,",
        f'{HEADER}\nA,WEB,data,"0,5",0,,',
        f"{HEADER}\nA,WEB",
        "a,b,c,d,e,f,g\nA,WEB,data,1,0,,",
    ],
    ids=["word as price", "decimal comma", "too few fields", "wrong header"],
)
def test_typed_reader_raises_on_malformed_file(spark, tmp_path, content):
    (tmp_path / "plans.csv").write_text(content)
    with pytest.raises(Exception, match="plans"):
        read_rate_plans(spark, str(tmp_path / "plans.csv")).collect()


def test_lookup_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "null",
        "\r",
        "a\r\nb",
        "\n",
        "\t",
        "\0",
        "\ufeff",
    ]
    rows = [subscriber(text, region=text, rate_plan_id=text) for text in texts]
    accounts_df = create_df(
        spark, [*rows, {}, subscriber(activation_date=date.min)], SUBSCRIPTION_SCHEMA
    )
    write_lookup(accounts_df, str(tmp_path / "accounts"))
    assert_same_rows(
        read_subscriptions(spark, str(tmp_path / "accounts"), multiline=True),
        accounts_df,
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 301)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path), DAY))
    line_positions = [
        (name, number) for name in ("a.csv", "b.csv") for number in range(1, 301)
    ]
    assert lines == [
        (i, name, DAY, n, str(n)) for i, (name, n) in enumerate(line_positions, start=1)
    ]


def create_state_df(spark, *plans_by_date):
    rows = [subscriber(rate_plan_id=plan, file_date=day) for day, plan in plans_by_date]
    return create_df(spark, rows, SUBSCRIBER_STATE_SCHEMA)


def test_older_extract_does_not_overwrite_newer_extract(spark, tmp_path):
    update_accounts(
        create_df(spark, [subscriber(), subscriber(BOB)], SUBSCRIBER_STATE_SCHEMA),
        str(tmp_path),
    )
    for extract in [
        (WEEKS[1], None),
        (WEEKS[0], "Old"),
        (WEEKS[1], None),
        (None, "Oldest"),
    ]:
        accounts_df = update_accounts(create_state_df(spark, extract), str(tmp_path))
        assert collect_sorted_rows(
            accounts_df, "customer_id", "rate_plan_id", "last_file_date"
        ) == [
            (ALICE, None, WEEKS[1]),
            (BOB, "Basic", None),
        ]


def test_update_versions_handles_late_and_duplicate_extracts(spark, tmp_path):
    columns = "version_no", "rate_plan_id", "valid_from", "valid_to"
    unchanged_df = create_state_df(
        spark, (None, "A"), (WEEKS[0], "A"), (WEEKS[2], "A"), (WEEKS[3], "A")
    )
    assert collect_sorted_rows(
        update_versions(unchanged_df, str(tmp_path)), *columns
    ) == [(1, "A", None, None)]
    for _ in range(2):
        assert collect_sorted_rows(
            update_versions(create_state_df(spark, (WEEKS[1], "B")), str(tmp_path)),
            *columns,
        ) == [
            (1, "A", None, WEEKS[1]),
            (2, "B", WEEKS[1], WEEKS[2]),
            (3, "A", WEEKS[2], None),
        ]
