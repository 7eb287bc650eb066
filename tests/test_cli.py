"""End-to-end tests of CLI commands, in the order an operator would run them."""

import pytest

from airtally.cli import main
from airtally.schemas import (
    PRODUCT_SCHEMA,
    RATE_PLAN_SCHEMA,
    RAW_SCHEMA,
    SUBSCRIPTION_SCHEMA,
)
from tests.builders import (
    ALICE,
    BOB,
    utc_timestamp,
    make_call,
    list_data_files,
    collect_sorted_rows,
    text,
    write_parquet_file,
)

LOOKUP_ARGS = "@subscriptions.csv @catalog.csv @plans.csv"
CUTOFF_ARG = "--cutoff 2024-01-03"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to a path in a temporary directory of small inputs."""
    records = [
        make_call(record_id="a"),
        text(record_id="b"),
        make_call(record_id="late", event_ts=utc_timestamp(days=-1)),
    ]
    write_parquet_file(tmp_path / "raw" / "feed.parquet", records, RAW_SCHEMA)
    for name, schema, line in [
        (
            "subscriptions.csv",
            SUBSCRIPTION_SCHEMA,
            f"{ALICE},2023-01-01,postpaid,active,North,Basic",
        ),
        ("catalog.csv", PRODUCT_SCHEMA, "VOICE_NAT,voice,second,flat,"),
        ("plans.csv", RATE_PLAN_SCHEMA, "Basic,VOICE_NAT,voice,0.5,10,,"),
    ]:
        (tmp_path / name).write_text(f"{','.join(schema.names)}\n{line}\n")

    def run_command(command: str) -> str:
        main(
            [
                str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_batch_pipeline_from_raw_files_to_bills(spark, tmp_path, run):
    run(f"mediate @raw @store {CUTOFF_ARG}")
    date_args = "--first-day 2024-01-01 --last-day 2024-01-02"
    assert "inserted" in run(
        f"merge-late @raw @store {date_args} --unidentified @aside"
    )
    assert "2024-01-03" in run(
        "rebuild-days @raw @store --first-day 2024-01-03 --last-day 2024-01-03"
    )
    assert "updated" in run(f"merge-late @raw @store {date_args} --unidentified @aside")
    run("compact @store")
    assert len(list_data_files(tmp_path / "store")) == 3
    assert "25.000000" in run(f"rate @store {LOOKUP_ARGS}")
    run(f"bill @store {LOOKUP_ARGS} @bills --month 2024-01-15")
    bills_df = spark.read.parquet(str(tmp_path / "bills"))
    assert collect_sorted_rows(
        bills_df, "records", "unmatched_records", "amount_due"
    ) == [(3, 1, 50)]


def test_streaming_pipeline_from_messages_to_charges_writes_no_duplicates(
    spark, tmp_path, run
):
    run("publish @raw @messages --format text")
    options = f"--checkpoint @progress --format text {CUTOFF_ARG}"
    stdout = run(f"mediate-stream @messages @store {options} --once --show")
    assert "voice: 1 cleaned" in stdout and "SMS_STD" in stdout
    run(f"mediate-and-rate @messages @store {LOOKUP_ARGS} {options} --output @charges")
    charges_df = spark.read.parquet(str(tmp_path / "charges"))
    assert collect_sorted_rows(charges_df, "record_id", "cost") == [
        ("a", 25),
        ("b", None),
    ]
    for _ in range(2):
        assert "stale" in run(
            f"quarantine @messages @quarantine --format text {CUTOFF_ARG}"
        )
        assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_live_callbacks_matches_calls_and_requires_received_ts(
    spark, tmp_path, run, capsys
):
    return_call = make_call(
        caller_id=BOB, callee_id=ALICE, event_ts=utc_timestamp(minutes=1)
    )
    write_parquet_file(tmp_path / "raw" / "more.parquet", [return_call], RAW_SCHEMA)
    run("publish @raw @messages")
    run(f"live-callbacks @messages @pairs --checkpoint @progress --once {CUTOFF_ARG}")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pairs")), "caller_id", "callee_id"
    ) == [(ALICE, BOB)]
    run("publish @raw @lines --format text")
    with pytest.raises(SystemExit):
        run(
            f"live-callbacks @lines @none --checkpoint @other --once --format text {CUTOFF_ARG}"
        )
    assert "needs each record's received_ts" in capsys.readouterr().err


def test_close_is_idempotent_and_erase_closed_deletes_records(spark, tmp_path, run):
    write_parquet_file(
        tmp_path / "billed" / "feed.parquet",
        [make_call(record_id="late", event_ts=utc_timestamp(days=-9))],
        RAW_SCHEMA,
    )
    (tmp_path / "next.csv").write_text(
        (tmp_path / "plans.csv").read_text().replace("0.5", "1")
    )
    run("mediate @billed @store --cutoff 2023-12-01")
    run(f"bill @store {LOOKUP_ARGS} @bills")
    run(
        "load-extract @subscriptions.csv --file-date 2023-01-01 --judged @j --accounts @a --versions @v"
    )
    issued_bill_files = list_data_files(tmp_path / "bills")
    close_args = "@store @catalog.csv @plans.csv @bills @books --versions @v --next-plans 2024-01-03 @next.csv"
    for _ in range(2):
        run(
            f"close first @raw {close_args} --first-day 2023-12-01 --last-day 2024-01-02"
        )
    run(f"close second @raw {close_args} --first-day 2024-02-01 --last-day 2024-02-02")
    documents_df = spark.read.parquet(str(tmp_path / "books" / "documents"))
    # The late call moves from December to 2 January and costs 25. The 3 January call costs 50 at the new price.
    assert collect_sorted_rows(
        documents_df, "closing", "document", "records", "balance"
    ) == [
        ("first", "credit_note", 0, -25),
        ("first", "invoice", 3, 75),
        ("second", "unchanged", 0, 0),
        ("second", "unchanged", 3, 0),
    ]
    assert list_data_files(tmp_path / "bills") == issued_bill_files

    accounts_csv = (tmp_path / "subscriptions.csv").read_text()
    (tmp_path / "gone.csv").write_text(accounts_csv.replace("active", "closed"))
    run("erase-closed @store @gone.csv --disposal @old")
    assert list_data_files(tmp_path / "store") == set()


def test_publish_stream_rebuild_days_and_load_extract(spark, tmp_path, run):
    run("publish-stream @raw @messages --checkpoint @progress --once")
    assert spark.read.parquet(str(tmp_path / "messages")).count() == 3
    assert "2024-01-02" in run(
        "rebuild-days @raw @daily --first-day 2024-01-02 --last-day 2024-01-02"
    )
    table_args = "--judged @judged --accounts @accounts --versions @versions"
    assert "accepted" in run(
        f"load-extract @subscriptions.csv --file-date 2024-01-05 {table_args}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "accounts")), "customer_id"
    ) == [(ALICE,)]


def test_tariff_validation_and_ledger_posting(tmp_path, run):
    (tmp_path / "next.csv").write_text(
        (tmp_path / "plans.csv").read_text() + "Basic,WEB,data,free,0,,\n"
    )
    stdout = run(
        "load-tariff @catalog.csv @next.csv --file-date 2024-02-01 --judged @judged"
    )
    assert "Basic,WEB" in stdout and "Basic,VOICE_NAT" not in stdout
    assert "25.000000" in run(f"post monday @raw @ledger {LOOKUP_ARGS} {CUTOFF_ARG}")


def test_import_store_converts_sentinels_in_numeric_columns_to_null(
    spark, tmp_path, run
):
    legacy_columns = [
        "record_ID",
        "record_type",
        "timestamp",
        "cell_id",
        "data_volume_mb",
        "session_duration_sec",
    ]
    rows = [
        ("a", "data", utc_timestamp(), "inconnu", "inconnu", "60"),
        ("b", "data", utc_timestamp(), "A", "1.5E3", "inconnu"),
    ]
    spark.createDataFrame(rows, legacy_columns).write.partitionBy(
        "record_type"
    ).parquet(str(tmp_path / "old"))
    run("import-store @old @store")
    output_columns = (
        "record_id",
        "event_ts",
        "cell_id",
        "data_volume_mb",
        "session_duration_sec",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "store")), *output_columns
    ) == [
        ("a", utc_timestamp(), "inconnu", None, 60),
        ("b", utc_timestamp(), "A", 1500, None),
    ]
    assert "|data       |2 " in run("import-store @store @copy --typed")


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("live-sessions @raw @out", 1),
        ("live-dedup @messages @out", 2),
        (f"live-balances @messages @out @store {LOOKUP_ARGS}", 2),
    ],
    ids=["from files", "from messages", "with prices"],
)
def test_streaming_jobs_write_expected_row_counts(spark, tmp_path, run, line, rows):
    run("publish @raw @messages")
    run(f"mediate @raw @store {CUTOFF_ARG}")
    run(f"{line} --checkpoint @progress --once {CUTOFF_ARG}")
    if line.startswith("live-balances"):
        run("fold balances @out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_reports_are_listed_and_run_by_name(run, sample_dir):
    assert "international_traffic" in run("reports")
    assert "country_code" in run(f"report international_traffic {sample_dir}")
    with pytest.raises(SystemExit):
        run(f"report no_such_report {sample_dir}")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "merge-late @raw @new --first-day 2024-01-01 --last-day 2024-01-02 --unidentified @x",
            "no cleaned",
        ),
        (
            "rebuild-days @raw @new --first-day 2024-01-02 --last-day 2024-01-01",
            "before the first",
        ),
        ("compact @new", "no cleaned store"),
        ("mediate @nothing @new", "does not exist"),
    ],
)
def test_invalid_arguments_report_error_without_creating_output(
    tmp_path, run, capsys, line, complaint
):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "new").exists()
