"""Tests for streaming jobs across batch boundaries, restarts and replayed batches."""

import os
import signal
import threading
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import day

from airtally.config import FEED_START
from airtally.operators.rating import Tariff, filter_eligible_subscribers
from airtally.schemas import (
    CLEANED_SCHEMA,
    MESSAGE_SCHEMA,
    PRODUCT_SCHEMA,
    RATE_PLAN_SCHEMA,
    RAW_SCHEMA,
    SUBSCRIPTION_SCHEMA,
)
from airtally.sources import journal
from airtally.sources.channels import MessageFolder
from airtally.sources.dataset import read_table
from airtally.sources.store import open_cleaned_store
from airtally.sources.table import ParquetTable
from airtally.sqlspec import get_statement
from airtally.streaming import callbacks, charging, dedup, sessions, windows
from airtally.streaming.mediation import (
    read_intake_totals,
    print_sample,
    start_mediation,
    stream_batch_samples,
)
from airtally.streaming.ordering import LateArrivalError
from airtally.streaming.runner import (
    StreamRun,
    run_until_interrupted,
    await_termination,
)
from tests.builders import (
    ALICE,
    BOB,
    DAY,
    utc_timestamp,
    total_parquet_bytes,
    make_call,
    data,
    list_data_files,
    create_df,
    messages,
    make_product,
    collect_sorted_rows,
    subscriber,
    make_rate_plan,
    text,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.faults import delete_last_commit, stopping_after


class StreamingJobHarness:
    """Runs a streaming job, restarting it for each delivered batch and then forcing a replay of that batch."""

    def __init__(self, spark, base_dir, start, *args, schema=MESSAGE_SCHEMA):
        self.path = str(base_dir / "table")
        self.run = StreamRun(str(base_dir / "checkpoint"))
        self._inbox = base_dir / "inbox"
        self._schema = schema
        self._sent = 0
        self._inbox.mkdir()
        stream = spark.readStream.schema(schema).parquet(str(self._inbox))
        self.resume = lambda: await_termination(
            start(stream, self.path, self.run, *args, cutoff=DAY)
        )

    def send(self, *records):
        rows = (
            messages(records, self._sent + 1)
            if self._schema == MESSAGE_SCHEMA
            else records
        )
        write_parquet_file(
            self._inbox / f"{len(os.listdir(self._inbox))}.parquet", rows, self._schema
        )
        self._sent += len(records)

    def deliver(self, *records):
        self.send(*records)
        self.resume()
        delete_last_commit(self.run.checkpoint)
        self.resume()


@pytest.fixture(scope="module")
def prices(spark):
    """Return a price list that charges 1 per call second and refunds 1 per MB, with a mean volume of 30 MB."""
    tariff = Tariff.from_tables(
        create_df(
            spark, [make_product("VOICE_NAT"), make_product("WEB")], PRODUCT_SCHEMA
        ),
        create_df(
            spark,
            [make_rate_plan("VOICE_NAT", "1"), make_rate_plan("WEB", "-1")],
            RATE_PLAN_SCHEMA,
        ),
    )
    subscribers = filter_eligible_subscribers(
        create_df(spark, [subscriber()], SUBSCRIPTION_SCHEMA)
    )
    return charging.PriceList.fix(
        create_df(spark, [data(data_volume_mb=30.0)], CLEANED_SCHEMA),
        subscribers,
        tariff,
    )


def test_mediation_stores_and_counts_each_message_once(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, start_mediation)
    store = open_cleaned_store(spark, job.path)
    store.append(create_df(spark, [make_call(record_id="earlier")], CLEANED_SCHEMA))
    job.deliver(
        make_call(),
        make_call(),
        make_call(record_type="mms"),
        text(event_ts=utc_timestamp(days=-1)),
    )
    job.deliver()
    job.deliver(make_call(duration_sec=0))
    job.send(data(data_volume_mb=None), text())
    with stopping_after(2):
        job.resume()
    job.resume()

    assert [
        record_type
        for (record_type,) in collect_sorted_rows(store.read(), "record_type")
    ] == ["data", "sms", *["voice"] * 3]
    expected_counts = {
        "messages": 7,
        "accepted": 6,
        "voice": 2,
        "sms": 1,
        "data": 1,
        "needs_review": 1,
    }
    assert dict(collect_sorted_rows(read_intake_totals(store))) == expected_counts


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet", messages([make_call()]), MESSAGE_SCHEMA
    )
    for checkpoint in ("first", "second"):
        stream = MessageFolder(str(tmp_path / "inbox")).read_stream(spark)
        run = StreamRun(str(tmp_path / checkpoint))
        await_termination(start_mediation(stream, str(tmp_path / "store"), run, DAY))
    assert open_cleaned_store(spark, str(tmp_path / "store")).read().count() == 2


def test_restart_skips_source_file_deleted_during_downtime(spark, tmp_path):
    def resume():
        stream = MessageFolder(str(tmp_path / "inbox")).read_stream(spark)
        await_termination(
            start_mediation(
                stream, str(tmp_path / "store"), StreamRun(str(tmp_path / "run")), DAY
            )
        )

    write_parquet_file(
        tmp_path / "inbox" / "a.parquet", messages([make_call()]), MESSAGE_SCHEMA
    )
    with stopping_after(0):
        resume()
    (tmp_path / "inbox" / "a.parquet").unlink()
    write_parquet_file(
        tmp_path / "inbox" / "b.parquet", messages([text()]), MESSAGE_SCHEMA
    )
    resume()
    store = open_cleaned_store(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(store.read(), "record_type") == [("sms",)]
    assert collect_sorted_rows(
        store.counters(), "counters.messages", "counters.missing_files"
    ) == [(0, 1), (1, 0)]


def test_sigterm_finishes_current_batch_and_preserves_session_config(spark, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet", messages([make_call()]), MESSAGE_SCHEMA
    )
    counts, original_conf = [], spark.conf.getAll

    def interrupt_and_count(batch, _):
        os.kill(os.getpid(), signal.SIGTERM)
        time.sleep(1)
        counts.append(batch.count())

    (tmp_path / "live").mkdir()
    stream = MessageFolder(str(tmp_path / "live")).read_stream(spark)
    query = StreamRun(str(tmp_path / "run"), "1 second", 3).for_each_batch(
        stream, interrupt_and_count
    )
    threading.Timer(
        1, os.link, [tmp_path / "inbox" / "a.parquet", tmp_path / "live" / "a.parquet"]
    ).start()
    run_until_interrupted(query)
    assert counts == [1] and not query.isActive and query.exception() is None
    assert spark.conf.getAll == original_conf


def test_dedup_keeps_first_valid_record_per_id_without_expiry(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, dedup.start_dedup)
    job.deliver(
        make_call(duration_sec=0),
        make_call(received_ts=utc_timestamp(hours=2)),
        make_call(),
        make_call(),
        make_call(record_id=None),
    )
    next_year = {"received_ts": utc_timestamp(days=400)}
    job.deliver(
        text(**next_year),
        make_call(record_id="R1", **next_year),
        make_call(record_id=None, **next_year),
    )
    assert collect_sorted_rows(
        dedup.first_copy_store(spark, job.path).read(), "message_id"
    ) == [(3,), (5,), (7,), (8,)]


def test_streaming_rating_imputes_volume_from_stored_mean_only(spark, tmp_path, prices):
    job = StreamingJobHarness(spark, tmp_path, charging.start_rating, prices)
    job.deliver(data(data_volume_mb=1000.0), make_call(caller_id=BOB))
    job.deliver(data(data_volume_mb=None))
    charges = ParquetTable(spark, job.path, charging.LIVE_CHARGE_SCHEMA).read()
    assert collect_sorted_rows(charges, "message_id", "billable_units") == [
        (1, 1000),
        (3, 30),
    ]


def test_balance_initialization_and_batch_updates_are_idempotent(
    spark, tmp_path, prices
):
    job = StreamingJobHarness(spark, tmp_path, charging.start_balances, prices)
    for _ in range(2):
        charging.initialize_balances(
            create_df(spark, [make_call(), data(product_code=None)], CLEANED_SCHEMA),
            job.path,
            prices,
        )
    job.deliver(make_call(duration_sec=5), data(product_code=None))
    balances = charging.balance_table(spark, job.path).read()
    assert collect_sorted_rows(
        balances, "product_code", "records", "unmatched_records", "cost"
    ) == [
        (None, 2, 2, 0),
        ("VOICE_NAT", 2, 0, 65),
    ]


@pytest.mark.parametrize(
    "moves", [3, 7], ids=["in the queue", "between alerts and totals"]
)
def test_spend_alerts_are_not_duplicated_after_refund_or_crash(
    spark, tmp_path, prices, moves
):
    job = StreamingJobHarness(spark, tmp_path, charging.start_spend_alerts, prices)
    job.send(
        make_call(duration_sec=9), make_call(duration_sec=1), data(data_volume_mb=5.0)
    )
    with stopping_after(moves):
        job.resume()
    job.deliver(make_call(duration_sec=5), make_call(duration_sec=190))
    alerts = charging.alert_table(spark, job.path).read()
    assert collect_sorted_rows(alerts, "spend_level", "message_id", "spend") == [
        (10, 2, 10),
        (50, 5, 200),
        (200, 5, 200),
    ]


def test_window_accepts_records_one_day_late_despite_future_timestamps(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, windows.start_cell_traffic, schema=RAW_SCHEMA
    )
    last_ts_in_window = utc_timestamp(hours=1, microseconds=-1)
    next_day_ts = utc_timestamp(hours=25, microseconds=-1)
    job.deliver(
        make_call(),
        make_call(event_ts=utc_timestamp(days=99), received_ts=utc_timestamp()),
        text(event_ts=next_day_ts),
    )
    job.deliver(text(event_ts=next_day_ts))
    job.deliver(
        make_call(event_ts=last_ts_in_window, received_ts=next_day_ts),
        make_call(received_ts=next_day_ts),
    )
    hourly_traffic = windows.traffic_table(spark, job.path).read()
    assert collect_sorted_rows(hourly_traffic, "window_start", "calls", "texts") == [
        (utc_timestamp(), 2, 0),
        (utc_timestamp(days=1), 0, 2),
    ]


def test_call_burst_accumulates_across_batches(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, windows.start_call_bursts, schema=RAW_SCHEMA
    )
    job.deliver(*[make_call()] * 5, make_call(event_ts=utc_timestamp(minutes=10)))
    for _ in range(2):
        job.deliver(
            make_call(
                event_ts=utc_timestamp(minutes=9), received_ts=utc_timestamp(hours=3)
            )
        )
    bursts = windows.burst_table(spark, job.path).read()
    assert collect_sorted_rows(bursts, "window_start", "calls") == [
        (utc_timestamp(), 7)
    ]


def test_late_record_merges_two_open_sessions_across_restarts(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, sessions.start_activity_sessions, schema=RAW_SCHEMA
    )

    def collect_sessions():
        df = sessions.session_table(spark, job.path).read()
        return collect_sorted_rows(
            df, "first_ts", "last_ts", "calls", "texts", "data_sessions", "still_open"
        )

    job.deliver(make_call(), make_call(event_ts=utc_timestamp(hours=1)))
    sessions.snapshot_open_sessions(spark, job.path, job.run)
    assert collect_sessions() == [
        (utc_timestamp(), utc_timestamp(), 1, 0, 0, True),
        (utc_timestamp(hours=1), utc_timestamp(hours=1), 1, 0, 0, True),
    ]

    job.deliver(
        text(event_ts=utc_timestamp(minutes=30), received_ts=utc_timestamp(hours=20)),
        data(event_ts=utc_timestamp(days=5)),
    )
    assert collect_sessions() == [
        (utc_timestamp(), utc_timestamp(hours=1), 2, 1, 0, False)
    ]
    sessions.snapshot_open_sessions(spark, job.path, job.run)
    assert collect_sessions()[1:] == [
        (utc_timestamp(days=5), utc_timestamp(days=5), 0, 0, 1, True)
    ]


def test_returned_call_is_matched_when_it_arrives_before_original_call(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, callbacks.start_returned_calls)
    start_times = (
        utc_timestamp(),
        utc_timestamp(minutes=15),
        utc_timestamp(minutes=15, microseconds=1),
    )
    job.deliver(
        *(
            make_call(caller_id=BOB, callee_id=ALICE, event_ts=start_ts)
            for start_ts in start_times
        )
    )
    job.deliver(make_call(received_ts=utc_timestamp(days=1)))
    returned_calls = ParquetTable(
        spark, job.path, callbacks.RETURNED_CALL_SCHEMA
    ).read()
    assert collect_sorted_rows(returned_calls, "message_id", "return_message_id") == [
        (4, 2)
    ]


def test_raises_when_watermark_drops_late_file(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, windows.start_call_bursts, schema=RAW_SCHEMA
    )
    for _ in range(2):
        job.send(make_call(event_ts=utc_timestamp(days=9)))
        job.resume()
    job.send(make_call())
    with pytest.raises(LateArrivalError, match="left out"):
        job.resume()


def test_ordered_job_processes_new_files_until_stopped(spark, tmp_path):
    (tmp_path / "live").mkdir()
    stream = MessageFolder(str(tmp_path / "live")).read_stream(spark)
    path = str(tmp_path / "table")
    query = dedup.start_dedup(
        stream, path, StreamRun(str(tmp_path / "run"), "1 second", 2), DAY
    )
    for file_number in (1, 2):
        write_parquet_file(
            tmp_path / "next.parquet",
            messages([make_call(record_id=str(file_number))] * 2),
            MESSAGE_SCHEMA,
        )
        (tmp_path / "next.parquet").rename(tmp_path / "live" / f"{file_number}.parquet")
        deadline = time.monotonic() + 120
        while len(list_data_files(tmp_path / "table")) < file_number:
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    threading.Timer(0.5, os.kill, [os.getpid(), signal.SIGTERM]).start()
    run_until_interrupted(query)
    assert collect_sorted_rows(
        dedup.first_copy_store(spark, path).read(), "record_id"
    ) == [("1",), ("2",)]
    assert not spark.streams.active


@pytest.fixture
def started(monkeypatch):
    """Record started streaming queries, keyed by checkpoint directory name."""
    queries, original_start = {}, StreamRun.start

    def start_and_record(run, *args):
        return queries.setdefault(Path(run.checkpoint).name, original_start(run, *args))

    monkeypatch.setattr(StreamRun, "start", start_and_record)
    return queries


def parquet_table_factory(schema):
    return lambda spark, path: ParquetTable(spark, path, schema)


@pytest.mark.parametrize(
    ("name", "start", "table"),
    [
        ("stream_dedup_cdrs", dedup.start_dedup, dedup.first_copy_store),
        (
            "stream_returned_calls",
            callbacks.start_returned_calls,
            parquet_table_factory(callbacks.RETURNED_CALL_SCHEMA),
        ),
        (
            "stream_rate_usage",
            charging.start_rating,
            parquet_table_factory(charging.LIVE_CHARGE_SCHEMA),
        ),
        ("stream_usage_balances", charging.start_balances, charging.balance_table),
        ("stream_spend_alerts", charging.start_spend_alerts, charging.alert_table),
        ("stream_cell_traffic", windows.start_cell_traffic, windows.traffic_table),
        ("stream_call_bursts", windows.start_call_bursts, windows.burst_table),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_out_of_order_backlog_matches_sql_and_is_read_once(
    spark, awkward_dir, tmp_path, started, name, start, table
):
    feed = read_table(
        spark,
        awkward_dir,
        "raw_cdrs" if start in vars(windows).values() else "cdr_messages",
    )
    feed.repartition(3).write.parquet(str(tmp_path / "feed"))
    stream = (
        spark.readStream.schema(feed.schema)
        .option("maxBytesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    path = str(tmp_path / "table")
    run = StreamRun(str(tmp_path / "run"), batch_bytes=12_000)
    if start in vars(charging).values():
        with charging.dataset_prices(spark, awkward_dir) as prices:
            if start is charging.start_balances:
                charging.initialize_balances(
                    read_table(spark, awkward_dir, "cdr_history"), path, prices
                )
            await_termination(start(stream, path, run, prices, FEED_START))
    else:
        await_termination(start(stream, path, run, FEED_START))

    assert_matches_sql(
        table(spark, path).read().drop("window_date"), get_statement(name), awkward_dir
    )
    batch_row_counts = [
        progress.numInputRows
        for progress in started.get("intake", started["run"]).recentProgress
    ]
    assert len(batch_row_counts) == 3 and sum(batch_row_counts) == feed.count()


@pytest.mark.parametrize(
    "report",
    [
        dedup.stream_dedup_cdrs,
        charging.stream_spend_alerts,
        windows.stream_call_bursts,
        sessions.stream_activity_sessions,
    ],
)
def test_results_are_independent_of_batch_boundaries(spark, sample_dir, report):
    assert_matches_sql(
        report(spark, sample_dir, batches=5), get_statement(report.__name__), sample_dir
    )


@pytest.mark.parametrize(
    ("start", "table", "key"),
    [
        (charging.start_balances, charging.balance_table, "customer_id"),
        (charging.start_spend_alerts, charging.spend_table, "customer_id"),
        (windows.start_cell_traffic, windows.traffic_table, "cell_id"),
        (windows.start_call_bursts, windows.burst_table, "caller_id"),
    ],
)
def test_bytes_written_per_batch_do_not_grow_with_table_size(
    spark, tmp_path, prices, start, table, key
):
    bytes_written = []
    for size in (2_000, 20_000):
        (base_dir := tmp_path / str(size)).mkdir()
        needs_prices = key == "customer_id"
        job = (
            StreamingJobHarness(spark, base_dir, start, prices)
            if needs_prices
            else StreamingJobHarness(spark, base_dir, start, schema=RAW_SCHEMA)
        )
        totals = table(spark, job.path)
        period_values = {
            "usage_month": DAY.replace(day=1),
            "window_date": DAY,
            "window_start": utc_timestamp(),
        }
        keys = [ALICE, "NORTH_1", *map(str, range(size))]
        totals.add(
            create_df(
                spark,
                [{key: value, **period_values} for value in keys],
                totals.entries.schema,
            )
        )
        bytes_before = total_parquet_bytes(Path(job.path))
        job.send(*[make_call()] * 6)
        job.resume()
        bytes_written.append(total_parquet_bytes(Path(job.path)) - bytes_before)
    assert 0 < bytes_written[1] < 1.1 * bytes_written[0]


def test_small_files_are_compacted_without_rewriting_or_listing_whole_table(
    spark, tmp_path, monkeypatch
):
    def make_entries(num_cells):
        rows = [
            {"cell_id": str(cell), "window_date": DAY, "calls": 1}
            for cell in range(num_cells)
        ]
        return create_df(spark, rows, table.entries.schema)

    def scan_only_staged(self, subfolder):
        assert subfolder, "the whole table was listed"
        return original_scan(self, subfolder)

    table = windows.traffic_table(spark, str(tmp_path))
    original_scan = ParquetTable._scan
    table.add(make_entries(20_000))
    large_files = list_data_files(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(journal, "FOLD_AT_WRITES", 3)
        patch.setattr(ParquetTable, "_scan", scan_only_staged)
        for _ in range(5):
            table.add(make_entries(1))
    assert (
        large_files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path) - large_files) == 1
    )
    assert collect_sorted_rows(table.read().where("calls > 1"), "cell_id", "calls") == [
        ("0", 6)
    ]


def test_closed_date_partition_is_compacted_to_one_row_per_window(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, windows.start_cell_traffic, schema=RAW_SCHEMA
    )
    for day_offset in (0, 0, 1, 1, 2):
        job.send(make_call(event_ts=utc_timestamp(days=day_offset)))
        job.resume()
    stored_traffic = (
        spark.read.parquet(job.path)
        .select(day("window_date"), "calls")
        .toDF("day", "calls")
    )
    assert collect_sorted_rows(stored_traffic) == [(3, 2), (4, 1), (4, 1), (5, 1)]


def test_samples_are_printed_by_record_type_without_rereading_source(
    spark, tmp_path, capsys
):
    records = [*[make_call()] * 25, text(cell_id="C" * 60), data(user_id=None)]
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet", messages(records), MESSAGE_SCHEMA
    )
    stream = MessageFolder(str(tmp_path / "inbox")).read_stream(spark)
    run = StreamRun(str(tmp_path / "run"))
    await_termination(
        query := start_mediation(
            stream, str(tmp_path / "store"), run, DAY, show=print_sample
        )
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("VOICE_NAT"), stdout.count("C" * 60)) == (20, 1)
    assert "voice: 25 cleaned" in stdout and "data:" not in stdout
    assert [progress.numInputRows for progress in query.recentProgress] == [
        len(records)
    ]


def test_weekly_samples_are_drawn_from_matching_batch(spark, awkward_dir):
    expected_batches = {}
    for row in run_sql(get_statement("mediated_messages"), awkward_dir).to_pylist():
        week_start = DAY.fromisocalendar(*row["received_ts"].isocalendar()[:2], 1)
        expected_batches.setdefault((week_start, row["record_type"]), Counter())[
            tuple(map(row.get, CLEANED_SCHEMA.names))
        ] += 1
    samples = collect_sorted_rows(stream_batch_samples(spark, awkward_dir))
    assert {(row[0], row[4]) for row in samples} == set(expected_batches)
    for key, record_counts in expected_batches.items():
        group_samples = [row for row in samples if (row[0], row[4]) == key]
        assert [row[1:3] for row in group_samples] == [
            (n + 1, record_counts.total())
            for n in range(min(20, record_counts.total()))
        ]
        assert Counter(row[3:] for row in group_samples) <= record_counts
