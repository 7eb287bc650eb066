"""Tests for safe Parquet table updates and the maintenance jobs that rely on them."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airtally.plans.store.compaction import (
    ControlTotalsError,
    compact,
    compact_with_report,
)
from airtally.plans.store.corrections import (
    CHANGE_SCHEMA,
    merge_corrections,
    rebuild_days,
)
from airtally.plans.store.erasure import PARTY_FIELDS, erase_numbers
from airtally.schemas import CLEANED_SCHEMA, RAW_SCHEMA
from airtally.sources.dataset import read_table
from airtally.sources.store import open_cleaned_store
from airtally.sources.table import PartitionLayoutError, ParquetTable
from tests.builders import (
    ALICE,
    BOB,
    CAROL,
    utc_timestamp,
    total_parquet_bytes,
    make_call,
    data,
    list_data_files,
    create_df,
    collect_sorted_rows,
    text,
)
from tests.comparison import assert_same_rows
from tests.faults import stopping_after


def create_store(spark, store_dir, *batches):
    """Create a store with one file per batch, where each batch is a list of records of one type."""
    store = open_cleaned_store(spark, str(store_dir))
    for records in batches:
        store.append(create_df(spark, records, CLEANED_SCHEMA).coalesce(1))
    return store


def test_table_is_empty_before_and_after_empty_append(spark, tmp_path):
    store = open_cleaned_store(spark, str(tmp_path / "new"))
    assert (store.read().columns, store.read().count()) == (CLEANED_SCHEMA.names, 0)
    store.append(create_df(spark, [], CLEANED_SCHEMA))
    assert (store.read().columns, store.read().count()) == (CLEANED_SCHEMA.names, 0)


def test_upsert_handles_special_characters_in_paths_and_partition_values(
    spark, tmp_path
):
    record_types = ["", "007", "a b", "a/b=c", "100%", "é", "[x]*", "a:b"]
    store = create_store(
        spark,
        tmp_path / "my store %41",
        [make_call(record_type=t, record_id=t) for t in record_types],
    )
    store.upsert(
        create_df(
            spark,
            [text(record_type=t, record_id=t) for t in record_types],
            CLEANED_SCHEMA,
        ),
        ["record_id"],
    )
    assert collect_sorted_rows(store.read(), "record_type", "product_code") == [
        (t, "SMS_STD") for t in sorted(record_types)
    ]


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_upsert_is_atomic_and_completes_on_retry(spark, tmp_path, moves):
    calls = [
        make_call(record_id="a"),
        make_call(record_id="a"),
        make_call(record_id=None),
    ]
    store = create_store(spark, tmp_path, calls, [text(record_id="b")])
    sms_files = list_data_files(tmp_path / "record_type=sms")
    updates_df = create_df(spark, [data(record_id="a")], CLEANED_SCHEMA).coalesce(1)
    rows_before = collect_sorted_rows(store.read(), "record_id", "record_type")
    rows_after = [(None, "voice"), ("a", "data"), ("b", "sms")]

    with stopping_after(moves):
        store.upsert(updates_df, ["record_id"])
    assert collect_sorted_rows(store.read(), "record_id", "record_type") == (
        rows_after if moves else rows_before
    )

    store.upsert(updates_df, ["record_id"])
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path)), "record_id", "record_type"
        )
        == rows_after
    )
    assert list_data_files(tmp_path / "record_type=sms") == sms_files


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    store = create_store(
        spark, tmp_path, [make_call(record_id="a")], [make_call(record_id="b")]
    )
    original_files = sorted(list_data_files(tmp_path))
    staged = store.stage(store.read())
    compact(open_cleaned_store(spark, str(tmp_path)))
    with pytest.raises(RuntimeError, match="Another writer"):
        store.commit(staged, original_files)
    assert store.read().count() == 2


def test_merge_applies_latest_correction_and_quarantines_null_ids_once(spark, tmp_path):
    store = create_store(spark, tmp_path / "store", [make_call(record_id="a")])
    corrections = [
        make_call(record_id="a", duration_sec=9, received_ts=utc_timestamp(hours=1)),
        make_call(record_id="a", duration_sec=2, received_ts=utc_timestamp(hours=2)),
        make_call(record_id="a", duration_sec=1, received_ts=utc_timestamp(hours=2)),
        make_call(record_id="b", duration_sec=5),
        make_call(record_id=None),
        make_call(record_id=None),
    ]
    for expected_action in ("inserted", "updated"):
        actions_df = merge_corrections(
            store, create_df(spark, corrections, CHANGE_SCHEMA), str(tmp_path / "aside")
        )
        assert collect_sorted_rows(actions_df) == [
            ("a", "updated"),
            ("b", expected_action),
        ]
        assert collect_sorted_rows(store.read(), "record_id", "duration_sec") == [
            ("a", 2),
            ("b", 5),
        ]
        assert spark.read.parquet(str(tmp_path / "aside")).count() == 2


@pytest.mark.parametrize("layout", [[], ["record_type"], ["event_date", "record_type"]])
def test_partition_layout_mismatch_fails_before_writing(spark, tmp_path, layout):
    records_df = create_df(spark, [make_call()], CHANGE_SCHEMA)
    store = open_cleaned_store(spark, str(tmp_path / "s"))
    records_df.withColumn("event_date", lit(utc_timestamp().date())).write.partitionBy(
        *layout
    ).parquet(store.folder.path)
    paths_before = set(tmp_path.rglob("*"))
    for job in (
        lambda: store.append(records_df),
        lambda: rebuild_days(
            store, records_df, utc_timestamp().date(), utc_timestamp().date()
        ),
        lambda: merge_corrections(store, records_df, str(tmp_path / "aside")),
        lambda: compact(store),
    ):
        with pytest.raises(PartitionLayoutError, match="record_type/event_date"):
            job()
    assert set(tmp_path.rglob("*")) == paths_before


def test_listing_many_local_partitions_launches_no_spark_tasks(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        [make_call(event_ts=utc_timestamp(days=day)) for day in range(40)],
    )
    scheduler = spark.sparkContext._jsc.sc().taskScheduler()
    task_id_before = scheduler.nextTaskId()
    assert (
        len(store.read().inputFiles()) == 40
        and scheduler.nextTaskId() == task_id_before
    )


def test_merge_write_size_is_independent_of_store_size(spark, tmp_path):
    corrections_df = create_df(
        spark, [text(record_id=f"r{n}") for n in range(0, 500, 50)], CHANGE_SCHEMA
    )
    bytes_written = []
    for row_count in (500, 5_000):
        store_dir = tmp_path / str(row_count)
        records = [
            make_call(record_id=f"r{n}", event_ts=utc_timestamp(days=n % 3, seconds=n))
            for n in range(row_count)
        ]
        store = create_store(spark, store_dir, records)
        original_files = list_data_files(store_dir)
        bytes_before = total_parquet_bytes(store_dir)
        merge_corrections(store, corrections_df, str(tmp_path / "aside"))
        bytes_written.append(total_parquet_bytes(store_dir) - bytes_before)
        assert (
            list_data_files(store_dir) == original_files
            and store.read().count() == row_count
        )
    assert bytes_written[0] == bytes_written[1]


@pytest.mark.parametrize("moves", [0, 2, 4, 5])
def test_correction_replaces_only_earlier_rows_despite_interrupted_compaction(
    spark, tmp_path, moves
):
    store = create_store(
        spark,
        tmp_path,
        [make_call(record_id="a", duration_sec=1), make_call(record_id=None)],
    )
    for seconds in (2, 3):
        store.correct(
            create_df(
                spark, [make_call(record_id="a", duration_sec=seconds)], CLEANED_SCHEMA
            )
        )
    store.append(
        create_df(spark, [make_call(record_id="a", duration_sec=4)], CLEANED_SCHEMA)
    )
    expected = [(None, 60), ("a", 3), ("a", 4)]
    with stopping_after(moves):
        compact(store)
    assert collect_sorted_rows(store.read(), "record_id", "duration_sec") == expected
    compact(store)
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path)), "record_id", "duration_sec"
        )
        == expected
    )
    assert store.corrections.read().isEmpty()


@pytest.mark.parametrize("moves", [3, 9, 13])
def test_erasure_removes_phone_number_from_all_store_files(spark, tmp_path, moves):
    records = [
        make_call(caller_id=BOB, callee_id=ALICE),
        make_call(),
        make_call(caller_id=None),
        make_call(callee_id=CAROL),
    ]
    store = create_store(
        spark, tmp_path / "store", records, [make_call(callee_id=CAROL, user_id=BOB)]
    )
    compact(store)
    store.stage(create_df(spark, [make_call()], CLEANED_SCHEMA))
    store.correct(create_df(spark, [text(record_id="late")], CLEANED_SCHEMA))
    phone_numbers_df = spark.sql(f"VALUES ('{BOB}'), ('{BOB}'), (NULL)")
    with pytest.raises(ValueError, match="outside"):
        erase_numbers(store, phone_numbers_df, str(tmp_path / "store" / "old"))
    with stopping_after(moves):
        erase_numbers(store, phone_numbers_df, str(tmp_path / "store-old"))
    erase_numbers(store, phone_numbers_df, str(tmp_path / "store-old"))

    assert collect_sorted_rows(store.read(), *PARTY_FIELDS) == [
        (None, None, ALICE, "inconnu", None),
        (None, "inconnu", None, None, None),
        (ALICE, CAROL, None, None, None),
        (ALICE, CAROL, None, None, "inconnu"),
        (ALICE, "inconnu", None, None, None),
    ]
    for file in (tmp_path / "store").rglob("*.parquet"):
        assert BOB not in str(pq.ParquetFile(file).read().to_pylist())


def test_rebuild_days_overwrites_only_requested_date_partitions(spark, tmp_path):
    store = open_cleaned_store(spark, str(tmp_path / "s"))
    day1 = date(2024, 1, 3)
    day2 = date(2024, 1, 4)
    next_day = {"event_ts": utc_timestamp(days=1)}
    rebuild_days(
        store,
        create_df(
            spark, [make_call(), make_call(**next_day), text(**next_day)], RAW_SCHEMA
        ),
        day1,
        day2,
    )
    day1_partition_dir = tmp_path / "s" / "record_type=voice" / "event_date=2024-01-03"
    day1_files = list_data_files(day1_partition_dir)

    backfill_df = create_df(
        spark,
        [make_call(), make_call(), make_call(**next_day), make_call(**next_day)],
        RAW_SCHEMA,
    )
    assert collect_sorted_rows(rebuild_days(store, backfill_df, day2, day2)) == [
        (day1, "voice", 1, 1, False),
        (day2, "sms", 1, 0, True),
        (day2, "voice", 1, 2, True),
    ]
    assert collect_sorted_rows(rebuild_days(store, backfill_df, day2, day2))[1] == (
        day2,
        "voice",
        2,
        2,
        True,
    )
    assert day1_files and list_data_files(day1_partition_dir) == day1_files


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, awkward_dir, tmp_path
):
    history_df = read_table(spark, awkward_dir, "cdr_history").withColumn(
        "event_ts", lit(utc_timestamp())
    )
    store = open_cleaned_store(spark, str(tmp_path))
    store.commit(store.stage(history_df.repartition(8), rebalance=False))
    voice_bytes = total_parquet_bytes(tmp_path / "record_type=voice")

    compact(store, voice_bytes // 2 + 1)
    assert len(list_data_files(tmp_path / "record_type=voice")) == 2
    report_df = compact_with_report(store)
    assert report_df.agg(F.sum("records"), F.max("files_after")).first() == (
        history_df.count(),
        1,
    )
    assert_same_rows(store.read(), history_df)

    compacted_files = list_data_files(tmp_path)
    compact(store)
    assert list_data_files(tmp_path) == compacted_files


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, moves):
    store = create_store(
        spark, tmp_path, [make_call(record_id="a")] * 2, [make_call(record_id="b")]
    )
    with stopping_after(moves):
        compact(store)
    assert collect_sorted_rows(store.read(), "record_id") == [("a",), ("a",), ("b",)]
    compact(store)
    assert (len(list_data_files(tmp_path)), store.read().count()) == (1, 3)


def test_compaction_merges_hundreds_of_small_files(spark, tmp_path):
    records_df = create_df(
        spark,
        [make_call(duration_sec=seconds) for seconds in range(200)],
        CLEANED_SCHEMA,
    )
    writer = records_df.withColumn(
        "event_date", lit(utc_timestamp().date())
    ).write.option("maxRecordsPerFile", 1)
    writer.partitionBy("record_type", "event_date").parquet(str(tmp_path / "s"))
    store = open_cleaned_store(spark, str(tmp_path / "s"))
    compact(store)
    assert len(list_data_files(tmp_path / "s")) == 1
    assert_same_rows(store.read(), records_df)


def test_compaction_keeps_original_files_on_control_totals_mismatch(
    spark, tmp_path, monkeypatch
):
    store = create_store(
        spark, tmp_path, [make_call(record_id="a")], [make_call(record_id="b")]
    )
    original_files = list_data_files(tmp_path)
    original_stage = ParquetTable.stage

    def stage_corrupted_rows(table, df, **options):
        return original_stage(table, df.withColumn("duration_sec", lit(61)), **options)

    monkeypatch.setattr(ParquetTable, "stage", stage_corrupted_rows)
    with pytest.raises(ControlTotalsError):
        compact(store)
    assert list_data_files(tmp_path) == original_files
