"""Tests that compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from airtally.plans.inputs import read_usage_history
from airtally.plans.sketches import summaries
from airtally.sources.dataset import read_table
from airtally.sqlspec import get_statement
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(sample_root / "sf0.1")


def compute_exact_rows(statement_name: str, data_dir: str) -> list[tuple]:
    table = run_sql(get_statement(statement_name), data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def test_active_subscriber_estimates_are_within_five_percent_at_every_level(
    spark, data_dir
):
    expected = {
        row[:3]: row[3]
        for row in compute_exact_rows("exact_active_subscribers", data_dir)
    }
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            summaries.approx_active_subscribers(spark, data_dir)
        )
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_merged_sketches_sum_records_without_double_counting_subscribers(
    spark, awkward_dir, tmp_path
):
    def store_and_estimate_totals(delivery_id):
        usage_df = read_usage_history(spark, awkward_dir)
        sketches_df = summaries.store_daily_sketches(
            usage_df, str(tmp_path), delivery_id
        )
        return collect_sorted_rows(summaries.estimate_active_subscribers(sketches_df))[
            0
        ][2:]

    record_count, subscriber_count = store_and_estimate_totals("first")
    assert (
        store_and_estimate_totals("second")
        == store_and_estimate_totals("second")
        == (2 * record_count, subscriber_count)
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_group = {
        row[:2]: row[2] for row in compute_exact_rows("sorted_usage_values", data_dir)
    }
    actual = collect_sorted_rows(summaries.approx_usage_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*key, p) for key in values_by_group for p in (25, 50, 75, 90, 99)
    }
    for record_type, product_code, percentile, record_count, units in actual:
        values = values_by_group[record_type, product_code]
        min_rank = bisect_left(values, units) + 1
        max_rank = bisect_right(values, units)
        tolerance = 0.001 * record_count + 1
        assert record_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= record_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_hitter_callees_match_exact_result(spark, data_dir):
    expected = sorted(compute_exact_rows("approx_heavy_callees", data_dir))
    assert (
        collect_sorted_rows(summaries.approx_heavy_callees(spark, data_dir)) == expected
    )


def test_replay_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    expected = sorted(compute_exact_rows("exact_replays", data_dir))
    actual = collect_sorted_rows(summaries.approx_replay_screen(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    outcomes = [
        (is_stored, is_flagged)
        for (*_, is_stored), (*_, is_flagged) in zip(expected, actual)
    ]
    assert (True, True) in outcomes and set(outcomes) <= {
        (True, True),
        (False, True),
        (False, False),
    }
    assert outcomes.count((False, True)) <= math.ceil(0.005 * len(outcomes))


def test_bloom_filter_uses_under_three_bytes_per_id(spark, sample_root, tmp_path):
    history_df = read_table(spark, str(sample_root / "sf0.1"), "cdr_history")
    summaries.write_id_bloom_filter(history_df, str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 3 * history_df.count()
    )
