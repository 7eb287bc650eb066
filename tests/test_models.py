"""Tests for model accuracy against baselines on holdout data, data leakage and edge-case input."""

import ast
import logging
import random
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airtally.config import HISTORY_START
from airtally.operators.rating import with_customer_id
from airtally.plans.inputs import read_usage_history
from airtally.plans.models import (
    anomalies,
    churn,
    forecast,
    segments,
    technology,
    volume,
)
from airtally.schemas import CLEANED_SCHEMA
from airtally.sqlspec import get_statement
from tests.builders import (
    FOREIGN_NUMBER,
    ALICE,
    BOB,
    utc_timestamp,
    make_call,
    data,
    create_df,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, assert_same_rows

MODEL_CASES = [
    (
        volume.learn_missing_volume,
        "volumes_to_estimate",
        "predicted_mb",
        "BETWEEN 0 AND 1e15",
    ),
    (
        technology.learn_missing_technology,
        "generations_to_predict",
        "predicted",
        "RLIKE '^[2-5]G$'",
    ),
    (segments.segment_subscribers, "usage_shares", "segment", "BETWEEN 0 AND 4"),
    (churn.predict_churn, "churn_outcomes", "churn_score", "BETWEEN 0 AND 1"),
    (
        forecast.forecast_cell_traffic,
        "traffic_to_forecast",
        "forecast",
        "BETWEEN 0 AND 1e9",
    ),
]


@pytest.fixture
def reported(capsys, caplog):
    """Return a function that parses a metric from stderr, as printed when logging is not configured."""
    caplog.set_level(logging.WARNING, "airtally")
    return lambda metric: ast.literal_eval(
        re.search(f"{metric}: (.*)", capsys.readouterr().err)[1]
    )


@pytest.mark.parametrize(("report", "facts", "learned", "bounds"), MODEL_CASES)
@pytest.mark.usefixtures("as_if_large")
def test_fact_columns_match_sql_and_predictions_are_in_range(
    spark, awkward_dir, report, facts, learned, bounds
):
    result_df = report(spark, awkward_dir)
    assert_matches_sql(result_df.drop(learned), get_statement(facts), awkward_dir)
    assert set(
        collect_sorted_rows(result_df.selectExpr(f"{learned} {bounds} AS in_range"))
    ) == {(True,)}


def test_volume_estimates_beat_customer_mean_baseline(spark, sample_dir, reported):
    errors = volume.evaluate_volume_estimates(
        volume.learn_missing_volume(spark, sample_dir)
    )
    assert errors.records >= 500 and errors.model <= 0.7 * errors.baseline
    assert reported("Mean absolute error in MB") == pytest.approx(errors.asDict())


def test_volume_estimates_have_no_target_leakage(spark, sample_dir):
    history_df = read_usage_history(spark, sample_dir)
    cutoff_date = date(2023, 12, 15)
    factor = when(col("event_ts") >= utc_timestamp("2023-12-15"), 9).otherwise(1)
    scaled_df = history_df.withColumn("data_volume_mb", col("data_volume_mb") * factor)
    expected_df, actual_df = (
        volume.estimate_volumes(df, cutoff_date).drop("data_volume_mb")
        for df in (history_df, scaled_df)
    )
    assert_same_rows(expected_df, actual_df)


def test_estimates_volume_from_single_training_record(spark):
    records = [
        data(event_ts=utc_timestamp(days=-9)),
        data(data_volume_mb=None, product_code="NEW", user_id=BOB),
    ]
    estimates_df = volume.estimate_volumes(
        create_df(spark, records, CLEANED_SCHEMA), date(2024, 1, 1)
    )
    assert collect_sorted_rows(estimates_df, "baseline_mb", "predicted_mb") == [
        (0, pytest.approx(10))
    ]


def test_generation_predictions_beat_default_baseline(spark, sample_dir, reported):
    accuracy = technology.evaluate_generation_predictions(
        technology.learn_missing_technology(spark, sample_dir)
    )
    assert accuracy.records >= 500 and accuracy.model >= accuracy.baseline + 0.15
    assert reported("Accuracy of the network generation") == pytest.approx(
        accuracy.asDict()
    )


def test_generation_predictions_fall_back_from_customer_to_cell_to_network(spark):
    train_rows = [(ALICE, "A", "2G")] * 5 + [(BOB, "B", "5G")] * 9
    holdout_rows = [(ALICE, "new", "5G"), ("new", "A", "5G"), ("new", "new", "2G")]
    rows = [(*row, utc_timestamp(days=-9)) for row in train_rows] + [
        (*row, utc_timestamp()) for row in holdout_rows
    ]
    labelled_df = spark.createDataFrame(
        rows, ["customer_id", "cell_id", "actual", "event_ts"]
    )
    predictions_df = technology.predict_generations(labelled_df, date(2024, 1, 1))
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == [
        "2G",
        "2G",
        "5G",
    ]


def test_segments_are_non_empty_have_low_variance_and_match_summary(
    spark, sample_dir, tmp_path
):
    customers_pdf = segments.segment_customers(
        read_usage_history(spark, sample_dir), str(tmp_path / "s")
    ).toPandas()
    shares = customers_pdf[list(segments.SHARE_COLUMNS)]
    within_cluster_sse = (
        ((shares - shares.groupby(customers_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    segment_sizes = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "s")), "segment", "customers"
        )
    )
    assert segment_sizes == Counter(customers_pdf.segment) and set(
        segment_sizes
    ) == set(range(5))


def test_churn_scores_meet_minimum_auc(spark, sample_dir, reported):
    scores_df = churn.predict_churn(spark, sample_dir)
    pdf = scores_df.toPandas()
    churned_scores = pdf.churn_score[pdf.churned].to_numpy()
    retained_scores = pdf.churn_score[~pdf.churned].to_numpy()
    auc = (np.sign(np.subtract.outer(churned_scores, retained_scores)).mean() + 1) / 2
    assert auc >= 0.8 and churn.area_under_roc(scores_df) == pytest.approx(auc)
    assert reported("Area under the ROC curve of the churn score") == pytest.approx(auc)


def test_churn_scores_ignore_usage_after_cutoff(spark, sample_dir):
    usage_df = read_usage_history(spark, sample_dir)
    pre_cutoff_df = usage_df.where(col("event_ts") < utc_timestamp("2023-12-06"))
    actual_df, expected_df = (
        churn.score_churn(df, date(2023, 12, 6)) for df in (usage_df, pre_cutoff_df)
    )
    assert_same_rows(actual_df.drop("churned"), expected_df.drop("churned"))


def test_forecasts_beat_seasonal_naive_baseline(spark, sample_dir, reported):
    errors = forecast.evaluate_forecasts(
        forecast.forecast_cell_traffic(spark, sample_dir)
    )
    assert errors.records >= 1000 and errors.model <= 0.9 * errors.baseline
    assert reported("Summed absolute error of the cell forecast") == pytest.approx(
        errors.asDict()
    )


def test_forecasts_follow_weekly_seasonality_and_ignore_holdout_data(spark):
    days = [utc_timestamp("2023-10-01", days=offset) for offset in range(28)]
    records = [
        make_call(event_ts=day) for day in days for _ in range(10 * day.weekday())
    ]
    records += [make_call(event_ts=utc_timestamp("2023-10-30"))] * 500
    forecasts_df = forecast.forecast_cells(
        create_df(spark, records, CLEANED_SCHEMA), HISTORY_START, date(2023, 10, 29)
    )
    for day, predicted in collect_sorted_rows(forecasts_df, "traffic_date", "forecast"):
        assert predicted == pytest.approx(10 * day.weekday(), abs=0.5)


def test_injected_anomalies_rank_above_steady_high_volume_gateway(spark, either_size):
    rng = random.Random(5)
    baseline_daily_calls = {f"user{index}": 3 for index in range(12)} | {"gateway": 60}
    records = [
        make_call(
            caller_id=caller_id,
            event_ts=utc_timestamp(days=day),
            duration_sec=rng.randrange(30, 200),
        )
        for caller_id, call_count in baseline_daily_calls.items()
        for day in range(30)
        for _ in range(call_count + rng.randrange(-1, 2))
    ]
    international_fields = {"callee_id": FOREIGN_NUMBER, "product_code": "VOICE_INT"}
    records += [
        make_call(
            caller_id="user1", event_ts=utc_timestamp(days=4), **international_fields
        )
    ] * 15
    records += [
        data(user_id="user2", event_ts=utc_timestamp(days=9), data_volume_mb=50_000.0)
    ]
    records += [data(user_id=None), data(user_id="user3", data_volume_mb=float("nan"))]

    ranked_df = anomalies.rank_anomalous_days(
        with_customer_id(create_df(spark, records, CLEANED_SCHEMA))
    )
    ranked_rows = collect_sorted_rows(
        ranked_df,
        "anomaly_rank",
        "anomaly_score",
        "customer_id",
        "usage_date",
        "main_signal",
    )
    assert [row[0] for row in ranked_rows] == list(range(1, 13 * 30 + 1))
    assert [row[1] for row in ranked_rows] == sorted(
        (row[1] for row in ranked_rows), reverse=True
    )
    assert {row[2:] for row in ranked_rows[:2]} == {
        ("user1", utc_timestamp().date() + timedelta(days=4), "international_calls"),
        ("user2", utc_timestamp().date() + timedelta(days=9), "data_mb"),
    }
    assert ranked_rows[2][1] < ranked_rows[1][1] / 3
