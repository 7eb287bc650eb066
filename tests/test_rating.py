"""Tests for the rating rules, using hand-calculated cases, and for the rating jobs."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from airtally import rate
from airtally.functions.aggregates import rounded_mean
from airtally.functions.pricing import tariff_cost
from airtally.operators.rating import (
    RATED_COLUMNS,
    Tariff,
    filter_eligible_subscribers,
    final_status,
)
from airtally.plans.rating.job import stage_dataset, rate_store
from airtally.plans.rating.ledger import RatedLedger
from airtally.plans.rating.variants import apply_pooled_allowances
from airtally.schemas import (
    AMOUNT,
    CLEANED_SCHEMA,
    PRODUCT_SCHEMA,
    RATE_PLAN_SCHEMA,
    SUBSCRIPTION_SCHEMA,
    build_schema,
)
from tests.builders import (
    ALICE,
    BOB,
    CAROL,
    utc_timestamp,
    make_call,
    data,
    list_data_files,
    create_df,
    make_product,
    collect_sorted_rows,
    subscriber,
    make_rate_plan,
    text,
)
from tests.comparison import assert_same_rows

CATALOG = [
    make_product("VOICE_NAT"),
    make_product("SMS_STD"),
    make_product("WEB"),
    make_product("VIDEO", "tiered"),
]
CATALOG += [
    make_product("NO_PRICE"),
    make_product("NO_LIMIT", "tiered"),
    make_product("PASS", "bundle"),
]
PLANS = [
    make_rate_plan("VOICE_NAT", "0.007", 100),
    make_rate_plan("SMS_STD", "0.05", 1),
    make_rate_plan("WEB", "0.02", 500),
    make_rate_plan("VIDEO", "0.01", 1000, 1500, "0.05"),
    make_rate_plan("NO_PRICE", None, 10),
    make_rate_plan("NO_LIMIT", "0.01", 10, None, "0.05"),
    make_rate_plan("PASS", "0.01", 10),
    make_rate_plan("UNLISTED", "0.01", 10),
]


def create_lookup_dfs(spark, subscriptions=(subscriber(),)):
    tables = (
        (subscriptions, SUBSCRIPTION_SCHEMA),
        (CATALOG, PRODUCT_SCHEMA),
        (PLANS, RATE_PLAN_SCHEMA),
    )
    return [create_df(spark, rows, schema) for rows, schema in tables]


def rate_records(spark, records, *subscriptions):
    records_with_ids = [
        row | {"record_id": f"{i:02d}"} for i, row in enumerate(records)
    ]
    return rate(
        create_df(spark, records_with_ids, CLEANED_SCHEMA),
        *create_lookup_dfs(spark, *subscriptions),
    )


def in_order(charges_df, *columns):
    return [
        row[1] if len(row) == 2 else row[1:]
        for row in collect_sorted_rows(charges_df, "record_id", *columns)
    ]


def make_data_usage_record(volume_mb, product_code="WEB", **overrides):
    status = "ready" if volume_mb is not None else "needs_review"
    return (
        data(data_volume_mb=volume_mb, product_code=product_code, rating_status=status)
        | overrides
    )


def test_cost_at_tier_boundaries(spark):
    cases = [
        (make_call(duration_sec=100), "0"),
        (make_call(duration_sec=101), "0.007"),
        (make_call(duration_sec=None), "0"),
        (text(), "0"),
        (make_data_usage_record(500.6), "0.012"),
        (make_data_usage_record(500.000025), "0.000001"),
        (make_data_usage_record(500.000024), "0"),
        (make_data_usage_record(1000, "VIDEO"), "0"),
        (make_data_usage_record(1500, "VIDEO"), "5"),
        (make_data_usage_record(1500.5, "VIDEO"), "5.025"),
        (make_data_usage_record(10, "NO_PRICE"), "0"),
        (make_data_usage_record(11, "NO_PRICE"), None),
        (make_data_usage_record(10, "NO_LIMIT"), "0"),
        (make_data_usage_record(11, "NO_LIMIT"), None),
        (make_data_usage_record(1, "PASS"), None),
        (make_data_usage_record(1, "UNLISTED"), None),
    ]
    costs = in_order(rate_records(spark, [record for record, _ in cases]), "cost")
    assert costs == [cost and Decimal(cost) for _, cost in cases]


def test_cost_equals_sum_of_tiers_for_random_valid_tariffs(spark):
    rng = random.Random(6)
    precision = Decimal("0.000001")
    rows = []
    for _ in range(2000):
        free_units, threshold = sorted(
            rng.randrange(10 ** rng.randrange(1, 9)) for _ in range(2)
        )
        price, tier_price = (rng.randrange(10**9) * precision for _ in range(2))
        units = (
            rng.choice([free_units, threshold, rng.randrange(10**8)])
            + rng.randrange(-3, 4) * precision
        )
        exact_cost = (
            max(min(units, threshold) - free_units, 0) * price
            + max(units - threshold, 0) * tier_price
        )
        expected = exact_cost.quantize(precision, ROUND_HALF_UP)
        rows.append(
            make_rate_plan("X", price, free_units, threshold, tier_price)
            | {"units": units, "wanted": expected}
        )
    tariffs_df = create_df(
        spark, rows, build_schema(RATE_PLAN_SCHEMA, units=AMOUNT, wanted=AMOUNT)
    )
    priced_df = tariffs_df.withColumn("rate_type", lit("tiered")).withColumn(
        "cost", tariff_cost(col("units"))
    )
    assert collect_sorted_rows(priced_df.where("cost IS DISTINCT FROM wanted")) == []


def test_imputes_unknown_volumes_with_customer_mean_across_products(spark):
    records = [
        make_data_usage_record(400),
        make_data_usage_record(800, "VIDEO", rating_status="needs_review"),
        make_data_usage_record(None),
    ]
    records += [
        make_data_usage_record(math.nan),
        make_data_usage_record(1e12),
        make_data_usage_record(None, "UNLISTED"),
        make_data_usage_record(None, user_id=BOB),
    ]
    charges_df = rate_records(spark, records, [subscriber(), subscriber(BOB)])
    assert in_order(
        charges_df, "billable_units", "units_source", "cost", "rating_status"
    ) == [
        (400, "recorded", 0, "rated"),
        (800, "recorded", 0, "imputed"),
        (600, "mean", 2, "imputed"),
        (600, "mean", 2, "rated"),
        (600, "mean", 2, "rated"),
        (600, "mean", None, "unmatched"),
        (0, "zero", 0, "imputed"),
    ]


def test_rounded_mean_rounds_half_up_without_double_rounding(spark):
    cases = [
        ("0.000001", 2, "0.000001"),
        ("-0.000001", 2, "-0.000001"),
        ("0.499999", 10**6, "0"),
    ]
    rows = [(Decimal(total), count, Decimal(mean)) for total, count, mean in cases] + [
        (None, 0, None)
    ]
    totals_df = spark.createDataFrame(
        rows, "total decimal(28,6), count long, wanted decimal(18,6)"
    )
    for expected, actual in totals_df.select(
        "wanted", rounded_mean(col("total"), col("count"))
    ).collect():
        assert actual == expected


def test_bills_only_unambiguous_active_postpaid_subscribers_without_duplicates(spark):
    subscriptions = [
        subscriber(),
        subscriber(),
        subscriber(BOB),
        subscriber(BOB, region=None),
    ]
    subscriptions += [
        subscriber("1", status="suspended"),
        subscriber("2", subscription_type="prepaid"),
    ]
    subscriptions += [subscriber("3", status="Active"), subscriber(None)]
    records = [
        make_call(caller_id=caller_id)
        for caller_id in (ALICE, BOB, CAROL, "1", "2", "3", None)
    ]
    assert in_order(rate_records(spark, records, subscriptions), "customer_id") == [
        ALICE
    ]


def test_legacy_status_marks_typical_records_as_imputed(spark):
    charges_df = rate_records(
        spark,
        [
            make_call(),
            text(),
            make_data_usage_record(1),
            make_data_usage_record(1, duration_sec=1),
        ],
    )
    assert in_order(final_status(charges_df, legacy=True), "rating_status") == [
        *["imputed"] * 3,
        "rated",
    ]


def test_pooled_allowance_is_consumed_cumulatively_and_resets_monthly(
    spark, either_size
):
    january_records = [make_data_usage_record(50, "VIDEO", record_id="same")] * 40 + [
        make_data_usage_record(-9, "VIDEO", event_ts=utc_timestamp(days=1))
    ]
    cleaned_df = create_df(
        spark,
        [
            *january_records,
            make_data_usage_record(50, "VIDEO", event_ts=utc_timestamp("2024-02-01")),
        ],
        CLEANED_SCHEMA,
    )
    pooled_rows = collect_sorted_rows(
        apply_pooled_allowances(rate(cleaned_df, *create_lookup_dfs(spark))),
        "event_ts",
        "used_units",
        "cost",
    )
    assert [used_units for _, used_units, _ in pooled_rows] == [
        *range(50, 2001, 50),
        2000,
        50,
    ]
    assert [cost for *_, cost in pooled_rows] == [0] * 20 + [0.5] * 10 + [2.5] * 10 + [
        0,
        0,
    ]


def test_incremental_ledger_matches_full_rating_without_rewriting_measured_charges(
    spark, tmp_path
):
    subscriptions_df, catalog_df, plans_df = create_lookup_dfs(spark)
    rating_lookups = filter_eligible_subscribers(subscriptions_df), Tariff.from_tables(
        catalog_df, plans_df
    )
    deliveries = {
        "a": [make_call(), make_data_usage_record(None)],
        "b": [make_data_usage_record(600)],
        "c": [make_data_usage_record(1000), make_data_usage_record(None)],
    }
    ledger = RatedLedger(spark, str(tmp_path))
    measured_files = set()
    for delivery_id in "abbca":
        ledger.post(
            delivery_id,
            create_df(spark, deliveries[delivery_id], CLEANED_SCHEMA),
            *rating_lookups,
        )
        current_files = list_data_files(tmp_path / "charges" / "estimated=false")
        assert current_files >= measured_files
        measured_files = current_files
    all_records_df = create_df(spark, sum(deliveries.values(), []), CLEANED_SCHEMA)
    expected_df = rate(all_records_df, subscriptions_df, catalog_df, plans_df)
    assert_same_rows(
        ledger.charges.read().select(*RATED_COLUMNS), expected_df.select(*RATED_COLUMNS)
    )
    assert collect_sorted_rows(ledger.movements("c")) == [
        (ALICE, 3, 2, 1, 2, 6, 16, 24)
    ]


def test_rating_job_reports_ambiguous_keys_and_raises_on_missing_store(
    spark, awkward_dir, tmp_path, caplog
):
    store_path, lookup_files = stage_dataset(spark, awkward_dir, str(tmp_path))
    rate_store(spark, store_path, lookup_files, str(tmp_path / "rejects"))
    assert collect_sorted_rows(
        spark.read.csv(str(tmp_path / "rejects"), header=True)
    ) == [
        ("product_catalog", "TWICE"),
        ("rate_plans", "Broken/SMS_STD"),
        ("subscriptions", "212600000021"),
    ]
    assert "Broken/SMS_STD" in caplog.text
    with pytest.raises(FileNotFoundError):
        rate_store(spark, str(tmp_path / "mistyped"), lookup_files)
