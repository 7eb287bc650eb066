"""Tests for reports on small edge cases with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from airtally.reports import get_all_reports
from tests.builders import (
    FOREIGN_NUMBER,
    ALICE,
    BOB,
    CAROL,
    DAY,
    utc_timestamp,
    make_call,
    make_csv_lines,
    data,
    make_product,
    collect_sorted_rows,
    subscriber,
    make_rate_plan,
    text,
    write_dataset,
)

JANUARY = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 4)
CATALOG_HEADER = "product_code,service_type,unit,rate_type,description"
PLANS_HEADER = "rate_plan_id,product_code,service_type,unit_price,free_units,tier_threshold,tier_price"


@pytest.fixture
def report(plain_spark, tmp_path):
    """Return a report runner. By default, one subscriber pays 1 per call second and 2 per MB."""
    default_tables = {
        "subscriptions": [subscriber()],
        "product_catalog": [
            make_product(code) for code in ("VOICE_NAT", "VOICE_INT", "WEB")
        ],
        "rate_plans": [make_rate_plan("VOICE_NAT", "1"), make_rate_plan("WEB", "2")],
    }

    def run_report(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = write_dataset(tmp_path, **default_tables | tables)
        return collect_sorted_rows(
            get_all_reports()[name](plain_spark, data_dir), *columns
        )

    return run_report


def test_cutoff_revenue_loss_includes_all_earlier_days(report):
    start_by_duration = {
        1: utc_timestamp(),
        2: utc_timestamp("2024-01-03"),
        4: utc_timestamp("2024-01-03", microseconds=-1),
        8: utc_timestamp(weeks=-5),
    }
    raw_cdrs = [
        make_call(duration_sec=seconds, event_ts=start_ts, received_ts=utc_timestamp())
        for seconds, start_ts in start_by_duration.items()
    ]
    raw_cdrs.append(
        make_call(
            duration_sec=0,
            event_ts=utc_timestamp(weeks=-5),
            received_ts=utc_timestamp(),
        )
    )
    assert report("cutoff_revenue_loss", raw_cdrs=raw_cdrs) == [
        (DAY, 4, 2, 15, 12, 4, 0.8)
    ]


def test_exposure_is_estimated_for_every_call_to_unknown_callee(report):
    unknown_callee = {"callee_id": "inconnu", "duration_sec": 10}
    history = [
        make_call(callee_id=FOREIGN_NUMBER, product_code="VOICE_INT"),
        make_call(),
        make_call(),
        make_call(),
        make_call(**unknown_callee),
    ]
    history += [
        make_call(caller_id=BOB, **unknown_callee),
        make_call(caller_id=CAROL, **unknown_callee),
    ]
    history += [make_call(event_ts=utc_timestamp(days=40), **unknown_callee)]
    prices = {"VOICE_NAT": "1", "VOICE_INT": "3"}
    assert report(
        "unknown_callee_exposure",
        cdr_history=history,
        subscriptions=[
            subscriber(),
            subscriber(BOB),
            subscriber(CAROL, rate_plan_id="Plus"),
        ],
        rate_plans=[
            make_rate_plan(*price, plan=plan)
            for price in prices.items()
            for plan in ("Basic", "Plus")
        ],
    ) == [
        (JANUARY, "Basic", 2, 2, 40, 10),
        (JANUARY, "Plus", 1, 1, 20, 5),
        (date(2024, 2, 1), "Basic", 1, 1, 20, 10),
    ]


def test_cheapest_plan_requires_full_coverage_and_prefers_current_plan_on_ties(report):
    prices = {"Basic": "2", "Alike": "1", "Best": "1"}
    plans = [
        make_rate_plan(code, price, plan=plan)
        for plan, price in prices.items()
        for code in ("VOICE_NAT", "WEB")
    ]
    assert report(
        "cheapest_plan",
        cdr_history=[make_call(), data(), text(), data(user_id=BOB)],
        subscriptions=[subscriber(), subscriber(BOB, rate_plan_id="Best")],
        rate_plans=[*plans, make_rate_plan("VOICE_NAT", "0", plan="CallsOnly")],
    ) == [
        (ALICE, "Basic", 140, 3, "Alike", 70, 70),
        (BOB, "Best", 10, 3, "Best", 10, 0),
    ]


def make_next_tariff_lines(
    catalog_day: date = DAY, plans_day: date = DAY
) -> list[dict]:
    """Build tariff CSV lines pricing calls at 0.5 and SMS at 3. Data is unpriced because its two rates conflict."""
    catalog = [CATALOG_HEADER, "VOICE_NAT,,,flat,", "SMS_STD,,,flat,", "WEB,,,flat,"]
    plans = [PLANS_HEADER, "Basic,VOICE_NAT,,0.5,0,,", "Basic,SMS_STD,,3,0,,"]
    plans += ["Basic,WEB,,1,0,,", "Basic,WEB,,2,0,,"]
    return [
        *make_csv_lines(catalog, "next_catalog.csv", catalog_day),
        *make_csv_lines(plans, "next_plans.csv", plans_day, first_id=10),
    ]


def test_rerating_does_not_fall_back_to_current_tariff(report):
    actual = report(
        "rerate_next_tariff",
        cdr_history=[make_call(), text(), data()],
        tariff_lines=make_next_tariff_lines(),
    )
    assert actual == [(ALICE, "Basic", 3, 80, 33, -47, 1, 1)]


def test_each_tariff_file_applies_from_midnight_on_its_effective_date(report):
    plans_ts = utc_timestamp("2024-01-04")
    catalog_ts = utc_timestamp("2024-01-05")
    assert report(
        "rate_with_tariff_changes",
        *("event_ts", "product_code", "billable_units", "cost", "tariff_date"),
        cdr_history=[
            data(data_volume_mb=None),
            make_call(event_ts=utc_timestamp("2024-01-04", microseconds=-1)),
        ],
        cdr_later=[
            make_call(event_ts=plans_ts),
            text(event_ts=plans_ts),
            text(event_ts=catalog_ts),
            data(event_ts=catalog_ts),
        ],
        tariff_lines=make_next_tariff_lines(
            catalog_day=catalog_ts.date(), plans_day=plans_ts.date()
        ),
    ) == [
        (utc_timestamp(), "WEB", 10, 20, None),
        (utc_timestamp("2024-01-04", microseconds=-1), "VOICE_NAT", 60, 60, None),
        (plans_ts, "SMS_STD", 1, None, NEXT_DAY),
        (plans_ts, "VOICE_NAT", 60, 30, NEXT_DAY),
        (catalog_ts, "SMS_STD", 1, 3, NEXT_DAY),
        (catalog_ts, "WEB", 10, None, NEXT_DAY),
    ]


def test_newly_imputed_volume_produces_debit_note_for_billed_month(report):
    history = [
        data(data_volume_mb=None, event_ts=utc_timestamp("2023-11-05")),
        make_call(event_ts=utc_timestamp("2023-12-05")),
    ]
    assert report(
        "close_billing_period",
        cdr_history=history,
        raw_cdrs=[data(data_volume_mb=0.0025)],
    ) == [
        (
            ALICE,
            date(2023, 11, 1),
            1,
            Decimal("0.01"),
            0,
            Decimal("0.01"),
            "debit_note",
        ),
        (ALICE, date(2023, 12, 1), 1, 60, 60, 0, "unchanged"),
        (ALICE, JANUARY, 1, Decimal("0.01"), 0, Decimal("0.01"), "invoice"),
    ]


def test_spend_spike_lookback_is_exactly_28_days(report):
    daily_spend_by_customer = {
        ALICE: {-29: 900, -28: 1, -2: 1, -1: 53, 0: 20},
        BOB: {-28: 1, -2: 1, -1: 54, 0: 20},
    }
    daily_spend_by_customer[CAROL] = {-29: 1, -2: 1, -1: 1, 0: 99}
    history = [
        make_call(
            caller_id=customer_id,
            event_ts=utc_timestamp(days=day_offset),
            duration_sec=seconds,
        )
        for customer_id, daily_spend in daily_spend_by_customer.items()
        for day_offset, seconds in daily_spend.items()
    ]
    actual = report(
        "spend_spikes",
        cdr_history=history,
        subscriptions=list(map(subscriber, daily_spend_by_customer)),
    )
    assert actual == [(ALICE, DAY, 20, 55, 3)]


def test_bypass_suspect_thresholds_are_inclusive(report):
    def make_outgoing_calls(
        caller_id: str, num_calls=16, num_callees=8, cells=("A", "inconnu")
    ) -> list[dict]:
        return [
            make_call(
                caller_id=caller_id,
                callee_id=f"n{n % num_callees}",
                cell_id=cells[n % 2],
                event_ts=utc_timestamp(minutes=n),
            )
            for n in range(num_calls)
        ]

    history = (
        make_outgoing_calls("half") * 2
        + make_outgoing_calls("fifteen", 15)
        + make_outgoing_calls("fourteen", 14)
    )
    history += (
        make_outgoing_calls("few", num_callees=7)
        + make_outgoing_calls("moving", cells=("A", "B"))
        + make_outgoing_calls("called")
    )
    history += [
        make_call(callee_id="called"),
        make_call(callee_id="half", event_ts=utc_timestamp("2024-01-04")),
    ]
    actual = report("bypass_suspects", cdr_history=history)
    assert actual == [("fifteen", DAY, 15, 8, 1, 900), ("half", DAY, 16, 8, 1, 960)]


def test_overlapping_calls_excludes_adjacent_calls_and_detects_microsecond_overlap(
    report,
):
    history = [
        make_call(),
        make_call(),
        make_call(event_ts=utc_timestamp(seconds=60)),
        make_call(event_ts=utc_timestamp(seconds=120, microseconds=-1)),
    ]
    history += [
        make_call(caller_id=BOB),
        make_call(caller_id=BOB, event_ts=utc_timestamp(seconds=60)),
    ]
    assert report("overlapping_calls", cdr_history=history) == [
        (ALICE, 3, 2, 180, Decimal("179.999999"))
    ]


def test_busy_hour_splits_calls_at_midnight_and_breaks_ties_by_earliest_hour(report):
    history = [
        make_call(event_ts=utc_timestamp("2024-01-03T23:30"), duration_sec=2700)
    ] * 2 + [make_call(cell_id="inconnu")]
    history += [
        make_call(duration_sec=900),
        make_call(event_ts=utc_timestamp(minutes=45), duration_sec=900),
    ]
    assert report("cell_busy_hour", cdr_history=history) == [
        ("NORTH_1", DAY, 12, 2, 0.5, 3600),
        ("NORTH_1", NEXT_DAY, 0, 1, 0.25, 900),
    ]


def test_concurrency_can_peak_at_midnight_and_excludes_adjacent_calls(report):
    before_midnight_ts = utc_timestamp("2024-01-03T23:59")
    history = [
        make_call(),
        make_call(event_ts=utc_timestamp(seconds=60)),
        make_call(event_ts=utc_timestamp(seconds=60), caller_id=BOB),
    ]
    history += [
        make_call(event_ts=before_midnight_ts),
        make_call(event_ts=before_midnight_ts, duration_sec=61),
    ]
    actual = report("peak_concurrent_calls", cdr_history=history)
    assert actual == [
        (DAY, 2, utc_timestamp(seconds=60), 5),
        (NEXT_DAY, 1, utc_timestamp("2024-01-04"), 0),
    ]


def test_session_stitching_allows_gap_of_up_to_60_seconds_from_latest_end(report):
    new_session_ts = utc_timestamp(seconds=780, microseconds=1)
    history = [
        data(session_duration_sec=600),
        data(event_ts=utc_timestamp(seconds=5)),
        data(event_ts=utc_timestamp(seconds=660)),
    ]
    history += [
        data(event_ts=new_session_ts, session_duration_sec=None, data_volume_mb=None)
    ] * 2
    assert report("stitch_data_sessions", cdr_history=history) == [
        (ALICE, utc_timestamp(), utc_timestamp(seconds=720), 3, 0, 30),
        (ALICE, new_session_ts, new_session_ts, 1, 1, None),
    ]


def test_tariff_coverage_reports_first_applicable_finding(report):
    catalog = [
        make_product(code) for code in ("conflict", "negative", "no_tariff", "ok", "ok")
    ]
    catalog += [
        make_product("incomplete", "tiered"),
        make_product("inverted", "tiered"),
    ]
    plans = [
        make_rate_plan("conflict", "1"),
        make_rate_plan("conflict", "2"),
        make_rate_plan("negative", "-1"),
        make_rate_plan("ok", "0"),
    ]
    plans += [
        make_rate_plan("incomplete", "-1"),
        make_rate_plan("inverted", "1", 9, 8, "1"),
        make_rate_plan("unknown_product", None),
    ]
    catalog.append(make_product("unknown_rate_type", "Flat"))
    expected_findings = sorted({row["product_code"] for row in catalog + plans})
    actual = report("tariff_coverage", product_catalog=catalog, rate_plans=plans)
    assert len(expected_findings) == 8 and actual == [
        ("Basic", finding, finding, 1) for finding in expected_findings
    ]


def test_revenue_rollup_distinguishes_subtotals_from_null_keys(report):
    assert report(
        "revenue_rollup",
        *(
            "total_mask",
            "region",
            "product_code",
            "records",
            "unmatched_records",
            "customers",
            "revenue",
        ),
        cdr_history=[make_call(), make_call(), data(user_id=BOB, product_code=None)],
        subscriptions=[subscriber(region=None), subscriber(BOB, region=None)],
    ) == [
        row
        for mask in (0, 2, 4, 6)
        for row in [
            (mask, None, None, 1, 1, 1, 0),
            (mask, None, "VOICE_NAT", 2, 0, 1, 120),
            (mask + 1, None, None, 3, 1, 2, 120),
        ]
    ]
