"""A small synthetic test dataset made up mostly of edge cases.

One phone number accounts for a third of the records, timestamps tie and fall on boundaries, measures are
extreme, some text is deliberately corrupted, and the lookup tables have missing and invalid entries.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

from airtally.operators.skew import HOT_KEY_SETTING
from tests.builders import (
    utc_timestamp,
    make_call,
    make_csv_lines,
    data,
    messages,
    make_product,
    subscriber,
    make_rate_plan,
    text,
    write_dataset,
)

# Force the query plans used for large inputs: automatic broadcast joins are disabled and a few
# dozen rows make a hot key. The session time zone is also non-UTC, to expose time zone bugs.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_SETTING: "30",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

DOMESTIC_NUMBERS = [f"2126000000{index:02d}" for index in range(24)]
GATEWAY = DOMESTIC_NUMBERS[0]
MACHINE = "212799999999"
FOREIGN_NUMBERS = [
    "33600000001",
    "12025550100",
    "971500000001",
    "4915100000001",
    "79000000001",
]
INVALID_NUMBERS = [
    None,
    "",
    "inconnu",
    "+212600000001",
    "212600000001\n",
    "3360000000",
    "２１２６０００００００１",
]
CELL_IDS = ["A", "A", "B", "b", "É", "😀", "Ａ", "", "inconnu", "inconnu"]
VOLUMES_MB = [
    None,
    None,
    0.0,
    -0.0,
    -3.5,
    5e-7,
    1e12,
    999_999_999.5,
    math.nan,
    math.inf,
    100.0,
    500.0,
]
DURATIONS_SEC = [None, -5, 0, 1, 30, 60, 60, 61, 120, 900, 1800, 3600, 100_000]
DATA_PRODUCTS = [
    "WEB",
    "WEB",
    "VIDEO",
    "VIDEO",
    "TWICE",
    "BUNDLE",
    "UNLISTED",
    "web",
    "",
    None,
]
PLANS = ["Basic", "Basic", "Plus", "Twin", "Broken", "Absent", None]
OFFSETS_SEC = [0, 0, 0, 1e-6, -1e-6, 0.5, 60, 120, 300, 900]


def _generate_record(rng: random.Random, days: list[str]) -> dict:
    from_number = rng.choices(
        [
            GATEWAY,
            rng.choice(DOMESTIC_NUMBERS),
            rng.choice(INVALID_NUMBERS + FOREIGN_NUMBERS),
        ],
        [33, 60, 7],
    )[0]
    to_number = rng.choice(
        rng.choices(
            [DOMESTIC_NUMBERS[:3], DOMESTIC_NUMBERS, FOREIGN_NUMBERS, INVALID_NUMBERS],
            [5, 3, 1, 1],
        )[0]
    )
    common_fields = {
        "record_id": rng.choices([f"id-{rng.randrange(2000)}", "", None], [96, 1, 3])[
            0
        ],
        "event_ts": utc_timestamp(
            rng.choice(days),
            minutes=30 * rng.randrange(16),
            seconds=rng.choice(OFFSETS_SEC),
        ),
        "cell_id": rng.choice(CELL_IDS),
        "technology": rng.choice(
            ["2G", "3G", "4G", "5G", "LTE", "NR", "UMTS", "lte", ""]
        ),
    }
    record_type = rng.choices(["voice", "sms", "data", "mms", ""], [52, 12, 32, 2, 2])[
        0
    ]
    if record_type == "voice":
        code = rng.choice(["VOICE_NAT", "VOICE_NAT", "VOICE_INT", None])
        duration_sec = rng.choice(DURATIONS_SEC)
        return make_call(
            caller_id=from_number,
            callee_id=to_number,
            duration_sec=duration_sec,
            product_code=code,
            **common_fields,
        )
    if record_type == "sms":
        unexpected_fields = rng.choice(
            [{}, {}, {"user_id": GATEWAY, "data_volume_mb": 7.0, "duration_sec": 9}]
        )
        return text(
            sender_id=from_number,
            receiver_id=to_number,
            **unexpected_fields,
            **common_fields,
        )
    return data(
        record_type=record_type,
        user_id=from_number,
        data_volume_mb=(
            None
            if from_number == DOMESTIC_NUMBERS[7]
            else rng.choice([*VOLUMES_MB, rng.uniform(0, 2000)])
        ),
        session_duration_sec=rng.choice(DURATIONS_SEC[:-1]),
        product_code=rng.choice(DATA_PRODUCTS),
        rating_status=rng.choice(["ready", "needs_review"]),
        **common_fields,
    )


def _generate_history(rng: random.Random) -> list[dict]:
    days = [
        "2023-10-01",
        "2023-10-02",
        "2023-10-04",
        "2023-10-29",
        "2023-11-01",
        "2023-11-20",
    ]
    days += ["2023-12-05", "2023-12-16", "2023-12-24", "2024-01-01", "2024-01-03"]
    rows = [_generate_record(rng, days) for _ in range(1500)]
    automated_calls = [
        make_call(
            caller_id=MACHINE,
            callee_id=DOMESTIC_NUMBERS[index % num_callees],
            event_ts=utc_timestamp(day, minutes=index),
        )
        for day, num_callees in [
            ("2023-11-02", 8),
            ("2023-11-03", 7),
            ("2023-11-04", 16),
        ]
        for index in range(16)
    ]
    return_call = make_call(
        callee_id=MACHINE, event_ts=utc_timestamp("2023-11-04T23:00")
    )
    duplicates = [
        make_call(
            caller_id=GATEWAY,
            cell_id="inconnu",
            event_ts=utc_timestamp("2023-10-02T03:00"),
        )
    ] * 120
    reissued_rows = [
        row | {"record_id": new_id} for row in rows[:20] for new_id in ("again", None)
    ]
    return (
        rows
        + rng.sample(rows, 60)
        + reissued_rows
        + automated_calls
        + [return_call]
        + duplicates
    )


def _generate_feed(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        days = rng.choice(
            [["2023-10-01", "2024-01-02"], ["2024-01-03", "2024-01-04"], ["2024-01-12"]]
        )
        row = _generate_record(rng, days + ["2024-02-01"])
        delay = timedelta(
            seconds=rng.choice([0, 0.4, 5, 5, 3599, 7200, 86400, 86400.5, -0.5, -9e6])
        )
        null_fields = {
            name: None for name in ("cell_id", "technology") if rng.random() < 0.1
        }
        null_fields |= {
            name: None for name in ("event_ts", "record_type") if rng.random() < 0.02
        }
        rows.append(row | {"received_ts": row["event_ts"] + delay} | null_fields)
    return rows + rng.sample(rows, 40)


def _generate_messages(rng: random.Random) -> list[dict]:
    records = [
        row
        for row in _generate_feed(rng, 1200)
        if math.isfinite(row.get("data_volume_mb") or 0)
    ]
    rows = messages(records)
    offsets = [2**18 - 150, -40]
    for row in rows:
        partition = row["topic_partition"] = rng.randrange(2)
        offsets[partition] += rng.choices([1, 2, 50, 2**19], [95, 2, 2, 1])[0]
        row["msg_offset"] = offsets[partition]
        payload = row["msg_value"]
        extra_fields = [
            '"duration_sec": "7"',
            '"data_volume_mb": [1]',
            '"qos": {"cell_id": 1}',
            '"\\u00e9": true',
        ]
        corrupt_payloads = [
            None,
            " ",
            "[]",
            "7",
            payload[:40],
            payload + " x",
            f"[{payload}]",
        ]
        corrupt_payloads += [f"{payload[:-1]}, {field}}}" for field in extra_fields]
        row["msg_value"] = (
            rng.choice(corrupt_payloads) if rng.random() < 0.08 else payload
        )
    return rows


def _generate_subscriptions(rng: random.Random) -> list[dict]:
    rows = [
        subscriber(
            number,
            rate_plan_id=PLANS[index % len(PLANS)],
            region=rng.choice(
                ["North", 'Coast, "old"', "Côte", "Côte", " ", "a\nb", "", None]
            ),
            activation_date=rng.choice(
                [date(2023, 1, 31), date(2023, 10, 2), date(2025, 1, 1), None]
            ),
        )
        for index, number in enumerate(DOMESTIC_NUMBERS[:22])
    ]
    rows[16]["status"], rows[17]["status"], rows[18]["status"] = (
        "suspended",
        None,
        "Active",
    )
    rows[19]["subscription_type"], rows[20]["subscription_type"] = "prepaid", None
    rows[21]["region"] = None
    rows += [
        subscriber(number, status="closed")
        for number in (DOMESTIC_NUMBERS[22], FOREIGN_NUMBERS[0], "inconnu")
    ]
    return [*rows, rows[1], rows[21] | {"region": ""}, subscriber(None), subscriber("")]


def _generate_extracts(rng: random.Random) -> list[dict]:
    header = "customer_id,activation_date,subscription_type,status,region,rate_plan_id"
    edge_case_lines = [
        None,
        "",
        "  ",
        ",2023-01-01,a,b,c,d",
        "x,2023-02-30,a,b,c,d",
        "x,2023-1-1,a,b,c,d",
    ]
    edge_case_lines += [
        'x,,a,b,c"c,d',
        'x,,a,b,"c,d',
        "x,,a,b,c",
        "x,,a,b,c,d,e",
        'y,,"",b," c, ""d""",',
    ]
    rows = []
    for index, day in enumerate([4, 4, 12, 19]):
        account_lines = [
            f"{number},2023-01-31,postpaid,{rng.choice(['active'] * 4 + ['closed'])},North,"
            + rng.choice(PLANS[:3])
            for number in rng.choices([*DOMESTIC_NUMBERS, MACHINE], k=20)
        ]
        file_lines = [header, *account_lines, *edge_case_lines]
        rows += make_csv_lines(
            file_lines, f"accounts-{index}.csv", date(2024, 1, day), 1000 - 100 * index
        )
    return rows


def _generate_tariff_files() -> list[dict]:
    catalog = [
        "product_code,service_type,unit,rate_type,description",
        "VOICE_NAT,voice,s,flat,",
    ]
    catalog += [
        "WEB,data,MB,tiered,",
        'WEB,data,MB,"tiered",',
        "VIDEO,data,MB,flat,a",
        "VIDEO,,,,",
    ]
    catalog += ["UNLISTED,data,MB,flat,", ",data,MB,flat,", "SMS_STD,sms", None]
    plans = [
        "plan,product",
        "Basic,VOICE_NAT,voice,0.0200005,30,,",
        "Basic,WEB,data,.5,0,200,1.",
    ]
    plans += [
        "Basic,WEB,data,0.50,00,200,1",
        "Basic,UNLISTED,data,-0.1,-1,,",
        "Plus,WEB,data,1000,0,,",
    ]
    plans += [
        'Plus,VOICE_NAT,voice,"0,1",0,,',
        "Twin,WEB,data,1e-2,0,,",
        "Twin,VIDEO,data,1,7.0,,",
    ]
    plans += [
        "Absent,VOICE_NAT,voice,1,2147483648,,",
        "Broken,WEB,,1,0,,",
        "Broken,WEB,,2,0,,",
    ]
    return make_csv_lines(catalog, "next_catalog.csv") + make_csv_lines(
        plans, "next_plans.csv", first_id=100
    )


def _generate_rate_plans() -> list[dict]:
    def make_valid_rates(plan: str, price: str) -> list[dict]:
        return [
            make_rate_plan("VOICE_NAT", price, 60, plan=plan),
            make_rate_plan("VOICE_INT", "0.033333", plan=plan),
            make_rate_plan("SMS_STD", "0.05", plan=plan),
            make_rate_plan("WEB", price, 100, plan=plan),
            make_rate_plan("VIDEO", "0.004999", 100, 500, "0.000001", plan=plan),
        ]

    return [
        *make_valid_rates("Basic", "0.010001"),
        *make_valid_rates("Twin", "0.010001"),
        *make_valid_rates("Plus", "0.020005")[:-1],
        make_rate_plan("VIDEO", "0.5", 400, 100, "0.000001", plan="Plus"),
        make_rate_plan("VOICE_NAT", None, 61, plan="Broken"),
        make_rate_plan("VOICE_INT", "-0.01", -5, plan="Broken"),
        make_rate_plan("WEB", "0.1", None, plan="Broken"),
        make_rate_plan("VIDEO", "0.1", 100, None, "0.2", plan="Broken"),
        make_rate_plan("SMS_STD", "0.1", plan="Broken"),
        make_rate_plan("SMS_STD", "0.2", plan="Broken"),
        *(
            make_rate_plan(code, "0.1")
            for code in ("TWICE", "BUNDLE", "UNLISTED", "UNLISTED", None)
        ),
        make_rate_plan("WEB", "0.1", plan=None),
    ]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write the dataset and return its path. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    catalog = [
        make_product(code)
        for code in ("VOICE_NAT", "VOICE_INT", "SMS_STD", "WEB", "WEB", None)
    ]
    catalog += [
        make_product("VIDEO", "tiered"),
        make_product("BUNDLE", "bundle"),
        make_product("", None),
    ]
    catalog += [make_product("TWICE"), make_product("TWICE", "tiered")]
    return write_dataset(
        folder,
        cdr_history=_generate_history(rng),
        raw_cdrs=_generate_feed(rng, 1500),
        cdr_messages=_generate_messages(rng),
        subscriptions=_generate_subscriptions(rng),
        subscription_lines=_generate_extracts(rng),
        product_catalog=catalog,
        rate_plans=_generate_rate_plans(),
        tariff_lines=_generate_tariff_files(),
        cdr_later=[
            _generate_record(rng, ["2024-01-03", "2024-01-12", "2024-02-01"])
            for _ in range(400)
        ],
    )
