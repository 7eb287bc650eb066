"""Test data builders. All phone numbers and records here are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.schemas import JSON_KEYS
from airtally.sources.dataset import TABLE_SCHEMAS, table_path

ALICE = "212600000001"
BOB = "212700000002"
CAROL = "212600000003"
FOREIGN_NUMBER = "33600000004"
DAY = date(2024, 1, 3)


def utc_timestamp(iso_string: str = "2024-01-03T12:00", **offset: float) -> datetime:
    """Return a UTC timestamp, shifted by any ``timedelta`` keyword arguments."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc) + timedelta(
        **offset
    )


def _make_record(record_type: str, type_fields: dict, changes: dict) -> dict:
    common_fields = {
        "record_id": "r1",
        "event_ts": utc_timestamp(),
        "cell_id": "NORTH_1",
        "technology": "4G",
    }
    record = {
        **common_fields,
        "record_type": record_type,
        "rating_status": "ready",
        **type_fields,
        **changes,
    }
    return {"received_ts": record["event_ts"] or utc_timestamp(), **record}


def make_call(**changes) -> dict:
    """Build a valid voice record."""
    type_fields = {
        "caller_id": ALICE,
        "callee_id": BOB,
        "duration_sec": 60,
        "product_code": "VOICE_NAT",
    }
    return _make_record("voice", type_fields, changes)


def text(**changes) -> dict:
    """Build a valid SMS record."""
    return _make_record(
        "sms",
        {"sender_id": ALICE, "receiver_id": BOB, "product_code": "SMS_STD"},
        changes,
    )


def data(**changes) -> dict:
    """Build a valid data usage record."""
    type_fields = {
        "user_id": ALICE,
        "data_volume_mb": 10.0,
        "session_duration_sec": 60,
        "product_code": "WEB",
    }
    return _make_record("data", type_fields, changes)


def subscriber(customer_id: str | None = ALICE, **changes) -> dict:
    """Build a row for an active postpaid subscriber."""
    account = {
        "subscription_type": "postpaid",
        "status": "active",
        "rate_plan_id": "Basic",
    }
    profile = {"activation_date": date(2023, 1, 1), "region": "North"}
    return {"customer_id": customer_id, **account, **profile, **changes}


def make_product(code: str | None, rate_type: str | None = "flat") -> dict:
    """Build a product catalog row."""
    return {"product_code": code, "unit": "unit", "rate_type": rate_type}


def make_rate_plan(
    code, unit_price, free_units=0, tier_threshold=None, tier_price=None, plan="Basic"
) -> dict:
    """Build a rate plan row, converting price strings to decimals."""
    return {
        "rate_plan_id": plan,
        "product_code": code,
        "unit_price": unit_price and Decimal(unit_price),
        "free_units": free_units,
        "tier_threshold": tier_threshold,
        "tier_price": tier_price and Decimal(tier_price),
    }


def as_json(record: dict) -> str:
    """Serialize a record in the network's JSON wire format."""
    payload = {key: record[name] for name, key in JSON_KEYS.items() if name in record}
    return json.dumps(
        payload, default=lambda timestamp: timestamp.replace(tzinfo=None).isoformat()
    )


def messages(records: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Build one message per record, with sequential IDs and offsets."""
    return [
        {
            "message_id": message_id,
            "topic_partition": 0,
            "msg_offset": message_id,
            "received_ts": record["received_ts"],
            "msg_value": as_json(record),
        }
        for message_id, record in enumerate(records, first_id)
    ]


def make_csv_lines(
    lines: Iterable[str | None], file_name="file.csv", file_date=DAY, first_id=1
) -> list[dict]:
    """Build one row per line of a CSV file. The first line is the header."""
    return [
        {"line_id": first_id + index, "file_name": file_name, "file_date": file_date}
        | {"line_no": index + 1, "line_text": line}
        for index, line in enumerate(lines)
    ]


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(
            Path(table_path(str(folder), name)), tables.get(name, []), schema
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(table_folder: Path) -> set[str]:
    """Return the relative paths of a table's files that are visible to a standard Parquet reader."""
    files = (
        file.relative_to(table_folder).as_posix()
        for file in table_folder.rglob("*.parquet")
    )
    return {file for file in files if not file.startswith("_")}


def total_parquet_bytes(folder: Path) -> int:
    """Return the total size of all Parquet files under a folder, including superseded ones."""
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))
