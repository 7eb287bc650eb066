"""Explicit schema definitions. Schemas are never inferred from input files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(9, 6)
AMOUNT = DecimalType(18, 6)
TOTAL = DecimalType(28, 6)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = build_schema(
    record_id=STRING,
    record_type=STRING,
    event_ts=TIMESTAMP,
    cell_id=STRING,
    technology=STRING,
    caller_id=STRING,
    callee_id=STRING,
    duration_sec=INT,
    sender_id=STRING,
    receiver_id=STRING,
    user_id=STRING,
    data_volume_mb=DOUBLE,
    session_duration_sec=INT,
    product_code=STRING,
)
RAW_SCHEMA = build_schema(RECORD_SCHEMA, received_ts=TIMESTAMP)
CLEANED_SCHEMA = build_schema(RECORD_SCHEMA, rating_status=STRING)

SHARED_FIELDS = ("record_id", "record_type", "event_ts", "cell_id", "technology")
FIELDS_BY_RECORD_TYPE = {
    "voice": ("caller_id", "callee_id", "duration_sec"),
    "sms": ("sender_id", "receiver_id"),
    "data": ("user_id", "data_volume_mb", "session_duration_sec", "product_code"),
}
RECORD_TYPES = tuple(FIELDS_BY_RECORD_TYPE)

# Maps each record field to its key in a JSON message.
JSON_KEYS = {name: name for name in RECORD_SCHEMA.names} | {
    "record_id": "record_ID",
    "event_ts": "timestamp",
}

MESSAGE_SCHEMA = build_schema(
    message_id=LONG,
    topic_partition=INT,
    msg_offset=LONG,
    received_ts=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)

SUBSCRIPTION_SCHEMA = build_schema(
    customer_id=STRING,
    activation_date=DATE,
    subscription_type=STRING,
    status=STRING,
    region=STRING,
    rate_plan_id=STRING,
)
PRODUCT_SCHEMA = build_schema(
    product_code=STRING,
    service_type=STRING,
    unit=STRING,
    rate_type=STRING,
    description=STRING,
)
RATE_PLAN_SCHEMA = build_schema(
    rate_plan_id=STRING,
    product_code=STRING,
    service_type=STRING,
    unit_price=PRICE,
    free_units=INT,
    tier_threshold=INT,
    tier_price=PRICE,
)
CSV_LINE_SCHEMA = build_schema(
    line_id=LONG, file_name=STRING, file_date=DATE, line_no=INT, line_text=STRING
)
