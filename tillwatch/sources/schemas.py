"""Schemas for all input tables and feeds."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FEEDS = ("order", "login", "registration", "host")

# A combined archive of all feeds, with each message's arrival time as recorded by the consumer.
INBOX = "inbox"

MESSAGE_SCHEMA = _build_schema(
    topic=TEXT,
    partition_id=LongType(),
    msg_offset=LongType(),
    ts=TimestampType(),
    msg_key=TEXT,
    msg_value=TEXT,
)
MESSAGE_ID = ("topic", "partition_id", "msg_offset")

SCHEMAS = {
    "products": _build_schema(
        productid=TEXT, product_name=TEXT, category=TEXT, price=DecimalType(18, 2)
    ),
    "order_headers": _build_schema(
        order_id=TEXT, user_name=TEXT, client=TEXT, order_date=TEXT
    ),
    "order_lines": _build_schema(
        order_id=TEXT, product_id=TEXT, cart_position=IntegerType(), order_date=TEXT
    ),
    "logins": _build_schema(
        user_name=TEXT, log_level=TEXT, log_action=TEXT, client=TEXT, login_date=TEXT
    ),
    "registrations": _build_schema(
        user_name=TEXT, log_level=TEXT, client=TEXT, reg_time=TEXT
    ),
    "topic_partitions": _build_schema(topic=TEXT, partition_id=LongType(), feed=TEXT),
    **{f"{feed}_messages": MESSAGE_SCHEMA for feed in FEEDS},
    f"{INBOX}_messages": StructType(
        [*MESSAGE_SCHEMA, *_build_schema(feed=TEXT, arrived_at=TimestampType())]
    ),
    "host_incidents": _build_schema(
        incident_id=LongType(),
        hostname=TEXT,
        started_at=TimestampType(),
        ended_at=TimestampType(),
        cause=TEXT,
    ),
}

# The date column of each table that has one, stored as a yyyyMMdd string.
DAY_COLUMNS = {
    "order_lines": "order_date",
    "order_headers": "order_date",
    "logins": "login_date",
    "registrations": "reg_time",
}


def require_columns(table: str, actual_columns: list[str]) -> None:
    """Raise ``SchemaError`` if any column in the table's schema is missing. Extra columns are allowed."""
    missing = [name for name in SCHEMAS[table].names if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table} lacks the column(s) {', '.join(missing)}")
