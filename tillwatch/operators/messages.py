"""Parse raw feed messages into typed rows. All functions work on both batch and streaming DataFrames.

The ``parse_*`` functions keep every message and add a ``status``: ``ok``, or the reason it is
malformed. The fields of a malformed message are null. The other functions select from the parsed results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.tokens import (
    comma_fields,
    finite_number,
    host_tokens,
    log_tokens,
    small_integer,
)
from tillwatch.operators.frames import with_pushdown_barrier

OK = "ok"
NULL_VALUE = "null_value"
WRONG_LENGTH = "wrong_length"
BAD_NUMBER = "bad_number"

# Line format of each feed: the expected token count and the token index of each field.
ORDER_FIELDS = {"order_id": 0, "product_id": 1, "position": 2}
SALE_FIELDS = {"product_id": 1}
LOGIN_LENGTH = 16
LOGIN_FIELDS = {
    "written_date": 0,
    "log_level": 8,
    "log_action": 10,
    "user_name": 14,
    "client": 15,
}
REGISTRATION_LENGTH = 17
REGISTRATION_FIELDS = {"log_level": 8, "user_name": 14, "client": 16}
HOST_LENGTHS = {"cpu": 9, "memory": 12, "diskio": 7, "netio": 10}
HOST_GAUGES = {
    "cpu": {"cpuPercent": 3},
    "memory": {"freeMemory": 2, "usedMemory": 3, "memoryPercent": 4},
    "diskio": {"tps": 2, "rtps": 3, "wtps": 4},
    "netio": {"rxpck": 3, "rxkb": 5, "txkb": 6},
}
INTERFACE_TOKEN = 2
GAUGES = [gauge for gauges in HOST_GAUGES.values() for gauge in gauges]


def is_ok() -> Column:
    return F.col("status") == OK


def is_failure() -> Column:
    """Check whether the log level is ERROR, case-insensitively. Warnings are not failures."""
    return F.upper("log_level") == "ERROR"


def is_action(action: str) -> Column:
    return F.upper("log_action") == action


def is_loopback() -> Column:
    """Check whether a host sample is a network sample for the loopback interface."""
    return (F.col("kind") == "netio") & (
        F.get(host_tokens(F.col("msg_value")), INTERFACE_TOKEN) == "lo"
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_ok())


def successful(parsed: DataFrame) -> DataFrame:
    """Filter to successful logins or registrations."""
    return parsed.filter("successful")


def _parse(
    messages: DataFrame,
    tokens: Column,
    has_valid_length: Column,
    fields: dict[str, int],
) -> DataFrame:
    status = (
        F.when(F.isnull("msg_value"), NULL_VALUE)
        .when(has_valid_length, OK)
        .otherwise(WRONG_LENGTH)
    )
    values = {
        name: F.when(has_valid_length, F.get("tokens", index))
        for name, index in fields.items()
    }
    return (
        with_pushdown_barrier(messages, "tokens", tokens)
        .withColumns({"status": status, **values})
        .drop("tokens")
    )


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse ``order,product,position``. ``position`` is the raw string, ``cart_position`` its integer value if valid."""
    parsed = _parse(
        messages, comma_fields(F.col("msg_value")), F.size("tokens") >= 3, ORDER_FIELDS
    )
    return parsed.withColumn("cart_position", small_integer(F.col("position")))


def parse_sales(messages: DataFrame) -> DataFrame:
    """Parse only the product ID of an order message. Best-seller counts accept lines with no position."""
    return _parse(
        messages, comma_fields(F.col("msg_value")), F.size("tokens") >= 2, SALE_FIELDS
    )


def parse_logins(messages: DataFrame) -> DataFrame:
    """Parse account log lines. ``successful`` flags well-formed logins with no error."""
    parsed = _parse(
        messages,
        log_tokens(F.col("msg_value")),
        F.size("tokens") == LOGIN_LENGTH,
        LOGIN_FIELDS,
    )
    return parsed.withColumn("successful", is_ok() & ~is_failure() & is_action("LOGIN"))


def parse_registrations(messages: DataFrame) -> DataFrame:
    """Parse registration log lines. ``successful`` flags well-formed lines with no error, regardless of action."""
    has_valid_length = F.size("tokens") == REGISTRATION_LENGTH
    parsed = _parse(
        messages, log_tokens(F.col("msg_value")), has_valid_length, REGISTRATION_FIELDS
    )
    return parsed.withColumn("successful", is_ok() & ~is_failure())


def parse_host_lines(messages: DataFrame) -> DataFrame:
    """Parse host metrics into ``hostname``, ``kind`` and one column per gauge.

    The kind is inferred from the token count alone. A line is valid if all gauges of its kind are numeric.
    """
    kind = F.coalesce(
        *(
            F.when(F.size("tokens") == length, name)
            for name, length in HOST_LENGTHS.items()
        )
    )
    gauge_values = F.coalesce(
        *(
            F.when(
                F.col("kind") == name,
                F.array(
                    *(
                        finite_number(F.get("tokens", index))
                        for index in gauges.values()
                    )
                ),
            )
            for name, gauges in HOST_GAUGES.items()
        )
    )
    # Nulls sort first. Unlike ``exists``, this check keeps the entire parser in whole-stage codegen.
    has_invalid_number = F.isnull(F.get(F.sort_array("numbers"), 0))
    status = (
        F.when(F.isnull("msg_value"), NULL_VALUE)
        .when(F.isnull("kind"), WRONG_LENGTH)
        .when(has_invalid_number, BAD_NUMBER)
        .otherwise(OK)
    )
    readings = {
        gauge: F.when(is_ok() & (F.col("kind") == name), F.get("numbers", index))
        for name, gauges in HOST_GAUGES.items()
        for index, gauge in enumerate(gauges)
    }
    lines = messages.withColumn("tokens", host_tokens(F.col("msg_value"))).withColumn(
        "kind", kind
    )
    lines = with_pushdown_barrier(
        lines, "line", F.struct("kind", gauge_values.alias("numbers"))
    )
    return (
        lines.select(*messages.columns, F.col("msg_key").alias("hostname"), "line.*")
        .withColumn("status", status)
        .withColumns(readings)
        .drop("numbers")
    )


def samples_of_kind(samples: DataFrame, kind: str) -> DataFrame:
    """Filter host samples, or their means, to one ``kind`` and drop the gauge columns of the other kinds."""
    other_gauges = [gauge for gauge in GAUGES if gauge not in HOST_GAUGES[kind]]
    return samples.filter(F.col("kind") == kind).drop(*other_gauges)


def unpivot_gauges(
    samples: DataFrame, *id_cols: str, gauges: Sequence[str] = GAUGES
) -> DataFrame:
    """Unpivot each sample into one ``gauge`` and ``reading`` row per non-null gauge."""
    return samples.unpivot(list(id_cols), list(gauges), "gauge", "reading").filter(
        F.col("reading").isNotNull()
    )
