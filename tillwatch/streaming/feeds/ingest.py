"""Ingest raw feeds into typed tables partitioned by day, quarantining malformed messages.

Each message is written exactly once, to a typed table or to its feed's quarantine table, which keeps the raw value.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import MINUTE, utc_day_key
from tillwatch.operators import messages
from tillwatch.operators.frames import union_by_name
from tillwatch.session import cached, run_concurrently
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sources.schemas import FEEDS, MESSAGE_ID
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

ENVELOPE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, ts timestamp"

ORDER_EVENTS = LiveTable(
    "order_events",
    f"{ENVELOPE_SCHEMA}, order_id string, product_id string, cart_position int",
)
LOGIN_EVENTS = LiveTable(
    "login_events",
    f"{ENVELOPE_SCHEMA}, user_name string, log_level string, log_action string, client string, successful boolean",
)
REGISTRATION_EVENTS = LiveTable(
    "registration_events",
    f"{ENVELOPE_SCHEMA}, user_name string, log_level string, client string, successful boolean",
)
HOST_SAMPLES = {
    kind: LiveTable(
        f"{kind}_samples",
        f"{ENVELOPE_SCHEMA}, hostname string, "
        + ", ".join(f"{name} double" for name in gauges),
    )
    for kind, gauges in messages.HOST_GAUGES.items()
}
QUARANTINE_TABLES = {
    feed: LiveTable(
        f"quarantine/{feed}",
        f"{ENVELOPE_SCHEMA}, msg_key string, msg_value string, status string"
        + (", kind string" if feed == "host" else ""),
    )
    for feed in FEEDS
}


def _start_ingest(
    spark: SparkSession,
    settings: LiveSettings,
    feed: str,
    parse: Callable[[DataFrame], DataFrame],
    routes: Mapping[LiveTable, Column],
) -> StreamingQuery:
    job = LiveJob(spark, settings, f"{feed}_ingest", MINUTE)
    routes = {**routes, QUARANTINE_TABLES[feed]: ~messages.is_ok()}

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            run_concurrently(
                spark,
                lambda table: job.publish(
                    table, parsed.filter(routes[table]), batch_id
                ),
                routes,
            )

    # Only quarantined rows need the raw value, so null it out for valid rows to save memory.
    raw_value = F.when(~messages.is_ok(), F.col("msg_value"))
    return job.start(
        job.parsed(feed, parse).withColumns(
            {"day": utc_day_key("ts"), "msg_value": raw_value}
        ),
        write_batch,
    )


def start_order_ingest(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Ingest the order feed as typed order lines."""
    return _start_ingest(
        spark,
        settings,
        "order",
        messages.parse_orders,
        {ORDER_EVENTS: messages.is_ok()},
    )


def start_login_ingest(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Ingest the login feed as typed account events, flagging successful logins."""
    return _start_ingest(
        spark,
        settings,
        "login",
        messages.parse_logins,
        {LOGIN_EVENTS: messages.is_ok()},
    )


def start_registration_ingest(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Ingest the registration feed as typed events, flagging successful registrations."""
    routes = {REGISTRATION_EVENTS: messages.is_ok()}
    return _start_ingest(
        spark, settings, "registration", messages.parse_registrations, routes
    )


def start_host_ingest(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Split the mixed host feed into one table of samples per kind."""
    routes = {
        table: messages.is_ok() & (F.col("kind") == kind)
        for kind, table in HOST_SAMPLES.items()
    }
    return _start_ingest(spark, settings, "host", messages.parse_host_lines, routes)


def _read_ingested(
    spark: SparkSession, target: str, feed: str, table: LiveTable, day_alias: str
) -> DataFrame:
    ingested = union_by_name(
        table.read(spark, target), QUARANTINE_TABLES[feed].read(spark, target)
    ).fillna({"status": messages.OK})
    payload_columns = table.columns[len(MESSAGE_ID) + 1 :]
    return ingested.select(
        *MESSAGE_ID, "ts", F.col("day").alias(day_alias), "status", *payload_columns
    ).fillna(False)


def landed_orders(spark: SparkSession, target: str) -> DataFrame:
    """Read all ingested order messages, valid or quarantined, with their status."""
    return _read_ingested(spark, target, "order", ORDER_EVENTS, "order_date")


def landed_logins(spark: SparkSession, target: str) -> DataFrame:
    """Read all ingested login messages, valid or quarantined, with their status."""
    return _read_ingested(spark, target, "login", LOGIN_EVENTS, "login_date")


def landed_registrations(spark: SparkSession, target: str) -> DataFrame:
    """Read all ingested registration messages, valid or quarantined, with their status."""
    return _read_ingested(
        spark, target, "registration", REGISTRATION_EVENTS, "reg_time"
    )


def landed_host_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read all ingested host messages, valid or quarantined, with their kind and status."""
    samples = (
        table.read(spark, target).withColumn("kind", F.lit(kind))
        for kind, table in HOST_SAMPLES.items()
    )
    quarantined = (
        QUARANTINE_TABLES["host"]
        .read(spark, target)
        .withColumnRenamed("msg_key", "hostname")
    )
    ingested = union_by_name(*samples, quarantined).fillna({"status": messages.OK})
    return ingested.select(
        *MESSAGE_ID, "ts", "hostname", "kind", "status", *messages.GAUGES
    )


def ingest_order_messages(spark: SparkSession, source: str) -> DataFrame:
    """Ingest an archived order feed and return the ingested messages."""
    return landed_orders(spark, replay(spark, source, start_order_ingest))


def ingest_login_messages(spark: SparkSession, source: str) -> DataFrame:
    """Ingest an archived login feed and return the ingested messages."""
    return landed_logins(spark, replay(spark, source, start_login_ingest))


def ingest_registration_messages(spark: SparkSession, source: str) -> DataFrame:
    """Ingest an archived registration feed and return the ingested messages."""
    return landed_registrations(spark, replay(spark, source, start_registration_ingest))


def ingest_host_messages(spark: SparkSession, source: str) -> DataFrame:
    """Ingest an archived host feed and return the ingested messages."""
    return landed_host_lines(spark, replay(spark, source, start_host_ingest))
