"""Concurrent user counts and order-to-login attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    add_seconds,
    slot,
    window_start,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import (
    is_action,
    is_failure,
    parse_logins,
    parse_orders,
    successful,
    filter_well_formed,
)
from tillwatch.operators.running import (
    with_range_blocks,
    running_maxima,
    running_sums,
    with_next,
)
from tillwatch.operators.stretches import interval_edges
from tillwatch.sources.warehouse import read_feed, read_table

ONLINE_SECONDS = 30 * MINUTE
ATTRIBUTION_SECONDS = DAY


def online_intervals(account_events: DataFrame) -> DataFrame:
    """Return a ``[ts, until)`` interval per login, ending at the user's next login, logout or timeout.

    A user's intervals never overlap. The next event matters only within ``ONLINE_SECONDS``, so the lookup uses
    time buckets of that length. Each also includes the next bucket's events and is sorted in one-second blocks.
    """
    events = (
        filter_well_formed(account_events)
        .filter(~is_failure() & (is_action("LOGIN") | is_action("LOGOUT")))
        .groupBy("user_name", "ts")
        .agg(F.bool_or(is_action("LOGOUT")).alias("logged_out"))
    )
    event_bucket = slot("ts", ONLINE_SECONDS)
    bucketed = events.withColumn(
        "cell", F.explode(F.array(event_bucket, event_bucket - 1))
    )
    return (
        with_next(
            bucketed.withColumn("block", slot("ts", 1)), ["user_name", "cell"], "ts"
        )
        .filter((F.col("cell") == event_bucket) & ~F.col("logged_out"))
        .select(
            "user_name",
            "ts",
            F.least("next_ts", add_seconds("ts", ONLINE_SECONDS)).alias("until"),
        )
    )


def peak_concurrent_users(spark: SparkSession, source: str) -> DataFrame:
    """Return each hour's peak concurrent user count and the time it was first reached.

    Intervals are split at hour boundaries, so each hour's running count can start from zero.
    """
    first_hour = window_start("ts", HOUR)
    hourly_intervals = (
        online_intervals(parse_logins(read_feed(spark, source, "login")))
        .withColumn(
            "hour_start", F.explode(F.array(first_hour, add_seconds(first_hour, HOUR)))
        )
        .filter(F.col("hour_start") < F.col("until"))
    )
    edges = interval_edges(
        F.greatest("ts", "hour_start"),
        F.least("until", add_seconds("hour_start", HOUR)),
    )
    deltas = (
        hourly_intervals.select("hour_start", edges)
        .groupBy("hour_start", "at")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = running_sums(
        with_range_blocks(deltas, ["hour_start", "at"]),
        ["hour_start"],
        ["at"],
        "change",
    )
    return concurrency.groupBy("hour_start").agg(
        F.max("change_so_far").alias("peak_users"),
        F.min_by("at", F.struct(-F.col("change_so_far"), "at")).alias("peak_at"),
    )


def order_login_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each order in the feed to its buyer's latest login in the prior 24 hours, to measure time to purchase.

    This as-of join forward-fills the latest login along each user's merged timeline, which avoids joining
    a buyer's orders to all of their logins.
    """
    lines = filter_well_formed(parse_orders(read_feed(spark, source, "order")))
    buyers = (
        read_table(spark, source, "order_headers")
        .groupBy("order_id")
        .agg(F.min("user_name").alias("user_name"))
    )
    orders = (
        lines.groupBy("order_id")
        .agg(F.min("ts").alias("ts"))
        .join(buyers, "order_id", "left")
    )
    logins = (
        successful(parse_logins(read_feed(spark, source, "login")))
        .groupBy("user_name", "ts")
        .agg(F.struct("ts", F.min("client").alias("client")).alias("login"))
    )
    timeline = with_range_blocks(
        union_by_name(orders, logins), ["user_name", "ts", "order_id"]
    )
    in_attribution_window = F.col("login_so_far.ts") >= add_seconds(
        "ts", -ATTRIBUTION_SECONDS
    )
    return (
        running_maxima(timeline, ["user_name"], ["ts"], "login")
        .filter(F.col("order_id").isNotNull())
        .withColumn("login", F.when(in_attribution_window, F.col("login_so_far")))
        .select(
            "order_id",
            F.col("ts").alias("ordered_at"),
            "user_name",
            F.col("login.ts").alias("login_at"),
            F.col("login.client").alias("login_client"),
            seconds_between("login.ts", "ts").alias("seconds_to_order"),
        )
    )
