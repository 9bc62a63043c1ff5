"""Events from the archived order and account feeds, as processed by the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import messages
from tillwatch.operators.windows import (
    ACCOUNT_INTERVAL,
    ORDER_INTERVAL,
    with_daily_window,
    with_window_labels,
    with_tumbling_window,
)
from tillwatch.sources.schemas import MESSAGE_ID
from tillwatch.sources.warehouse import read_feed, read_table
from tillwatch.streaming.feeds.delivery import (
    PARTITION_ACTIVITY,
    partition_message_counts,
    expected_partitions,
    expand_scopes,
)


def order_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the order messages that count towards orders and revenue."""
    lines = messages.filter_well_formed(
        messages.parse_orders(read_feed(spark, source, "order"))
    )
    return lines.select("order_id", "product_id", "position", "cart_position", "ts")


def order_feed_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the order messages that count towards best sellers."""
    return messages.filter_well_formed(
        messages.parse_sales(read_feed(spark, source, "order"))
    ).select("product_id", "ts")


def account_events(spark: SparkSession, source: str) -> DataFrame:
    """Return the well-formed login feed events, regardless of log level and action."""
    events = messages.filter_well_formed(
        messages.parse_logins(read_feed(spark, source, "login"))
    )
    return events.select(
        "user_name", "log_level", "log_action", "client", "written_date", "ts"
    )


def feed_logins(spark: SparkSession, source: str) -> DataFrame:
    """Return the login feed events that count towards active users."""
    logins = messages.successful(
        messages.parse_logins(read_feed(spark, source, "login"))
    )
    return logins.select("user_name", "client", "written_date", "ts")


def signup_events(spark: SparkSession, source: str) -> DataFrame:
    """Return the well-formed sign-up feed events, including failures."""
    events = messages.filter_well_formed(
        messages.parse_registrations(read_feed(spark, source, "registration"))
    )
    return events.select(*MESSAGE_ID, "user_name", "log_level", "client", "ts")


def feed_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Return the sign-up feed events that count as registrations."""
    signups = messages.successful(
        messages.parse_registrations(read_feed(spark, source, "registration"))
    )
    return signups.select(*MESSAGE_ID, "user_name", "client", "ts")


def order_message_windows(spark: SparkSession, source: str) -> DataFrame:
    """Label each order message with the 30-second window of the document it belongs to."""
    bucketed = with_tumbling_window(read_feed(spark, source, "order"), ORDER_INTERVAL)
    return with_window_labels(bucketed).select(*MESSAGE_ID, "ts", "date", "time")


def login_message_days(
    spark: SparkSession, source: str, zone: str = "America/New_York"
) -> DataFrame:
    """Label each login message with its local date."""
    return with_window_labels(
        with_daily_window(read_feed(spark, source, "login"), zone)
    ).select(*MESSAGE_ID, "ts", "date")


def delivery_history(
    spark: SparkSession, source: str, feed: str = "login"
) -> DataFrame:
    """Report which feed partitions delivered messages in each 10-second window, as the streaming check would."""
    expected = expected_partitions(read_table(spark, source, "topic_partitions"), feed)
    scoped = expand_scopes(
        with_tumbling_window(read_feed(spark, source, feed), ACCOUNT_INTERVAL)
    )
    counts = scoped.groupBy("window", "scope").agg(
        F.count("*").alias("messages"), F.lit(True).alias("is_new")
    )
    return partition_message_counts(counts, expected, feed).select(
        PARTITION_ACTIVITY[feed].columns
    )
