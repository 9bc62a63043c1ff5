"""Data quality audits of the message feeds: rejected, late and duplicate messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import MICROS, MINUTE, seconds_between, utc_day_key
from tillwatch.functions.shop import coalesce_zero, total
from tillwatch.operators import messages
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.running import (
    distribution,
    with_range_blocks,
    percentile,
    running_maxima,
)
from tillwatch.sources.schemas import FEEDS
from tillwatch.sources.warehouse import read_feed


def _read_all_messages(spark: SparkSession, source: str) -> DataFrame:
    return union_by_name(
        *(
            read_feed(spark, source, feed).withColumn("feed", F.lit(feed))
            for feed in FEEDS
        )
    )


def message_reject_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the messages that the live jobs accept or reject, by feed, day and rejection reason."""
    malformed_reason = F.when(~messages.is_ok(), F.col("status"))
    failure_reason = malformed_reason.when(messages.is_failure(), "error_level")
    checks = {
        "order": (messages.parse_orders, malformed_reason),
        "login": (
            messages.parse_logins,
            failure_reason.when(~messages.is_action("LOGIN"), "other_action"),
        ),
        "registration": (messages.parse_registrations, failure_reason),
        "host": (messages.parse_host_lines, malformed_reason),
    }
    outcomes = (
        parse(read_feed(spark, source, feed)).select(
            F.lit(feed).alias("feed"),
            utc_day_key("ts").alias("date"),
            reason.otherwise("accepted").alias("outcome"),
        )
        for feed, (parse, reason) in checks.items()
    )
    counts = (
        union_by_name(*outcomes)
        .groupBy("feed", "date", "outcome")
        .agg(F.count("*").alias("messages"))
    )
    return counts.withColumn(
        "share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("feed", "date")),
    )


def feed_lateness_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile message volume and lateness per topic partition, for tuning the live jobs' watermarks.

    A message's lateness is how far its ``ts`` lags the maximum ``ts`` in its partition up to that offset.
    """
    partition_keys = ["feed", "topic", "partition_id"]
    arrivals = _read_all_messages(spark, source).select(
        *partition_keys, "msg_offset", F.unix_micros("ts").alias("sent")
    )
    with_max_ts = running_maxima(
        with_range_blocks(arrivals, [*partition_keys, "msg_offset"]),
        partition_keys,
        ["msg_offset"],
        "sent",
    )
    lateness = with_max_ts.withColumn(
        "seconds", (F.col("sent_so_far") - F.col("sent")) / MICROS
    )

    profile = (
        distribution(lateness, partition_keys, "seconds")
        .groupBy(partition_keys)
        .agg(
            F.sum("copies").alias("messages"),
            total(F.when(F.col("seconds") > 0, F.col("copies"))).alias("late_messages"),
            total(F.when(F.col("seconds") > 10 * MINUTE, F.col("copies"))).alias(
                "over_ten_minutes"
            ),
            percentile("seconds", 99).alias("p99_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("feed", "topic")
    )
    return profile.select(
        *partition_keys,
        "messages",
        share.alias("topic_share"),
        "late_messages",
        "over_ten_minutes",
        "p99_seconds",
        "max_seconds",
    )


def feed_resend_report(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's non-empty messages that duplicate one sent by the same host earlier that day.

    Most live metrics don't deduplicate resent messages, so ``resent_share`` measures their overcount. The longest
    delay is how long a job would have to retain state to detect every duplicate. It is computed from well-formed
    messages only, since lines such as column headers recur all day without being resent.
    """
    parsers = {
        "order": messages.parse_orders,
        "login": messages.parse_logins,
        "registration": messages.parse_registrations,
        "host": messages.parse_host_lines,
    }
    parsed = (
        parse(read_feed(spark, source, feed)).select(
            F.lit(feed).alias("feed"), "ts", "msg_key", "msg_value", "status"
        )
        for feed, parse in parsers.items()
    )
    valid_ts = F.when(messages.is_ok(), F.col("ts"))
    payload_counts = (
        union_by_name(*parsed)
        .filter(F.col("msg_value") != "")
        .groupBy("feed", utc_day_key("ts").alias("date"), "msg_key", "msg_value")
        .agg(
            F.count("*").alias("copies"),
            coalesce_zero(seconds_between(F.min(valid_ts), F.max(valid_ts))).alias(
                "delay"
            ),
        )
    )
    duplicate_count = F.sum(F.col("copies") - 1)
    return payload_counts.groupBy("feed", "date").agg(
        F.sum("copies").alias("messages"),
        duplicate_count.alias("resent"),
        (duplicate_count / F.sum("copies")).alias("resent_share"),
        F.max("copies").alias("most_copies"),
        F.max("delay").alias("longest_delay_seconds"),
    )
