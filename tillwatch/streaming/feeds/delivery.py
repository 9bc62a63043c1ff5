"""Monitor message delivery on every partition of a feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.windows import (
    ACCOUNT_INTERVAL,
    sum_partial_aggregates,
    aggregate_with_new_flag,
    with_window_labels,
)
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sources.feeds import ALL_TOPICS
from tillwatch.sources.schemas import FEEDS
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

PARTITION_KEY = ["topic", "partition_id"]

PARTITION_ACTIVITY = {
    feed: LiveTable(
        f"partition_activity/{feed}",
        "time bigint, topic string, partition_id bigint, messages bigint, is_empty boolean",
        key=("time", *PARTITION_KEY),
    )
    for feed in FEEDS
}


def expected_partitions(
    topic_partitions: DataFrame, feed: str, topics: Sequence[str] = (ALL_TOPICS,)
) -> DataFrame:
    """Return the feed's partitions that belong to the subscribed topics."""
    feed_partitions = topic_partitions.filter(F.col("feed") == feed)
    return (
        feed_partitions
        if ALL_TOPICS in topics
        else feed_partitions.filter(F.col("topic").isin(list(topics)))
    )


def expand_scopes(messages: DataFrame) -> DataFrame:
    """Emit each message twice: with its partition as ``scope``, and with a null ``scope`` for the window total."""
    return messages.withColumn(
        "scope", F.explode(F.array(F.struct(*PARTITION_KEY), F.lit(None)))
    )


def partition_message_counts(
    counts: DataFrame, expected: DataFrame, feed: str
) -> DataFrame:
    """Return message counts per expected partition, zero-filling missing partitions in windows flagged ``is_new``."""
    new_window_feed = F.when(F.isnull("scope") & F.col("is_new"), feed)
    filled = (
        counts.withColumn("feed", new_window_feed)
        .join(expected, "feed", "left")
        .select(
            "window",
            *(F.coalesce(name, f"scope.{name}").alias(name) for name in PARTITION_KEY),
            F.when(F.isnull("feed"), F.col("messages")).alias("messages"),
        )
    )
    # Spark would optimize away an inner join with an empty table, but a micro-batch must be read to be committed.
    flagged = filled.join(
        expected.select(*PARTITION_KEY, F.lit(1).alias("listed")), PARTITION_KEY, "left"
    )
    activity = sum_partial_aggregates(["window", *PARTITION_KEY], flagged).filter(
        F.col("listed") > 0
    )
    return with_window_labels(activity).withColumn("is_empty", F.col("messages") == 0)


def start_partition_activity(
    spark: SparkSession, settings: LiveSettings, feed: str = "login"
) -> StreamingQuery:
    """Report which of a feed's partitions delivered messages, valid or not, in each 10-second window.

    State is kept only for active partitions. Idle partitions get one row, from the first batch to see the window.
    """
    job = LiveJob(spark, settings, f"{feed}_partition_activity", ACCOUNT_INTERVAL)
    expected = expected_partitions(
        job.table("topic_partitions"), feed, settings.subscription.topics_of(feed)
    )
    messages = expand_scopes(job.in_windows(job.with_ticks(job.counted_messages(feed))))

    def publish_batch(updated_counts: DataFrame, batch_id: int) -> None:
        job.publish(
            PARTITION_ACTIVITY[feed],
            partition_message_counts(updated_counts, expected, feed),
            batch_id,
        )

    return job.start(
        aggregate_with_new_flag(
            messages, ["window", "scope"], F.count("*").alias("messages")
        ),
        publish_batch,
    )


def live_partition_activity(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived login feed through :func:`start_partition_activity` and return the output table."""
    return (
        PARTITION_ACTIVITY["login"]
        .read(spark, replay(spark, source, start_partition_activity))
        .drop("day")
    )
