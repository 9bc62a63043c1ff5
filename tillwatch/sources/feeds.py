"""Streaming readers for message feeds, backed by Kafka or a directory of archived messages."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_static
from tillwatch.sinks.folders import Folder
from tillwatch.sources.schemas import MESSAGE_SCHEMA, SCHEMAS, require_columns
from tillwatch.sources.warehouse import table_path

KAFKA_FORMAT = "kafka"
KAFKA_PREFIX = "kafka://"
ALL_TOPICS = "*"
START_POSITIONS = ("earliest", "latest")

# Split hot Kafka partitions across tasks so that one skewed partition can't delay the whole batch.
MESSAGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Subscription:
    """Source configuration for a streaming job.

    :param source: ``kafka://<brokers>``, or a directory of ``<feed>_messages.parquet`` files or directories.
    :param topics: comma-separated topic names, or a mapping from feed to topic names for jobs that read
        multiple feeds. Directory sources also accept ``*`` for all topics.
    :param consumer: the name that progress is checkpointed under; reusing a name resumes from its checkpoint.
    :param start: the starting offsets for a consumer with no checkpoint, ``earliest`` or ``latest``.
    :param options: Spark source options, such as ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``.
    """

    source: str
    topics: str | Mapping[str, str]
    consumer: str
    start: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("source", "topics", "consumer", "start")
            if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"a subscription needs {', '.join(missing)}")
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.consumer):
            raise ValueError(
                f"the consumer name {self.consumer!r} may hold only letters, digits and . _ -"
            )

    @property
    def from_kafka(self) -> bool:
        return self.source.startswith(KAFKA_PREFIX)

    def require_topics_per_feed(self) -> None:
        """Require per-feed topics for a multi-feed Kafka job, since only the topic identifies a message's feed."""
        if self.from_kafka and isinstance(self.topics, str):
            raise ValueError(
                "reading several feeds from Kafka needs the topics of each feed"
            )

    def topics_of(self, feed: str) -> list[str]:
        topics_csv = (
            self.topics if isinstance(self.topics, str) else self.topics.get(feed, "")
        )
        topics = [topic.strip() for topic in topics_csv.split(",") if topic.strip()]
        if not topics or (self.from_kafka and ALL_TOPICS in topics):
            raise ValueError(f"the topics of the {feed} feed must be named")
        return topics


def message_stream(
    spark: SparkSession, subscription: Subscription, feed: str, progress_dir: str
) -> DataFrame:
    """Read a feed as a stream of raw messages with the declared message schema.

    ``progress_dir`` is the consumer's own directory, which stores the starting offsets for archive sources.
    """
    topics = subscription.topics_of(feed)
    if subscription.from_kafka:
        return _kafka_stream(spark, subscription, topics)
    archive = Folder(spark, table_path(subscription.source, f"{feed}_messages"))
    messages = _archive_stream(archive, feed, subscription.options)
    if ALL_TOPICS not in topics:
        messages = messages.filter(F.col("topic").isin(topics))
    if subscription.start == "latest":
        messages = _skip_backlog(
            messages, archive, Folder(spark, progress_dir) / f"{feed}_start"
        )
    return messages


def _kafka_stream(
    spark: SparkSession, subscription: Subscription, topics: list[str]
) -> DataFrame:
    options = {
        "kafka.bootstrap.servers": subscription.source.removeprefix(KAFKA_PREFIX),
        "subscribe": ",".join(topics),
        "groupIdPrefix": subscription.consumer,
        "startingOffsets": subscription.start,
        "maxRecordsPerPartition": MESSAGES_PER_TASK,
        **subscription.options,
    }
    records = spark.readStream.format(KAFKA_FORMAT).options(**options).load()
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def _archive_stream(
    archive: Folder, feed: str, options: Mapping[str, str]
) -> DataFrame:
    spark, is_file = archive.spark, archive.is_file()
    if is_file or archive.names():
        require_columns(f"{feed}_messages", spark.read.parquet(archive.path).columns)
    # Spark's streaming file source only accepts directories and globs, so wrap a single file in an exact-match glob.
    parent, _, name = archive.path.rpartition("/")
    path = f"{parent}/{{{name}}}" if is_file else archive.path
    schema = SCHEMAS[f"{feed}_messages"]
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(schema.names)
    )


def _skip_backlog(
    messages: DataFrame, archive: Folder, offsets_dir: Folder
) -> DataFrame:
    """Skip messages up to and including each partition's latest offset as of the consumer's first start."""
    spark = archive.spark
    partition_keys = ["topic", "partition_id"]
    if not offsets_dir.is_complete():
        backlog = spark.read.schema(MESSAGE_SCHEMA).parquet(archive.path)
        backlog.groupBy(partition_keys).agg(
            F.max("msg_offset").alias("skip_to")
        ).write.parquet(offsets_dir.path, "append")
    max_offsets = (
        spark.read.parquet(offsets_dir.path)
        .groupBy(partition_keys)
        .agg(F.max("skip_to").alias("skip_to"))
    )
    return (
        join_static(messages, max_offsets, partition_keys, "left")
        .filter(F.col("skip_to").isNull() | (F.col("msg_offset") > F.col("skip_to")))
        .select(messages.columns)
    )
