"""Archive raw feeds for batch jobs that need history beyond Kafka's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import MINUTE, utc_day_key
from tillwatch.sinks.tables import read_partitions, replace_partitions
from tillwatch.sources.schemas import MESSAGE_SCHEMA
from tillwatch.sources.warehouse import table_path
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

ARCHIVE_INTERVAL = 15 * MINUTE


def start_archive(
    spark: SparkSession, settings: LiveSettings, feed: str = "order"
) -> StreamingQuery:
    """Archive a feed's raw messages exactly once, partitioned by day. The target can then be used as a source."""
    job = LiveJob(spark, settings, f"{feed}_archive", ARCHIVE_INTERVAL)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        output = messages.withColumns(
            {"day": utc_day_key("ts"), "batch": F.lit(batch_id)}
        )
        replace_partitions(
            output, table_path(settings.target, f"{feed}_messages"), "day", "batch"
        )

    return job.start(job.counted_messages(feed), write_batch)


def archived_order_messages(spark: SparkSession, source: str) -> DataFrame:
    """Replay the order feed through :func:`start_archive` and return the archived messages."""
    path = table_path(replay(spark, source, start_archive), "order_messages")
    return read_partitions(spark, path, MESSAGE_SCHEMA).select(MESSAGE_SCHEMA.names)
