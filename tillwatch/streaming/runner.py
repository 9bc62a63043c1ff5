"""Shared infrastructure for live jobs: settings, query startup, progress monitoring and archive replay."""

import datetime as dt
import logging
import threading
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.functions.dates import timestamp_key
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import join_static
from tillwatch.operators.messages import is_ok, filter_well_formed
from tillwatch.operators.orders import price_list
from tillwatch.operators.windows import UTC, with_daily_window, with_tumbling_window
from tillwatch.session import configured, is_local_mode
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.scratch import new_scratch_path
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sources.feeds import ALL_TOPICS, Subscription, message_stream
from tillwatch.sources.warehouse import read_table

log = logging.getLogger(__name__)

# Unless the session overrides these, keep state in RocksDB on the executors' disks and upload only changelogs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes for each file rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Stateful streams disable adaptive query execution, but the work inside foreachBatch is an ordinary batch job.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

REPORT_INTERVAL_SECONDS = 10

# A query copies the session config at startup, so only one thread at a time may override it to start a query.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveSettings:
    """Runtime configuration for a live job.

    :param target: the folder for the job's output tables and checkpoints.
    :param warehouse: the source of the price and partition lists; defaults to the subscription's folder.
    :param drain: process the messages available at startup, then stop.
    :param wall_clock: use processing time instead of the message's event time (``ts``).
    :param lateness: the watermark delay, i.e. how long a closed window's state is kept. Later rows are dropped
        and reported. If unset, state is kept indefinitely and every row is counted.
    :param zone: the time zone for day keys and timestamp keys.
    :param index: the search index that dashboard documents are mirrored to.
    :param days: the first (optional) and last UTC day of messages to include, for recounting part of an archive.
    :param refresh_prices: take a new snapshot of the price list instead of reusing the consumer's existing one.
    """

    subscription: Subscription
    target: str
    warehouse: str | None = None
    drain: bool = False
    wall_clock: bool = False
    lateness: dt.timedelta | None = None
    zone: str = UTC
    index: SearchIndex | None = None
    days: tuple[dt.date | None, dt.date] | None = None
    refresh_prices: bool = False

    def __post_init__(self) -> None:
        if not self.target:
            raise ValueError("a live job needs a target")


@dataclass(frozen=True)
class LiveJob:
    """Builder for a streaming query that triggers every ``interval`` seconds."""

    spark: SparkSession
    settings: LiveSettings
    name: str
    interval: int

    def messages(self, feed: str) -> DataFrame:
        messages = message_stream(
            self.spark, self.settings.subscription, feed, self._progress().path
        )
        if self.settings.days:
            first, last = (
                day and dt.datetime.combine(day, dt.time(), dt.UTC)
                for day in self.settings.days
            )
            messages = messages.filter(F.col("ts") < last + dt.timedelta(days=1))
            messages = messages.filter(F.col("ts") >= first) if first else messages
        # The batch timestamp is stored in the checkpoint, so a replayed batch gets the same value.
        return (
            messages.withColumn("ts", F.current_timestamp())
            if self.settings.wall_clock
            else messages
        )

    def counted_messages(self, feed: str) -> DataFrame:
        """Return a feed's raw messages, reporting each batch's message count as an observed metric."""
        return self.messages(feed).observe(feed, F.count("*").alias("messages"))

    def parsed(self, feed: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Parse all of a feed's messages, reporting each batch's total and malformed counts as observed metrics."""
        counts = F.count("*").alias("messages"), F.count_if(~is_ok()).alias("malformed")
        return parse(self.messages(feed)).observe(feed, *counts)

    def events(self, feed: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return a feed's well-formed messages."""
        return filter_well_formed(self.parsed(feed, parse))

    def with_ticks(self, events: DataFrame) -> DataFrame:
        """In wall-clock mode, add a ``ts``-only heartbeat row to every trigger so that idle triggers also publish."""
        if not self.settings.wall_clock:
            return events
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        # Drain mode has no trigger interval, but a consumer's streaming sources must stay the same across runs.
        return union_by_name(
            events,
            ticks.filter(F.lit(not self.settings.drain)).select(
                F.current_timestamp().alias("ts")
            ),
        )

    def table(self, name: str) -> DataFrame:
        subscription = self.settings.subscription
        if subscription.from_kafka and not self.settings.warehouse:
            raise ValueError(f"{self.name} needs a warehouse to read {name} from")
        return read_table(
            self.spark, self.settings.warehouse or subscription.source, name
        )

    def priced(self, order_lines: DataFrame, *by: str) -> DataFrame:
        """Left-join order lines to the consumer's price list snapshot, which is taken on its first run."""
        snapshots = self._progress() / "prices"
        versions = snapshots.numbers("version")
        latest = max(
            (
                version
                for version in versions
                if (snapshots / f"version={version}").is_complete()
            ),
            default=None,
        )
        if (
            self.settings.refresh_prices
            and _get_uncommitted_batch_id(self._progress()) is not None
        ):
            raise ValueError(
                f"{self.name} must first replay its last batch at the old prices; drain it once"
            )
        if latest is None or self.settings.refresh_prices:
            latest = max(versions, default=0) + 1
            price_list(self.table("products"), *by).write.parquet(
                (snapshots / f"version={latest}").path
            )
            (snapshots / f"version={latest}").mark_complete()
        return join_static(
            order_lines,
            self.spark.read.parquet((snapshots / f"version={latest}").path),
            ["product_id"],
            "left",
        )

    def in_windows(self, events: DataFrame, seconds: int | None = None) -> DataFrame:
        return with_tumbling_window(
            events, seconds or self.interval, self.settings.zone, self.settings.lateness
        )

    def in_days(self, events: DataFrame) -> DataFrame:
        return with_daily_window(events, self.settings.zone, self.settings.lateness)

    def now(self) -> Column:
        """Return the publish time as a timestamp key in the configured time zone."""
        return timestamp_key(
            F.from_utc_timestamp(F.current_timestamp(), self.settings.zone)
        )

    def publish(self, table: LiveTable, df: DataFrame, batch_id: int) -> None:
        days = table.write(df, self.settings.target, batch_id)
        if self.settings.index:
            table.mirror(
                table.read_batch(self.spark, self.settings.target, batch_id, days),
                self.settings.index,
            )

    def start_publishing(self, df: DataFrame, table: LiveTable) -> StreamingQuery:
        """Start the query, writing each batch's updated rows to ``table``."""
        return self.start(
            df, lambda batch_df, batch_id: self.publish(table, batch_df, batch_id)
        )

    def start(
        self, df: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query. ``on_batch`` must be idempotent, since a batch may be replayed after a restart."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with configured(batch_df.sparkSession, BATCH_SETTINGS):
                on_batch(batch_df, batch_id)

        trigger = (
            {"availableNow": True}
            if self.settings.drain
            else {"processingTime": f"{self.interval} seconds"}
        )
        with _query_start_lock, configured(self.spark, self._state_settings()):
            return (
                df.writeStream.queryName(f"{self.name} into {self.settings.target}")
                .outputMode("update")
                .option("checkpointLocation", (self._progress() / "checkpoint").path)
                .trigger(**trigger)
                .foreachBatch(run_batch)
                .start()
            )

    def _progress(self) -> Folder:
        """Return the consumer's progress folder. Reject a second consumer, as its batch IDs would restart at 0 and collide."""
        consumer = self.settings.subscription.consumer
        consumers = Folder(self.spark, self.settings.target) / "_progress" / self.name
        if other_consumers := set(consumers.names()) - {consumer}:
            raise ValueError(
                f"{self.name} in {self.settings.target} belongs to the consumer {other_consumers.pop()!r}"
            )
        return consumers / consumer

    def _state_settings(self) -> dict[str, str]:
        settings = dict(STATE_SETTINGS)
        if is_local_mode(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        if self._progress().is_local():
            settings |= LOCAL_DISK_SETTINGS
        return {
            name: value
            for name, value in settings.items()
            if self.spark.conf.get(name, None) is None
        }


JobStarter = Callable[[SparkSession, LiveSettings], StreamingQuery]


def run(spark: SparkSession, settings: LiveSettings, *starters: JobStarter) -> Counter:
    """Run jobs until they terminate, logging every batch. If one fails, the others are stopped.

    Returns the total number of ``messages``, of ``malformed`` ones and of rows dropped as ``too_late`` or
    ``too_early``.
    """
    queries = []
    totals = Counter()
    last_logged_batch = {}
    try:
        for start in starters:
            queries.append(start(spark, settings))
        while True:
            terminated = [
                query.awaitTermination(REPORT_INTERVAL_SECONDS / len(queries))
                for query in queries
            ]
            for query in queries:
                for progress in query.recentProgress:
                    if (
                        "addBatch" in progress.durationMs
                        and progress.batchId > last_logged_batch.get(query.id, -1)
                    ):
                        last_logged_batch[query.id] = progress.batchId
                        totals.update(_summarize_progress(progress))
            if all(terminated):
                return totals
    finally:
        for query in queries:
            query.stop()


def replay(spark: SparkSession, source: str, *starters: JobStarter) -> str:
    """Run jobs over an entire archive folder, writing to a new scratch target, and return its path."""
    subscription = Subscription(source, ALL_TOPICS, "replay", "earliest")
    settings = LiveSettings(subscription, new_scratch_path(spark, "live"), drain=True)
    run(spark, settings, *starters)
    return settings.target


def collect_day_keys(df: DataFrame) -> set[int]:
    """Collect the distinct ``day`` keys in a batch."""
    return {row.day for row in df.select("day").distinct().collect()}


def get_uncommitted_batch_ids(spark: SparkSession, target: str) -> set[int]:
    """Return the IDs of started but uncommitted batches across a target's jobs. These are replayed on restart."""
    jobs = Folder(spark, target) / "_progress"
    consumers = (
        jobs / job / consumer
        for job in jobs.names()
        for consumer in (jobs / job).names()
    )
    return set(map(_get_uncommitted_batch_id, consumers)) - {None}


def _get_uncommitted_batch_id(consumer: Folder) -> int | None:
    logs = ((consumer / "checkpoint" / name).names() for name in ("offsets", "commits"))
    last_started, last_committed = (
        max((int(name) for name in names if name.isdigit()), default=-1)
        for names in logs
    )
    return last_started if last_started > last_committed else None


def _summarize_progress(progress: StreamingQueryProgress) -> Counter:
    counts = Counter(
        too_late=sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
    )
    for observed in progress.observedMetrics.values():
        counts.update(observed.asDict())
    dropped = counts["too_late"] + counts["too_early"]
    log.log(
        logging.WARNING if counts["malformed"] or dropped else logging.INFO,
        "%s: batch %d took %d ms for %d messages, of which %d were malformed; %d rows came too late or too early",
        progress.name,
        progress.batchId,
        progress.batchDuration,
        counts["messages"],
        counts["malformed"],
        dropped,
    )
    return counts
