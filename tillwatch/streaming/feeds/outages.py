"""Detect outages: intervals in which an entire feed delivers no messages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import DAY, HOUR, slot
from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.running import running_sums
from tillwatch.operators.stretches import interval_edges, find_interval_gaps
from tillwatch.operators.windows import ACCOUNT_INTERVAL, sum_partial_aggregates
from tillwatch.session import cached
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.snapshots import SnapshotTable
from tillwatch.sources.schemas import FEEDS, INBOX
from tillwatch.streaming.rebuilding import to_epoch_hour
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

# Rows with a null feed are blackouts, in which no feed delivered any messages. Outages are partitioned by end hour.
OUTAGES = LiveTable(
    "feed_outages",
    "feed string, started_at timestamp, ended_at timestamp, windows bigint, blackout_windows bigint, ongoing boolean",
    key=("feed", "started_at"),
    period="hour",
)
# The half-open range [start, end) of window indexes monitored so far.
MONITORED_RANGE = SnapshotTable("feed_watch", "start bigint, end bigint")


def start_feed_outages(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Report each run of empty 10-second windows in a monitored feed, and close the outage when delivery resumes.

    In wall-clock mode, the job reads the feeds directly and extends open outages on every trigger, even if all feeds
    are idle. Otherwise it uses the arrival times recorded in the inbox. Any message counts as activity.
    """
    job = LiveJob(spark, settings, "feed_outages", ACCOUNT_INTERVAL)
    watched = job.table("topic_partitions").select("feed").distinct()
    if settings.wall_clock:
        settings.subscription.require_topics_per_feed()
        messages = union_by_name(
            *(
                job.counted_messages(feed).withColumn("feed", F.lit(feed))
                for feed in FEEDS
            )
        )
        arrivals = job.with_ticks(messages).withColumnRenamed("ts", "arrived_at")
    elif settings.subscription.from_kafka:
        raise ValueError(
            "Kafka records no arrival times, so feed_outages must go by the wall clock"
        )
    else:
        arrivals = job.counted_messages(INBOX)
    windows = arrivals.select("feed", _window_index("arrived_at").alias("window"))
    return job.start(windows, partial(advance_outages, settings.target, watched))


def advance_outages(
    target: str, watched: DataFrame, arrivals: DataFrame, batch_id: int
) -> None:
    """Extend the monitored range to cover a batch, and subtract each feed's active windows from its outages.

    Arrivals are not stored: a feed was active throughout the monitored range except during its stored outages. Only
    outages that reach the batch's earliest window are reloaded. A row with a null ``feed`` only extends the range.
    """
    spark = arrivals.sparkSession
    with cached(arrivals.distinct()) as feed_windows:
        previous_range = MONITORED_RANGE.read(spark, target, before_batch=batch_id)
        min_window, max_window = feed_windows.agg(
            F.min("window"), F.max("window")
        ).first()
        if min_window is None:
            MONITORED_RANGE.write(previous_range, target, batch_id)
            return
        old_start, old_end = previous_range.first() or (min_window, min_window)
        start = min(old_start, min_window)
        end = max(old_end, max_window + 1)
        one_row = spark.range(1, numPartitions=1)
        MONITORED_RANGE.write(
            one_row.selectExpr(f"{start}L AS start", f"{end}L AS `end`"),
            target,
            batch_id,
        )

        first_hour, last_hour = (
            window * ACCOUNT_INTERVAL // HOUR
            for window in (min(min_window, old_end), old_end)
        )
        stored_outages = OUTAGES.recall(
            spark, target, range(first_hour, last_hour + 1), batch_id
        )
        old_gaps = stored_outages.select(
            "feed",
            _window_index("started_at"),
            _window_index("ended_at"),
            "blackout_windows",
        )
        old_gaps = old_gaps.toDF("feed", "gap_start", "gap_end", "stored")

        feeds = union_by_name(
            one_row.select(F.lit(None).cast("string").alias("feed")), watched
        )
        active_windows = union_by_name(
            feed_windows.join(watched, "feed", "semi"),
            feed_windows.filter(F.col("feed").isNotNull()).select("window"),
        )
        covered_ranges = ((start - 1, start), (old_start, old_end), (end, end + 1))
        edges = union_by_name(
            active_windows.select(
                "feed", interval_edges("window", F.col("window") + 1)
            ),
            old_gaps.select("feed", interval_edges("gap_end", "gap_start")),
            *(
                feeds.select("feed", interval_edges(F.lit(lower), F.lit(upper)))
                for lower, upper in covered_ranges
            ),
        )
        # Drop edges with a net change of zero, which would otherwise split an outage in two.
        edges = sum_partial_aggregates(["feed", "at"], edges).filter(
            F.col("change") != 0
        )
        with cached(
            find_interval_gaps(edges, ["feed"]).filter(F.col("gap_end").isNotNull())
        ) as gaps:
            outages = _with_blackouts(gaps, old_gaps).select(
                "feed",
                F.timestamp_seconds(F.col("gap_start") * ACCOUNT_INTERVAL).alias(
                    "started_at"
                ),
                F.timestamp_seconds(F.col("gap_end") * ACCOUNT_INTERVAL).alias(
                    "ended_at"
                ),
                (F.col("gap_end") - F.col("gap_start")).alias("windows"),
                "blackout_windows",
                (F.col("gap_end") == end).alias("ongoing"),
            )
            OUTAGES.replace(
                stored_outages,
                outages.withColumn("hour", to_epoch_hour("ended_at")),
                target,
                batch_id,
            )


def _window_index(ts: str) -> Column:
    return slot(ts, ACCOUNT_INTERVAL)


def _with_blackouts(gaps: DataFrame, old_gaps: DataFrame) -> DataFrame:
    """Add ``blackout_windows``: the difference in cumulative blackout windows between each gap's start and end.

    An old gap's ``stored`` count, minus the old blackouts within it, is the contribution of blackouts that were not
    reloaded. That remainder carries over to the new gap with the same start.
    """
    signed_gaps = union_by_name(
        gaps.withColumn("sign", F.lit(1)), old_gaps.withColumn("sign", F.lit(-1))
    )
    edges = signed_gaps.select("*", interval_edges("gap_end", "gap_start"))
    blackout_length = F.when(
        F.isnull("feed") & (F.col("change") == 1), F.col("gap_end") - F.col("gap_start")
    )
    edges = edges.withColumns(
        {
            "blackout": coalesce_zero(blackout_length),
            "block": F.floor(F.col("at") * ACCOUNT_INTERVAL / DAY),
        }
    )
    blackout_delta = F.sum(F.col("sign") * F.col("change") * F.col("blackout_so_far"))
    return (
        running_sums(edges, ["sign"], ["at"], "blackout")
        .groupBy("feed", "gap_start")
        .agg(
            F.max(F.when(F.col("sign") == 1, F.col("gap_end"))).alias("gap_end"),
            (blackout_delta + coalesce_zero(F.max("stored"))).alias("blackout_windows"),
        )
        .filter(F.col("gap_end").isNotNull())
    )


def feed_outages(spark: SparkSession, target: str) -> DataFrame:
    """Read the stored outages of the monitored feeds."""
    return OUTAGES.read(spark, target).filter(F.col("feed").isNotNull()).drop("hour")


def live_feed_outages(spark: SparkSession, source: str) -> DataFrame:
    """Replay a recorded inbox through :func:`start_feed_outages` and return the detected outages."""
    return feed_outages(spark, replay(spark, source, start_feed_outages))
