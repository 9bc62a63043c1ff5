"""Streaming daily active users (DAU). Users already seen are tracked in partitioned state, keyed by day."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import (
    DAY,
    MINUTE,
    day_key,
    parse_dashed_day,
    add_seconds,
    utc_date,
)
from tillwatch.functions.shop import platform, user_sketch
from tillwatch.operators.messages import parse_logins, successful
from tillwatch.operators.windows import (
    ACCOUNT_INTERVAL,
    sum_partial_aggregates,
    with_daily_window,
    partial_distinct_count,
    deduplicate_stream,
    with_window_labels,
    share_via_shuffle,
)
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

MARKET_ZONES = ("Asia/Shanghai", "America/New_York")

# How long after the end of its log date a login still counts as on time.
GRACE_PERIOD_SECONDS = 10 * MINUTE

DAU = LiveTable("today_dau", "time bigint, dau bigint", documents=True)
MARKET_DAU = LiveTable(
    "market_dau",
    "time_zone string, date bigint, dau bigint, logins bigint",
    key=("time_zone",),
)
ESTIMATED_DAU = LiveTable(
    "estimated_dau",
    "date bigint, platform string, logins bigint, dau bigint",
    key=("platform",),
)
LOG_TIME_DAU = LiveTable(
    "log_time_dau",
    "date bigint, dau bigint, late_logins bigint, missed_users bigint",
    whole_days=True,
)
LATE_LOGINS = LiveTable(
    "late_logins",
    "topic string, partition_id bigint, msg_offset bigint, ts timestamp, user_name string, msg_value string",
)


def _read_successful_logins(job: LiveJob) -> DataFrame:
    return successful(job.events("login", parse_logins))


def start_dau(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Every 10 seconds, publish the exact running DAU for each day that has new users.

    In wall-clock mode, idle intervals republish the current count.
    """
    job = LiveJob(spark, settings, "dau", ACCOUNT_INTERVAL)
    logins = job.in_days(job.with_ticks(_read_successful_logins(job)))
    # Heartbeat ticks have no user, so their timestamp serves as the deduplication key.
    logins = logins.withColumn(
        "tick", F.when(F.isnull("user_name"), F.unix_micros("ts"))
    )
    deduplicated_logins = deduplicate_stream(logins, "window", "user_name", "tick")
    counts = deduplicated_logins.groupBy("window").agg(
        F.count("user_name").alias("dau")
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        job.publish(DAU, batch.withColumn("time", job.now()), batch_id)

    return job.start(with_window_labels(counts), publish_batch)


def start_market_dau(
    spark: SparkSession, settings: LiveSettings, zones: Sequence[str] = MARKET_ZONES
) -> StreamingQuery:
    """Count daily users and logins for each market, using its local midnight as the day boundary."""
    job = LiveJob(spark, settings, "market_dau", ACCOUNT_INTERVAL)
    logins_by_zone = _read_successful_logins(job).withColumn(
        "time_zone", F.explode(F.lit(list(zones)))
    )
    keys = ["window", "time_zone"]
    logins = share_via_shuffle(
        with_daily_window(logins_by_zone, F.col("time_zone"), settings.lateness),
        *keys,
        "user_name"
    )
    counts = sum_partial_aggregates(
        keys,
        partial_distinct_count(logins, keys, "user_name", "dau"),
        logins.select(*keys, F.lit(1).alias("logins")),
    )
    return job.start_publishing(with_window_labels(counts), MARKET_DAU)


def start_estimated_dau(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Estimate DAU, overall and per platform, using four fixed-size HyperLogLog sketches per day."""
    job = LiveJob(spark, settings, "estimated_dau", ACCOUNT_INTERVAL)
    logins = job.in_days(_read_successful_logins(job)).withColumn(
        "platform", F.explode(F.array(platform(), F.lit("all")))
    )
    counts = logins.groupBy("window", "platform").agg(
        F.count("*").alias("logins"), F.hll_sketch_estimate(user_sketch()).alias("dau")
    )
    return job.start_publishing(with_window_labels(counts), ESTIMATED_DAU)


def with_log_day(logins: DataFrame) -> DataFrame:
    """Add ``date`` and ``day`` from the log line, falling back to the UTC date of ``ts``, and an ``is_late`` flag."""
    log_date = F.coalesce(parse_dashed_day(F.col("written_date")), utc_date("ts"))
    late_cutoff = (F.unix_date("date").cast("long") + 1) * DAY + GRACE_PERIOD_SECONDS
    return logins.withColumn("date", log_date).withColumns(
        {"day": day_key("date"), "is_late": F.unix_seconds("ts") >= late_cutoff}
    )


def start_dau_by_log_time(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Count DAU by log date, along with the users missed because all their logins arrived late.

    The late flag depends only on the record itself, so counts are independent of processing order. If
    ``settings.lateness`` is set, a log date's deduplication and aggregation state are evicted together. Records for
    evicted dates, or dated far enough ahead to close the current day's window, are then dropped and reported.
    """
    job = LiveJob(spark, settings, "dau_by_log_time", ACCOUNT_INTERVAL)
    day_start = F.timestamp_seconds(F.unix_date("date").cast("long") * DAY)
    clamped_ts = F.greatest(day_start, F.least("ts", add_seconds(day_start, DAY - 1)))
    logins = with_log_day(_read_successful_logins(job))
    watermark_delay = None
    if settings.lateness is not None:
        is_future_dated = day_start > add_seconds("ts", DAY)
        logins = logins.observe(
            "written_ahead", F.count_if(is_future_dated).alias("too_early")
        ).filter(~is_future_dated)
        watermark_delay = settings.lateness + dt.timedelta(
            seconds=DAY + GRACE_PERIOD_SECONDS
        )
    logins = with_daily_window(
        logins.withColumn("ts", clamped_ts), lateness=watermark_delay
    )
    logins = share_via_shuffle(logins, "window", "user_name", "is_late")

    # Every login counts its user towards "seen"; on-time logins also count the user towards "dau".
    metric_names = F.when(F.col("is_late"), F.lit(["seen"])).otherwise(
        F.lit(["seen", "dau"])
    )
    users = deduplicate_stream(
        logins.withColumn("tally", F.explode(metric_names)),
        "window",
        "user_name",
        "tally",
    )
    counts = sum_partial_aggregates(
        ["window"],
        users.select(
            "window",
            *(
                (F.col("tally") == name).cast("int").alias(name)
                for name in ("seen", "dau")
            )
        ),
        logins.select("window", F.col("is_late").cast("int").alias("late_logins")),
    )
    return job.start_publishing(
        with_window_labels(counts).withColumn(
            "missed_users", F.col("seen") - F.col("dau")
        ),
        LOG_TIME_DAU,
    )


def start_late_logins(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Write logins that arrived after the grace period to a side output partitioned by log date."""
    job = LiveJob(spark, settings, "late_logins", MINUTE)
    return job.start_publishing(
        with_log_day(_read_successful_logins(job)).filter("is_late"), LATE_LOGINS
    )


def latest_dau(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest published DAU for each day. Counts never decrease, so the maximum is the latest."""
    return (
        DAU.read(spark, target)
        .groupBy(F.col("day").alias("date"))
        .agg(F.max("dau").alias("dau"))
    )


def live_dau(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_dau` and return the final DAU for each day."""
    return latest_dau(spark, replay(spark, source, start_dau))


def live_dau_local_midnight(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_market_dau` and return its output."""
    return MARKET_DAU.read(spark, replay(spark, source, start_market_dau)).drop("day")


def approx_live_dau(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_estimated_dau` and return its output."""
    return ESTIMATED_DAU.read(spark, replay(spark, source, start_estimated_dau)).drop(
        "day"
    )


def live_dau_by_log_time(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_dau_by_log_time` and return its output. Also writes late logins."""
    return LOG_TIME_DAU.read(
        spark, replay(spark, source, start_dau_by_log_time, start_late_logins)
    ).drop("day")
