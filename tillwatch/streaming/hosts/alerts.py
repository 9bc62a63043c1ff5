"""Alerts for hosts that are overloaded or have stopped reporting."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import seconds_between, add_seconds, slot, utc_day_key
from tillwatch.operators.frames import scalar_aggregate, union_by_name
from tillwatch.operators.messages import unpivot_gauges
from tillwatch.operators.stretches import interval_edges, stitch, find_interval_gaps
from tillwatch.operators.windows import HOST_INTERVAL, with_tumbling_window
from tillwatch.session import cached, run_concurrently
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.snapshots import SnapshotTable
from tillwatch.streaming.hosts.monitor import read_valid_host_samples
from tillwatch.streaming.rebuilding import (
    IncrementalSessionizer,
    to_epoch_hour,
    get_interval_bucket,
    get_nearby_buckets,
)
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

ALERT_INTERVAL = 30

OVERLOAD_GAUGES = ("cpuPercent", "memoryPercent")
OVERLOAD_PERCENT = 90
MIN_OVERLOADED_WINDOWS = 3
SILENCE_SECONDS = 60

SERIES = ("hostname", "gauge")

HIGH_LOAD_WINDOWS = LiveTable(
    "high_load_windows",
    "hostname string, gauge string, ts timestamp, mean double",
    key=(*SERIES, "ts"),
    period="hour",
)
OVERLOAD_PIECES = LiveTable(
    "overload_pieces",
    "hostname string, gauge string, first_at timestamp, last_at timestamp, windows bigint, peak_mean double",
    key=(*SERIES, "first_at"),
    period="shelf",
)
OVERLOAD_ALERTS = LiveTable(
    "overload_alerts",
    "hostname string, gauge string, started_at timestamp, ended_at timestamp, windows bigint, peak_mean double",
    key=(*SERIES, "started_at"),
)
KNOWN_HOSTS = SnapshotTable(
    "known_hosts", "hostname string, first_seen timestamp, last_seen timestamp"
)
SILENCES = LiveTable(
    "host_silences",
    "hostname string, last_seen timestamp, back_at timestamp, silent_seconds double",
    key=("hostname", "last_seen"),
)
ENDED_SILENCES = replace(SILENCES, name="ended_silences", period="shelf")


def _merge_overload_runs(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy(*SERIES, "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("windows").alias("windows"),
        F.max("peak_mean").alias("peak_mean"),
    )


def overload_pieces(windows: DataFrame) -> DataFrame:
    """Merge consecutive windows (starting at ``ts``) whose ``mean`` meets the overload threshold, within each hour."""
    overloaded = windows.filter(
        F.round("mean", 6) >= OVERLOAD_PERCENT
    ).withColumnRenamed("mean", "peak_mean")
    interval_columns = {
        "first_at": F.col("ts"),
        "last_at": add_seconds("ts", HOST_INTERVAL),
        "windows": F.lit(1),
    }
    runs = _merge_overload_runs(
        stitch(overloaded.withColumns(interval_columns), [*SERIES, "hour"], pause=0)
    )
    return runs.withColumnsRenamed({"started_at": "first_at", "ended_at": "last_at"})


OVERLOAD_KEEPER = IncrementalSessionizer(
    HIGH_LOAD_WINDOWS,
    OVERLOAD_PIECES,
    OVERLOAD_ALERTS,
    keys=SERIES,
    cut=overload_pieces,
    stitch=partial(stitch, keys=SERIES, pause=0),
    sum_up=lambda sessionized: _merge_overload_runs(sessionized).filter(
        F.col("windows") >= MIN_OVERLOADED_WINDOWS
    ),
)


def start_overload_alerts(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Raise one alert for each interval in which a host's CPU or memory usage stays at or above 90%.

    A late sample changes its window's mean, so it may extend, merge, split or retract an alert. Only
    windows with a reading near or above the threshold can be overloaded, so only those are stored.
    """
    job = LiveJob(spark, settings, "overload_alerts", ALERT_INTERVAL)
    readings = unpivot_gauges(
        read_valid_host_samples(job), "hostname", "ts", gauges=OVERLOAD_GAUGES
    )
    windows = (
        with_tumbling_window(readings, HOST_INTERVAL, lateness=settings.lateness)
        .groupBy("window", "hostname", "gauge")
        .agg(F.avg("reading").alias("mean"), F.max("reading").alias("highest"))
        .filter(F.col("highest") > OVERLOAD_PERCENT - 1)
        .withColumn("ts", F.col("window.start"))
    )
    return job.start(windows, partial(OVERLOAD_KEEPER.advance, settings.target))


def _aggregate_activity_ranges(
    activity: DataFrame, *group_columns: Column
) -> DataFrame:
    return activity.groupBy("hostname", *group_columns).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def find_remaining_silences(
    activity_ranges: DataFrame, silences: DataFrame, feed_end: Column
) -> DataFrame:
    """Find gaps over ``SILENCE_SECONDS`` between and after host activity ranges, after subtracting known silences.

    Silences are partitioned by end day; an open silence extends to ``feed_end``.
    """
    edges = union_by_name(
        activity_ranges.select("hostname", interval_edges("first_seen", "last_seen")),
        silences.filter(F.col("back_at").isNotNull()).select(
            "hostname", interval_edges("back_at", "last_seen")
        ),
    )
    return (
        find_interval_gaps(edges, ["hostname"])
        .toDF("hostname", "last_seen", "back_at")
        .withColumn("until", F.coalesce("back_at", feed_end))
        .withColumns(
            {
                "silent_seconds": seconds_between("last_seen", "until"),
                "day": utc_day_key("until"),
            }
        )
        .filter(F.col("silent_seconds") > SILENCE_SECONDS)
    )


def advance_silences(target: str, samples: DataFrame, batch_id: int) -> None:
    """Shorten, split or close silences using a batch's samples, and extend open silences to the latest sample.

    Samples are not stored. A host was active from its first sample to its last except during its stored silences,
    so an incoming sample only needs to be compared with the silences near its own hour.
    """
    spark = samples.sparkSession
    activity = samples.withColumns(
        {"first_seen": F.col("ts"), "last_seen": F.col("ts")}
    )
    with cached(
        _aggregate_activity_ranges(activity, slot("ts", SILENCE_SECONDS).alias("cell"))
    ) as batch_ranges:
        known_hosts = KNOWN_HOSTS.read(spark, target, before_batch=batch_id)
        updated_hosts = KNOWN_HOSTS.write(
            _aggregate_activity_ranges(union_by_name(batch_ranges, known_hosts)),
            target,
            batch_id,
        )
        hours = [
            row[0]
            for row in batch_ranges.select(to_epoch_hour("first_seen"))
            .distinct()
            .collect()
        ]
        nearby_silences = ENDED_SILENCES.recall(
            spark, target, get_nearby_buckets(hours), batch_id
        )

        old_silences = find_remaining_silences(
            known_hosts,
            nearby_silences,
            scalar_aggregate(known_hosts, F.max("last_seen")),
        )
        with cached(
            find_remaining_silences(
                union_by_name(batch_ranges, known_hosts),
                nearby_silences,
                scalar_aggregate(updated_hosts, F.max("last_seen")),
            )
        ) as new_silences:
            ended_silences = new_silences.filter(
                F.col("back_at").isNotNull()
            ).withColumn("shelf", get_interval_bucket("last_seen", "back_at"))
            changes = {
                SILENCES: (old_silences, new_silences),
                ENDED_SILENCES: (nearby_silences, ended_silences),
            }
            run_concurrently(
                spark,
                lambda table: table.replace(*changes[table], target, batch_id),
                changes,
            )


def start_host_silences(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Detect hosts that stop reporting for over a minute, and close each silence when reporting resumes."""
    job = LiveJob(spark, settings, "host_silences", ALERT_INTERVAL)
    return job.start(
        read_valid_host_samples(job).select("hostname", "ts"),
        partial(advance_silences, settings.target),
    )


def live_host_overload_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_overload_alerts` and return the output table."""
    return OVERLOAD_ALERTS.read(
        spark, replay(spark, source, start_overload_alerts)
    ).drop("day")


def live_host_silences(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_host_silences` and return the output table."""
    return SILENCES.read(spark, replay(spark, source, start_host_silences)).drop("day")
