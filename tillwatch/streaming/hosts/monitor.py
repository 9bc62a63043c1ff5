"""Current host metrics: five-second means and latest readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import (
    GAUGES,
    HOST_GAUGES,
    unpivot_gauges,
    parse_host_lines,
    samples_of_kind,
)
from tillwatch.operators.windows import HOST_INTERVAL, host_means
from tillwatch.session import cached, run_concurrently
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.snapshots import SnapshotTable
from tillwatch.sources.schemas import MESSAGE_ID
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

HOST_AVERAGE_TABLES = {
    kind: LiveTable(
        f"realtime_{kind}",
        "hostname string, time bigint, "
        + ", ".join(f"{gauge} double" for gauge in gauges),
        key=("hostname", "time"),
        documents=True,
    )
    for kind, gauges in HOST_GAUGES.items()
}
HOST_STATUS = SnapshotTable(
    "host_status",
    "hostname string, gauge string, reading double, sampled_at timestamp, "
    "topic string, partition_id bigint, msg_offset bigint",
)


def read_valid_host_samples(job: LiveJob) -> DataFrame:
    """Read valid host samples with a non-null hostname."""
    return job.events("host", parse_host_lines).filter(F.col("hostname").isNotNull())


def start_host_monitor(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Publish each host's mean CPU, memory, disk and network readings per 5-second window.

    The mixed feed is aggregated once before being split into the four outputs.
    """
    job = LiveJob(spark, settings, "host_monitor", HOST_INTERVAL)

    def publish_batch(means: DataFrame, batch_id: int) -> None:
        with cached(means):
            kinds = [row.kind for row in means.select("kind").distinct().collect()]
            run_concurrently(
                spark,
                lambda kind: job.publish(
                    HOST_AVERAGE_TABLES[kind], samples_of_kind(means, kind), batch_id
                ),
                kinds,
            )

    return job.start(
        host_means(job.in_windows(job.events("host", parse_host_lines))), publish_batch
    )


def start_host_status(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Maintain the latest reading per host and gauge by ``ts``, so a late message never overwrites a newer one."""
    job = LiveJob(spark, settings, "host_status", HOST_INTERVAL)

    def upsert(samples: DataFrame, batch_id: int) -> None:
        readings = unpivot_gauges(
            samples.withColumnRenamed("ts", "sampled_at"),
            "hostname",
            "sampled_at",
            *MESSAGE_ID,
        )
        previous_status = HOST_STATUS.read(
            samples.sparkSession, settings.target, before_batch=batch_id
        )
        latest_reading = F.max(F.struct("sampled_at", *MESSAGE_ID, "reading")).alias(
            "newest"
        )
        status = (
            union_by_name(readings, previous_status)
            .groupBy("hostname", "gauge")
            .agg(latest_reading)
            .select("hostname", "gauge", "newest.*")
        )
        HOST_STATUS.write(status, settings.target, batch_id)

    return job.start(
        read_valid_host_samples(job).select("hostname", "ts", *MESSAGE_ID, *GAUGES),
        upsert,
    )


def host_status(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest stored reading for each host and gauge."""
    return HOST_STATUS.read(spark, target).drop(*MESSAGE_ID)


def published_means(spark: SparkSession, target: str) -> DataFrame:
    """Return the union of the host monitor's four output tables."""
    means_by_kind = (
        table.read(spark, target).withColumn("kind", F.lit(kind))
        for kind, table in HOST_AVERAGE_TABLES.items()
    )
    return union_by_name(*means_by_kind).select("time", "hostname", "kind", *GAUGES)


def live_host_monitor(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_host_monitor` and return the published documents."""
    return published_means(spark, replay(spark, source, start_host_monitor))


def live_host_status(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_host_status` and return the output table."""
    return host_status(spark, replay(spark, source, start_host_status))
