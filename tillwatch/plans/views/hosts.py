"""Samples and five-second means from the archived host feed, as processed by the host monitor."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.messages import (
    GAUGES,
    HOST_GAUGES,
    unpivot_gauges,
    parse_host_lines,
    samples_of_kind,
    filter_well_formed,
)
from tillwatch.operators.windows import HOST_INTERVAL, host_means, with_tumbling_window
from tillwatch.sources.schemas import MESSAGE_ID
from tillwatch.sources.warehouse import read_feed


def host_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return the well-formed host messages, each with its kind and that kind's gauges."""
    samples = filter_well_formed(parse_host_lines(read_feed(spark, source, "host")))
    return samples.select(*MESSAGE_ID, "ts", "hostname", "kind", *GAUGES)


def host_readings(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the host samples to one row per sample and gauge of its kind."""
    return unpivot_gauges(
        host_samples(spark, source), *MESSAGE_ID, "ts", "hostname", "kind"
    )


def _read_host_means(spark: SparkSession, source: str, kind: str) -> DataFrame:
    means = samples_of_kind(
        host_means(with_tumbling_window(host_samples(spark, source), HOST_INTERVAL)),
        kind,
    )
    return means.select("hostname", "time", *HOST_GAUGES[kind])


def cpu_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each host's mean CPU load per 5-second window."""
    return _read_host_means(spark, source, "cpu")


def memory_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each host's mean free and used memory per 5-second window. The percentage is averaged, not recomputed."""
    return _read_host_means(spark, source, "memory")


def disk_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each host's mean disk transfer rates per 5-second window."""
    return _read_host_means(spark, source, "diskio")


def network_means(spark: SparkSession, source: str) -> DataFrame:
    """Return each host's mean network rates per 5-second window, across all of its interfaces."""
    return _read_host_means(spark, source, "netio")
