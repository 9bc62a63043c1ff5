"""Hourly and daily statistics of the host gauges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import HOUR, window_start, utc_day_key
from tillwatch.operators.messages import (
    unpivot_gauges,
    parse_host_lines,
    filter_well_formed,
)
from tillwatch.operators.running import distribution, percentile
from tillwatch.sinks.scratch import new_scratch_path
from tillwatch.sinks.tables import read_partitions, replace_partitions
from tillwatch.sources.warehouse import read_feed, table_path

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def host_hourly_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Roll up raw samples into exact hourly statistics per host and gauge, for long-term storage.

    The table is partitioned by day, and a rerun overwrites the partitions it covers. Returns the stored table.
    """
    samples = filter_well_formed(parse_host_lines(read_feed(spark, source, "host")))
    readings = unpivot_gauges(
        samples.withColumn("hour_start", window_start("ts", HOUR)),
        "hostname",
        "hour_start",
    )
    group_keys = ["hostname", "hour_start", "gauge"]
    hourly = (
        distribution(readings, group_keys, "reading")
        .groupBy(group_keys)
        .agg(
            F.sum("copies").alias("readings"),
            (F.sum(F.col("reading") * F.col("copies")) / F.sum("copies")).alias(
                "mean_value"
            ),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            percentile("reading", 95).alias("p95_value"),
            utc_day_key("hour_start").alias("day"),
        )
    )
    path = table_path(target or new_scratch_path(spark, "warehouse"), "host_hourly")
    replace_partitions(hourly, path, "day")
    return read_partitions(spark, path, hourly.schema).drop("day")


def approx_host_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the daily cluster-wide median, 95th and 99th percentiles of every gauge in bounded memory."""
    samples = filter_well_formed(
        parse_host_lines(read_feed(spark, source, "host"))
    ).withColumn("date", utc_day_key("ts"))
    percents = (50, 95, 99)
    estimates = F.percentile_approx(
        "reading", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        unpivot_gauges(samples, "date")
        .groupBy("date", "gauge")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
        )
    )
