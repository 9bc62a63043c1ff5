"""Capacity analysis of host CPU load against shop traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import HOUR, window_start
from tillwatch.operators.messages import (
    parse_host_lines,
    samples_of_kind,
    filter_well_formed,
)
from tillwatch.operators.windows import sum_partial_aggregates
from tillwatch.sources.warehouse import read_feed

MIN_POINTS = 3


def _hourly_host_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return hourly mean and peak CPU per non-null hostname, joined with the order and login message counts."""
    hour = window_start("ts", HOUR).alias("hour_start")
    samples = samples_of_kind(
        filter_well_formed(parse_host_lines(read_feed(spark, source, "host"))), "cpu"
    )
    cpu_load = (
        samples.filter(F.col("hostname").isNotNull())
        .groupBy("hostname", hour)
        .agg(
            F.avg("cpuPercent").alias("mean_cpu"), F.max("cpuPercent").alias("peak_cpu")
        )
    )
    traffic = sum_partial_aggregates(
        ["hour_start"],
        read_feed(spark, source, "order").select(hour, F.lit(1).alias("order_traffic")),
        read_feed(spark, source, "login").select(hour, F.lit(1).alias("login_traffic")),
    )
    return cpu_load.join(traffic, "hour_start", "left").fillna(
        0, ["order_traffic", "login_traffic"]
    )


def cluster_load_vs_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Return the cluster's CPU load, busiest host and traffic per hour. Hosts are weighted equally."""
    return (
        _hourly_host_metrics(spark, source)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("hosts"),
            F.avg("mean_cpu").alias("cluster_cpu"),
            F.max("peak_cpu").alias("peak_cpu"),
            F.min_by("hostname", F.struct(-F.col("peak_cpu"), "hostname")).alias(
                "peak_host"
            ),
            F.max("order_traffic").alias("order_traffic"),
            F.max("login_traffic").alias("login_traffic"),
        )
    )


def host_cpu_traffic_model(spark: SparkSession, source: str) -> DataFrame:
    """Regress each host's hourly CPU load on traffic by least squares, and predict it at twice the peak traffic."""
    hourly = _hourly_host_metrics(spark, source).withColumn(
        "traffic", F.col("order_traffic") + F.col("login_traffic")
    )
    models = hourly.groupBy("hostname").agg(
        F.count("*").alias("points"),
        F.regr_slope("mean_cpu", "traffic").alias("slope"),
        F.regr_intercept("mean_cpu", "traffic").alias("intercept"),
        F.min("traffic").alias("trough"),
        F.max("traffic").alias("peak"),
    )
    prediction = F.col("intercept") + F.col("slope") * 2 * F.col("peak")
    return models.filter(
        (F.col("points") >= MIN_POINTS) & (F.col("trough") < F.col("peak"))
    ).select(
        "hostname",
        "points",
        "slope",
        "intercept",
        prediction.alias("cpu_at_double_peak"),
    )
