"""Traffic anomaly detection: unusual hourly volumes and bot accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import HOUR, slot, utc_day_key
from tillwatch.operators.frames import union_by_name, with_trailing_median
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import (
    parse_logins,
    parse_orders,
    successful,
    filter_well_formed,
)
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_feed


def hourly_traffic_anomalies(
    spark: SparkSession, source: str, factor: float = 2.0
) -> DataFrame:
    """Compare hourly order line and login counts with the median for the same hour over the previous week.

    An hour is ``high`` or ``low`` if it deviates by a ratio greater than ``factor``. Hours without traffic are
    also classified, since an outage produces no events.
    """
    events = union_by_name(
        filter_well_formed(parse_orders(read_feed(spark, source, "order"))).withColumn(
            "metric", F.lit("order_lines")
        ),
        successful(parse_logins(read_feed(spark, source, "login"))).withColumn(
            "metric", F.lit("logins")
        ),
    )
    hourly_counts = events.groupBy(
        "metric", slot("ts", HOUR).alias("busy_hour")
    ).count()
    fill_until = F.coalesce(
        F.lead("busy_hour").over(Window.partitionBy("metric").orderBy("busy_hour")) - 1,
        "busy_hour",
    )
    filled_counts = (
        hourly_counts.withColumn("until", fill_until)
        .withColumn("hour", F.explode(F.sequence("busy_hour", "until")))
        .withColumn(
            "observed",
            F.when(F.col("hour") == F.col("busy_hour"), F.col("count")).otherwise(0),
        )
    )

    same_hour_window = Window.partitionBy("metric", F.pmod("hour", F.lit(24))).orderBy(
        "hour"
    )
    anomaly_status = (
        F.when(F.isnull("expected"), "unknown")
        .when(F.col("observed") > F.col("expected") * factor, "high")
        .when(F.col("observed") < F.col("expected") / factor, "low")
        .otherwise("normal")
    )
    with_baseline = with_trailing_median(filled_counts, "observed", same_hour_window)
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR)
    return with_baseline.select(
        "metric",
        hour_start.alias("hour_start"),
        "observed",
        "expected",
        anomaly_status.alias("verdict"),
    )


def robot_accounts(spark: SparkSession, source: str, min_hours: int = 20) -> DataFrame:
    """Find accounts active in at least ``min_hours`` hours of a day, with their share of that day's login feed.

    These are probes, scripts and shared logins. They inflate login traffic and their sessions never end.
    """
    events = filter_well_formed(parse_logins(read_feed(spark, source, "login")))
    hour_bit = F.pow(2, F.pmod(slot("ts", HOUR), F.lit(24))).cast("int")
    accounts = materialize(
        events.groupBy(utc_day_key("ts").alias("date"), "user_name").agg(
            F.bit_count(F.bit_or(hour_bit)).cast("long").alias("active_hours"),
            F.count("*").alias("messages"),
        )
    )
    daily_totals = accounts.groupBy("date").agg(F.sum("messages").alias("day_messages"))
    bots = lookup_join(
        accounts.filter(F.col("active_hours") >= min_hours), daily_totals, ["date"]
    )
    return bots.select(
        *accounts.columns,
        (F.col("messages") / F.col("day_messages")).alias("day_share")
    )
