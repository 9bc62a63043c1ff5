"""The five streaming jobs behind the live dashboard, run together on processing (wall-clock) time."""

import datetime as dt
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.windows import sum_partial_aggregates
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.streaming.accounts.active_users import DAU, latest_dau, start_dau
from tillwatch.streaming.accounts.signups import REGISTRATIONS, start_registrations
from tillwatch.streaming.hosts.monitor import HOST_AVERAGE_TABLES, start_host_monitor
from tillwatch.streaming.orders.best_sellers import (
    TOP_N_DOCUMENTS,
    latest_podiums,
    start_top_products,
)
from tillwatch.streaming.orders.totals import ORDER_TOTALS, start_order_totals
from tillwatch.streaming.runner import LiveSettings, replay, run

SHOP_JOBS = (start_order_totals, start_top_products, start_dau, start_registrations)
SHOP_TABLES = (ORDER_TOTALS, TOP_N_DOCUMENTS, DAU, REGISTRATIONS)
DASHBOARD_JOBS = (*SHOP_JOBS, start_host_monitor)
DASHBOARD_TABLES = (*SHOP_TABLES, *HOST_AVERAGE_TABLES.values())

# How far the system clock can move backwards before a batch is treated as late.
CLOCK_TOLERANCE = dt.timedelta(minutes=10)


def run_dashboard_by_wall_clock(spark: SparkSession, settings: LiveSettings) -> Counter:
    """Run the dashboard jobs from the latest offsets, windowing messages by processing time.

    Messages are never late in processing time, so state for closed windows and days is evicted without data loss
    and the jobs can run indefinitely. Idle intervals also publish, which distinguishes no traffic from a failed
    job. An existing consumer resumes from its checkpoint.
    """
    subscription = replace(settings.subscription, start="latest")
    subscription.require_topics_per_feed()
    wall_clock_settings = replace(
        settings, subscription=subscription, wall_clock=True, lateness=CLOCK_TOLERANCE
    )
    return run(spark, wall_clock_settings, *DASHBOARD_JOBS)


def dashboard_documents(spark: SparkSession, target: str) -> DataFrame:
    """Return every current dashboard ``document`` as JSON, with its ``metric`` name and ``day`` partition."""

    def read_documents(table: LiveTable) -> DataFrame:
        document = F.to_json(F.struct(*table.columns))
        return table.read(spark, target).select(
            F.lit(table.name).alias("metric"), "day", document.alias("document")
        )

    return union_by_name(*map(read_documents, DASHBOARD_TABLES))


def daily_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Aggregate stored documents into daily active users, registrations, orders, revenue and top products."""
    revenue = F.col("money_sum").cast("decimal(28, 2)")
    totals = sum_partial_aggregates(
        ["date"],
        latest_dau(spark, target),
        REGISTRATIONS.read(spark, target).select("date", "regCnt"),
        ORDER_TOTALS.read(spark, target).select(
            F.col("day").alias("date"), "order_count", revenue
        ),
    )
    metrics = (
        totals.join(latest_podiums(spark, target), "date", "full").fillna(0).fillna("")
    )
    return metrics.withColumn("money_sum", F.col("money_sum").cast("double"))


def registration_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through the registrations job and return the stored dashboard documents."""
    return dashboard_documents(spark, replay(spark, source, start_registrations))
