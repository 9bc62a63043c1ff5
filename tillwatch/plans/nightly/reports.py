"""Nightly reports on the previous day's sales, best sellers, active users and registrations.

Each ``publish_*`` job reads only the day before its run date, writes one document and returns its row.
A day without data gets a zero-filled document so that dashboards can distinguish it from a failed job.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import day_key, to_day_key
from tillwatch.operators.accounts import daily_active_users, daily_registrations
from tillwatch.operators.frames import date_range
from tillwatch.operators.orders import matched_orders, order_counts, revenues
from tillwatch.operators.ranking import (
    TOP_THREE_SCHEMA,
    pad_ranking,
    top_three_from_maps,
    top_three_to_maps,
    pivot_top_three,
    product_sales,
    top_products,
)
from tillwatch.sinks.reports import DailyReport
from tillwatch.sinks.scratch import materialize, new_scratch_path
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sources.warehouse import read_table, scan_day

# Default run date for the trial runs below. Scheduled runs pass their own.
SAMPLE_RUN_DATE = dt.date(2024, 3, 14)

SALES = DailyReport(
    "order_count",
    "order_date bigint, total_orders bigint, pc_count bigint, ios_count bigint, android_count bigint, "
    "money_sum double, pc_money double, ios_money double, android_money double",
    day_column="order_date",
)
TOP_PRODUCTS = DailyReport("topn_products", TOP_THREE_SCHEMA, day_column="date")
ACTIVE_USERS = DailyReport("login", "date bigint, dau bigint", day_column="date")
REGISTRATIONS = DailyReport("reg", "date bigint, regCnt bigint", day_column="date")

TOP_THREE_ID_KEY = "product_id"


def day_before(run_date: dt.date) -> dt.date:
    return run_date - dt.timedelta(days=1)


def fill_missing_days(days: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join ``metrics`` onto ``days``, fill nulls with zero and convert ``day`` to the ``date`` key."""
    filled = days.join(metrics, "day", "left").fillna(0)
    return filled.withColumn("day", day_key("day")).withColumnRenamed("day", "date")


def daily_sales(
    lines: DataFrame, headers: DataFrame, products: DataFrame, days: DataFrame
) -> DataFrame:
    """Aggregate order counts and revenue per platform for each day in ``days``, in one pass over the lines."""
    orders = matched_orders(lines, headers, products)
    return fill_missing_days(
        days, orders.groupBy("day").agg(*order_counts(), *revenues())
    )


def daily_top_three(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Return the three best-selling products for each day in ``days``."""
    padded = pad_ranking(top_products(product_sales(lines), ["day"]), days)
    return pivot_top_three(padded.withColumn("date", day_key("day")), ["date"])


def publish_sales_report(
    spark: SparkSession,
    run_date: dt.date,
    source: str,
    target: str,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Publish yesterday's order counts and revenue, in total and per client platform."""
    day = day_before(run_date)
    lines, headers = (
        scan_day(spark, source, table, day)
        for table in ("order_lines", "order_headers")
    )
    report = daily_sales(
        lines,
        headers,
        read_table(spark, source, "products"),
        date_range(spark, day, day),
    )
    SALES.publish(report.withColumnRenamed("date", "order_date"), target, index)
    return SALES.read(spark, target, to_day_key(day))


def publish_top_products(
    spark: SparkSession,
    run_date: dt.date,
    source: str,
    target: str,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Publish yesterday's three best sellers."""
    day = day_before(run_date)
    top_three = daily_top_three(
        scan_day(spark, source, "order_lines", day), date_range(spark, day, day)
    )
    TOP_PRODUCTS.publish(
        top_three.select("date", *top_three_to_maps(TOP_THREE_ID_KEY)), target, index
    )
    return TOP_PRODUCTS.read(spark, target, to_day_key(day)).select(
        "date", *top_three_from_maps(TOP_THREE_ID_KEY)
    )


def publish_active_users(
    spark: SparkSession,
    run_date: dt.date,
    source: str,
    target: str,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Publish yesterday's daily active users; the returned row also counts distinct user names."""
    day = day_before(run_date)
    metrics = daily_active_users(
        scan_day(spark, source, "logins", day, extra_columns=True)
    )
    report = materialize(fill_missing_days(date_range(spark, day, day), metrics))
    ACTIVE_USERS.publish(report, target, index)
    return report


def publish_registrations(
    spark: SparkSession,
    run_date: dt.date,
    source: str,
    target: str,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Publish yesterday's registration count."""
    day = day_before(run_date)
    metrics = daily_registrations(scan_day(spark, source, "registrations", day))
    REGISTRATIONS.publish(
        fill_missing_days(date_range(spark, day, day), metrics), target, index
    )
    return REGISTRATIONS.read(spark, target, to_day_key(day))


def yesterday_sales_report(
    spark: SparkSession, source: str, run_date: dt.date = SAMPLE_RUN_DATE
) -> DataFrame:
    """Run :func:`publish_sales_report` as a trial, writing to a new scratch path."""
    return publish_sales_report(
        spark, run_date, source, new_scratch_path(spark, "reports")
    )


def yesterday_top_products(
    spark: SparkSession, source: str, run_date: dt.date = SAMPLE_RUN_DATE
) -> DataFrame:
    """Run :func:`publish_top_products` as a trial, writing to a new scratch path."""
    return publish_top_products(
        spark, run_date, source, new_scratch_path(spark, "reports")
    )


def yesterday_active_users(
    spark: SparkSession, source: str, run_date: dt.date = SAMPLE_RUN_DATE
) -> DataFrame:
    """Run :func:`publish_active_users` as a trial, writing to a new scratch path."""
    return publish_active_users(
        spark, run_date, source, new_scratch_path(spark, "reports")
    )


def yesterday_registrations(
    spark: SparkSession, source: str, run_date: dt.date = SAMPLE_RUN_DATE
) -> DataFrame:
    """Run :func:`publish_registrations` as a trial, writing to a new scratch path."""
    return publish_registrations(
        spark, run_date, source, new_scratch_path(spark, "reports")
    )
