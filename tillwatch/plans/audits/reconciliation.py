"""Reconciliation of each day's live metrics against its nightly report.

The feeds and the warehouse record the same events, but differ in their missing records and counting rules.
Both audits read the warehouse only for the date range that the feeds cover.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key, slot, utc_date
from tillwatch.functions.shop import sum_money, total
from tillwatch.operators.accounts import daily_registrations, filter_info_rows
from tillwatch.operators.frames import filter_valid_days, union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import (
    parse_logins,
    parse_orders,
    parse_registrations,
    successful,
    filter_well_formed,
)
from tillwatch.operators.orders import matched_orders, price_list
from tillwatch.operators.windows import ORDER_INTERVAL, sum_partial_aggregates
from tillwatch.sources.warehouse import read_feed, read_table, scan_days


def reconcile_live_daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Compare live and nightly order counts and revenue per day, and count the unmatched orders on each side.

    ``window_orders`` equals the sum over the 30-second documents, which count an order once per window it appears in.
    """
    feed = read_feed(spark, source, "order")
    products = read_table(spark, source, "products")
    date_range = _feed_date_range(feed)
    lines, headers = (
        scan_days(spark, source, table, *date_range)
        for table in ("order_lines", "order_headers")
    )

    live_orders = (
        lookup_join(
            filter_well_formed(parse_orders(feed)),
            price_list(products),
            ["product_id"],
            "left",
        )
        .groupBy(
            "order_id",
            utc_date("ts").alias("day"),
            slot("ts", ORDER_INTERVAL).alias("slot"),
        )
        .agg(F.sum("price").alias("live_money"))
        .select("order_id", "day", F.lit(1).alias("live"), "live_money")
    )
    daily_orders = matched_orders(lines, headers, products).select(
        "order_id",
        "day",
        F.lit(1).alias("daily"),
        (F.col("money") * F.col("header_rows")).alias("daily_money"),
    )
    comparison = (
        sum_partial_aggregates(["order_id", "day"], live_orders, daily_orders)
        .groupBy(day_key("day").alias("date"))
        .agg(
            F.sum("live").alias("window_orders"),
            F.count_if(F.col("live") > 0).alias("live_orders"),
            F.sum("daily").alias("daily_orders"),
            *_unmatched_counts(F.col("live") > 0, F.col("daily") > 0),
            sum_money("live_money").alias("live_money"),
            sum_money("daily_money").alias("daily_money"),
        )
    )
    return comparison.filter(F.col("live_orders") > 0)


def reconcile_live_daily_users(spark: SparkSession, source: str) -> DataFrame:
    """Compare live and nightly active users and registrations per day, and count the unmatched users on each side."""
    login_feed = read_feed(spark, source, "login")
    signup_feed = read_feed(spark, source, "registration")
    date_range = _feed_date_range(union_by_name(login_feed, signup_feed))
    logins = scan_days(spark, source, "logins", *date_range, extra_columns=True)
    registrations = scan_days(spark, source, "registrations", *date_range)
    day = utc_date("ts").alias("day")

    live_logins = successful(parse_logins(login_feed)).select(
        "user_name", day, F.lit(1).alias("live")
    )
    daily_logins = filter_valid_days(
        filter_info_rows(logins).distinct().select("user_name", "login_date"),
        "login_date",
    )
    users = sum_partial_aggregates(
        ["user_name", "day"],
        live_logins,
        daily_logins.select("user_name", "day", F.lit(1).alias("daily")),
    )
    is_live = F.col("live") > 0
    is_daily = (F.col("daily") > 0) & F.col("user_name").isNotNull()
    activity = users.groupBy("day").agg(
        F.count_if(is_live).alias("live_dau"),
        total("daily").alias("daily_dau"),
        F.count_if(is_daily).alias("daily_users"),
        *_unmatched_counts(is_live, is_daily),
    )

    comparison = sum_partial_aggregates(
        ["day"],
        activity,
        successful(parse_registrations(signup_feed)).select(
            day, F.lit(1).alias("live_registrations")
        ),
        daily_registrations(registrations).withColumnRenamed(
            "regCnt", "daily_registrations"
        ),
    )
    days_with_live_data = comparison.filter(
        (F.col("live_dau") > 0) | (F.col("live_registrations") > 0)
    )
    return days_with_live_data.withColumn("day", day_key("day")).withColumnRenamed(
        "day", "date"
    )


def _feed_date_range(feed: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    return tuple(feed.agg(utc_date(F.min("ts")), utc_date(F.max("ts"))).first())


def _unmatched_counts(is_live: Column, is_daily: Column) -> list[Column]:
    return [
        F.count_if(is_live & ~is_daily).alias("only_live"),
        F.count_if(is_daily & ~is_live).alias("only_daily"),
    ]
