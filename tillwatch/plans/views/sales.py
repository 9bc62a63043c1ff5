"""Intermediate datasets from the order tables to the sales and best-seller reports, over the full history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.functions.shop import IOS, PC
from tillwatch.operators import orders, ranking
from tillwatch.operators.frames import date_spine, filter_valid_days
from tillwatch.plans.nightly import reports
from tillwatch.sources.warehouse import read_sales_tables, read_table, scan_day


def _with_date_key(df: DataFrame) -> DataFrame:
    return df.select(
        day_key("day").alias("date"), *(name for name in df.columns if name != "day")
    )


def _sales_date_spine(lines: DataFrame) -> DataFrame:
    return date_spine(
        filter_valid_days(lines.select("order_date").distinct(), "order_date")
    )


def yesterdays_lines(
    spark: SparkSession, source: str, run_date: dt.date = reports.SAMPLE_RUN_DATE
) -> DataFrame:
    """Return the order lines for the day before ``run_date``, as read by the nightly jobs."""
    return scan_day(spark, source, "order_lines", reports.day_before(run_date))


def condensed_price_list(spark: SparkSession, source: str) -> DataFrame:
    """Return the price lookup table used in joins: one row per product, with ``price`` as revenue per order line."""
    prices = orders.price_list(read_table(spark, source, "products"))
    return prices.withColumns(
        {name: F.col(name).cast("double") for name in ("price", "lowest_price")}
    )


def matched_lines(spark: SparkSession, source: str) -> DataFrame:
    """Join each order line to its same-day headers to add the buyer and client."""
    lines, headers, _ = read_sales_tables(spark, source)
    return orders.lines_with_client(lines, headers).drop("day")


def named_client_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the matched lines attributed to PC or iOS; all remaining lines count as Android."""
    return orders.filter_by_clients(matched_lines(spark, source), PC, IOS)


def listed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Join each order line to its price rows, whether or not it has a header."""
    lines, _, products = read_sales_tables(spark, source)
    return orders.priced_lines(lines, products).withColumn(
        "price", F.col("price").cast("double")
    )


def counted_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders included in the sales report, each with the client it is attributed to."""
    lines, headers, products = read_sales_tables(spark, source)
    matched = orders.matched_orders(lines, orders.order_clients(headers), products)
    return _with_date_key(matched.select("day", "order_id", "client"))


def daily_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count daily orders, in total and per platform."""
    return _with_date_key(
        orders.matched_orders(*read_sales_tables(spark, source))
        .groupBy("day")
        .agg(*orders.order_counts())
    )


def daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue, in total and per platform."""
    return _with_date_key(
        orders.matched_orders(*read_sales_tables(spark, source))
        .groupBy("day")
        .agg(*orders.revenues())
    )


def sales_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the sales report for every day from the first order line to the last, without publishing it."""
    lines, headers, products = read_sales_tables(spark, source)
    return reports.daily_sales(lines, headers, products, _sales_date_spine(lines))


def daily_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per product and day."""
    return _with_date_key(
        ranking.product_sales(read_table(spark, source, "order_lines"))
    )


def daily_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return up to three best-selling products per day."""
    return ranking.top_products(daily_product_sales(spark, source), ["date"])


def padded_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Pad the best sellers to exactly three ranks for every day from the first order line to the last."""
    days = _with_date_key(_sales_date_spine(read_table(spark, source, "order_lines")))
    return ranking.pad_ranking(daily_best_sellers(spark, source), days)


def podium_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the top-three report for every day from the first order line to the last, without publishing it."""
    lines = read_table(spark, source, "order_lines")
    return reports.daily_top_three(lines, _sales_date_spine(lines))
