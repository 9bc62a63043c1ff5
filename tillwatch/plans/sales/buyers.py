"""Buyer behaviour metrics: RFM scores, repeat purchase rates and conversion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.functions.shop import platform
from tillwatch.operators.accounts import filter_info_rows_with_user
from tillwatch.operators.frames import filter_valid_days, scalar_aggregate
from tillwatch.operators.joins import repartition_by_keys
from tillwatch.operators.orders import (
    attribute_order_values,
    fulfilled_headers,
    purchases,
)
from tillwatch.operators.running import distribution, percentile
from tillwatch.operators.windows import sum_partial_aggregates
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_sales_tables, read_table

QUINTILES = (20, 40, 60, 80)


def buyer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    A score is one plus the number of exact quintile bounds that the buyer exceeds, so tied buyers get
    equal scores and no single-partition sort is needed.
    """
    lines, headers, products = read_sales_tables(spark, source)
    orders = attribute_order_values(
        lines, headers.filter(F.col("user_name").isNotNull()), products, "user_name"
    )
    buyers = materialize(
        repartition_by_keys(orders, ["user_name", "order_id"], headers.count())
        .groupBy("user_name")
        .agg(
            F.unix_date(F.max("day")).alias("last_day"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("money").alias("money"),
        )
    )

    unpivoted = buyers.unpivot(
        [], ["last_day", "order_count", "money"], "measure", "value"
    )
    quintiles = F.array(*(percentile("value", percent) for percent in QUINTILES))
    bounds = dict(
        distribution(unpivoted, ["measure"], "value")
        .groupBy("measure")
        .agg(quintiles)
        .collect()
    )

    def score(measure: str) -> Column:
        return sum(
            ((F.col(measure) > bound).cast("int") for bound in bounds.get(measure, ())),
            F.lit(1),
        )

    return buyers.select(
        "user_name",
        (scalar_aggregate(buyers, F.max("last_day")) - F.col("last_day")).alias(
            "recency_days"
        ),
        "order_count",
        F.col("money").cast("double").alias("money_sum"),
        score("last_day").alias("r_score"),
        score("order_count").alias("f_score"),
        score("money").alias("m_score"),
    )


def repeat_purchase_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's share of buyers who repurchase on a later day, and the days between purchases."""
    user_purchases = purchases(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
    )
    purchase_window = Window.partitionBy("user_name", "product_id").orderBy("day")
    numbered_purchases = user_purchases.select(
        "product_id",
        F.row_number().over(purchase_window).alias("visit"),
        F.datediff("day", F.lag("day").over(purchase_window)).alias("gap"),
    )
    buyers = F.count_if(F.col("visit") == 1)
    repeat_buyers = F.count_if(F.col("visit") == 2)
    return numbered_purchases.groupBy("product_id").agg(
        buyers.alias("buyers"),
        repeat_buyers.alias("repeat_buyers"),
        (repeat_buyers / buyers).alias("repeat_rate"),
        F.avg("gap").alias("mean_gap_days"),
        # The exact median keeps one counter per distinct gap, so its state is bounded by the days of history.
        F.median("gap").alias("median_gap_days"),
    )


def daily_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of active users who placed an order, per day and platform."""

    def select_activity(df: DataFrame, day_column: str, count_column: str) -> DataFrame:
        return df.select(
            F.col(day_column).alias("day_text"),
            platform().alias("platform"),
            "user_name",
            F.lit(1).alias(count_column),
        )

    logins = filter_info_rows_with_user(read_table(spark, source, "logins"))
    orders = fulfilled_headers(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
    )
    user_activity = sum_partial_aggregates(
        ["day_text", "platform", "user_name"],
        select_activity(logins, "login_date", "logins"),
        select_activity(orders, "order_date", "orders"),
    )
    is_active = F.col("logins") > 0
    is_buyer = F.col("orders") > 0
    counts = user_activity.groupBy("day_text", "platform").agg(
        F.count_if(is_active).alias("active_users"),
        F.count_if(is_buyer).alias("buyers"),
        F.count_if(is_active & is_buyer).alias("active_buyers"),
    )
    return filter_valid_days(counts, "day_text").select(
        day_key("day").alias("date"),
        "platform",
        "active_users",
        "buyers",
        "active_buyers",
        F.try_divide("active_buyers", "active_users").alias("conversion"),
    )
