"""Data quality audits of the order tables, and the impact of bad records on the sales report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.functions.shop import sum_money
from tillwatch.operators.frames import explode_matching_conditions, filter_valid_days
from tillwatch.operators.joins import hash_lookup_join, repartition_by_keys
from tillwatch.operators.orders import (
    ORDER,
    filter_valid_order_keys,
    aggregate_order_headers,
    order_partitioning_row_count,
    price_list,
)
from tillwatch.operators.windows import sum_partial_aggregates
from tillwatch.sources.warehouse import read_sales_tables


def order_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders that the sales report drops or miscounts, with one row per failed check."""
    lines, headers, products = read_sales_tables(spark, source)
    priced_lines = hash_lookup_join(
        filter_valid_order_keys(lines), price_list(products), ["product_id"], "left"
    )
    flagged_lines = priced_lines.select(
        *ORDER, "cart_position", F.isnull("lowest_price").alias("is_unpriced")
    )
    position_counts = (
        repartition_by_keys(flagged_lines, ORDER, lines.count())
        .groupBy(*ORDER, "cart_position")
        .agg(
            F.count("*").alias("line_rows"),
            (F.count("cart_position") > 1).cast("int").alias("shared_positions"),
            F.count_if("is_unpriced").alias("unpriced"),
        )
    )
    header_counts = (
        filter_valid_order_keys(headers)
        .groupBy(*ORDER, "client")
        .agg(F.count("*").alias("header_rows"))
    )
    orders = sum_partial_aggregates(
        ORDER,
        position_counts.drop("cart_position"),
        header_counts.drop("client").withColumn("clients", F.lit(1)),
    )
    orders = filter_valid_days(orders, "order_date")
    orders = orders.withColumn(
        "headers_ever", F.sum("header_rows").over(Window.partitionBy("order_id"))
    )

    fault_conditions = {
        "no_header": F.col("headers_ever") == 0,
        "header_on_other_day": (F.col("header_rows") == 0)
        & (F.col("headers_ever") > 0),
        "no_lines": F.col("line_rows") == 0,
        "repeated_header": F.col("header_rows") > 1,
        "conflicting_client": F.col("clients") > 1,
        "repeated_position": F.col("shared_positions") > 0,
        "unpriced_line": F.col("unpriced") > 0,
    }
    fault = explode_matching_conditions(fault_conditions).alias("fault")
    return orders.select(
        day_key("day").alias("order_date"),
        "order_id",
        fault,
        "line_rows",
        "header_rows",
    )


def revenue_overcount_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue as reported, and after successively deduplicating headers, prices and lines."""
    lines, headers, products = read_sales_tables(spark, source)
    row_count = order_partitioning_row_count(lines, headers)
    priced_lines = repartition_by_keys(
        hash_lookup_join(
            filter_valid_order_keys(lines), price_list(products), ["product_id"]
        ),
        ORDER,
        row_count,
    )
    distinct_lines = priced_lines.groupBy(
        *ORDER, "product_id", "cart_position", "price", "lowest_price"
    ).count()
    orders = distinct_lines.groupBy(ORDER).agg(
        F.sum(F.col("count") * F.col("price")).alias("all_prices"),
        F.sum(F.col("count") * F.col("lowest_price")).alias("one_price"),
        F.sum("lowest_price").alias("one_line"),
    )
    return (
        orders.join(aggregate_order_headers(headers, row_count), ORDER)
        .groupBy(day_key("day").alias("order_date"))
        .agg(
            sum_money(F.col("all_prices") * F.col("header_rows")).alias(
                "reported_money"
            ),
            sum_money("all_prices").alias("one_header_money"),
            sum_money("one_price").alias("one_price_money"),
            sum_money("one_line").alias("clean_money"),
        )
    )
