"""Audits for missing or invalid warehouse data that silently makes a nightly report incorrect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.operators.frames import (
    explode_matching_conditions,
    date_spine,
    filter_valid_days,
    union_by_name,
    with_trailing_median,
)
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.schemas import DAY_COLUMNS
from tillwatch.sources.warehouse import read_table


def warehouse_day_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Count each dated table's rows per day, flagging days that are ``missing`` or low in volume (``thin``).

    The nightly jobs publish zeros for a day that was never loaded, so this identifies the days to reload and
    backfill. A day is ``thin`` if its row count is below half the median of the previous seven days.
    """
    raw_dates = union_by_name(
        *(
            read_table(spark, source, table).select(
                F.lit(table).alias("table_name"), F.col(column).alias("text")
            )
            for table, column in DAY_COLUMNS.items()
        )
    )
    counts = raw_dates.groupBy("table_name", "text").agg(
        F.count("*").alias("row_count")
    )
    loaded_days = materialize(filter_valid_days(counts, "text"))
    spine = date_spine(loaded_days).withColumn(
        "table_name", F.explode(F.lit(list(DAY_COLUMNS)))
    )
    daily_counts = spine.join(loaded_days, ["table_name", "day"], "left").fillna(0)

    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("row_count") * 2 < F.col("expected"), "thin")
        .otherwise("loaded")
    )
    with_baseline = with_trailing_median(
        daily_counts, "row_count", Window.partitionBy("table_name").orderBy("day")
    )
    return with_baseline.select(
        "table_name",
        day_key("day").alias("date"),
        "row_count",
        "expected",
        status.alias("status"),
    )


def price_list_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return products whose listing distorts revenue, one row per failed check, with the affected order line count."""
    listing_stats = (
        read_table(spark, source, "products")
        .groupBy(F.col("productid").alias("product_id"))
        .agg(
            F.count("*").alias("listings"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    line_counts = (
        read_table(spark, source, "order_lines")
        .groupBy("product_id")
        .agg(F.count("*").alias("line_rows"))
    )
    products = (
        listing_stats.join(line_counts, "product_id", "full")
        .dropna(subset="product_id")
        .fillna(0, ["listings", "line_rows"])
    )
    fault_conditions = {
        "unlisted": F.col("listings") == 0,
        "no_price": (F.col("listings") > 0) & F.isnull("lowest"),
        "free_or_negative": F.col("lowest") <= 0,
        "repeated_listing": F.col("listings") > 1,
        "conflicting_price": F.col("lowest") < F.col("highest"),
    }
    return products.select(
        "product_id",
        explode_matching_conditions(fault_conditions).alias("fault"),
        "listings",
        "line_rows",
    )
