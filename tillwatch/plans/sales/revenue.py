"""Revenue by week, platform, category and order. All totals reconcile with the nightly report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key, week_start
from tillwatch.functions.shop import PLATFORMS, sum_money, coalesce_zero, total
from tillwatch.operators.frames import date_spine, union_by_name
from tillwatch.operators.joins import repartition_by_keys
from tillwatch.operators.orders import (
    ORDER,
    attribute_values,
    attribute_order_values,
    line_values,
    matched_orders,
    order_partitioning_row_count,
)
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.operators.running import distribution, percentile
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_sales_tables

# Segment dimensions and the bit each one sets in the grouping ID when it is rolled up.
GROUPING_BITS = {"week": 4, "platform": 2, "category": 1}
SEGMENT_COLUMNS = list(GROUPING_BITS)


def _attribute_to_segments(
    values: DataFrame, headers: DataFrame, *extra_columns: str, count: int | None = None
) -> DataFrame:
    return attribute_values(
        values, headers, "platform", *extra_columns, count=count
    ).withColumn("week", day_key(week_start("day")))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate units, orders, buyers and revenue by week, platform and category, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the omitted dimensions: 4 for week, 2 for platform and 1 for
    category. It distinguishes a subtotal from a null category.

    A cube with two distinct counts would shuffle every line 24 times. Instead the rows are shuffled once by order
    and once by buyer, and distinct orders or buyers are counted within each partition.
    """
    lines, headers, products = read_sales_tables(spark, source)
    count = order_partitioning_row_count(lines, headers)
    sums = [F.sum("units").alias("units"), F.sum("money").alias("money")]
    values = (
        repartition_by_keys(line_values(lines, products), ORDER, count)
        .groupBy(*ORDER, "category")
        .agg(*sums)
    )
    sales = _attribute_to_segments(values, headers, "user_name", count=count)
    sales = materialize(
        sales.select("order_id", "user_name", *SEGMENT_COLUMNS, "units", "money")
    )

    segment_totals = sales.groupBy(SEGMENT_COLUMNS).agg(*sums)
    orders = _partial_distinct_counts(sales, "order_id", count).withColumnRenamed(
        "members", "order_count"
    )
    buyers = _partial_distinct_counts(sales, "user_name", count).withColumnRenamed(
        "members", "buyers"
    )
    return (
        union_by_name(
            _expand_rollup_levels(segment_totals, range(2 ** len(GROUPING_BITS))),
            orders,
            buyers,
        )
        .groupBy("rolled_up", *SEGMENT_COLUMNS)
        .agg(
            *(total(name).alias(name) for name in ("units", "order_count", "buyers")),
            sum_money("money").alias("money_sum"),
        )
    )


def _partial_distinct_counts(
    sales: DataFrame, key_column: str, count: int
) -> DataFrame:
    """Return partial counts (``members``) that sum to the distinct count of ``key_column`` for each subtotal.

    Each key's platforms are encoded as a bitmask, which halves the number of grouping sets. The bitmasks are
    expanded into platforms only after the keys have been counted.
    """
    platform_bit = F.create_map(
        *(F.lit(part) for i, name in enumerate(PLATFORMS) for part in (name, 1 << i))
    )[F.col("platform")]
    keyed_sales = sales.filter(F.col(key_column).isNotNull()).withColumn(
        "bit", platform_bit
    )
    levels_with_platform = [
        level
        for level in range(2 ** len(GROUPING_BITS))
        if not level & GROUPING_BITS["platform"]
    ]
    counts_by_bitmask = (
        _expand_rollup_levels(
            repartition_by_keys(keyed_sales, [key_column], count), levels_with_platform
        )
        .groupBy(key_column, "rolled_up", "week", "category")
        .agg(F.bit_or("bit").alias("platforms"))
        .groupBy("rolled_up", "week", "category", "platforms")
        .agg(F.count("*").alias("members"))
    )
    is_total = F.isnull("platform")
    return (
        counts_by_bitmask.withColumn("platform", F.explode(F.lit([*PLATFORMS, None])))
        .filter(is_total | (F.col("platforms").bitwiseAND(platform_bit) > 0))
        .withColumn(
            "rolled_up",
            F.col("rolled_up") + is_total.cast("int") * GROUPING_BITS["platform"],
        )
    )


def _expand_rollup_levels(df: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Replicate each row for every ``rolled_up`` level, setting the dimensions that the level omits to null."""
    masked_columns = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in GROUPING_BITS.items()
    }
    return df.withColumn("rolled_up", F.explode(F.lit(list(levels)))).withColumns(
        masked_columns
    )


def top_products_by_segment(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue for each week, platform and category."""
    lines, headers, products = read_sales_tables(spark, source)
    sales = _attribute_to_segments(line_values(lines, products), headers)
    group_keys = [*SEGMENT_COLUMNS, "product_id"]
    product_revenue = (
        repartition_by_keys(sales, group_keys, lines.count())
        .groupBy(group_keys)
        .agg(F.sum("units").alias("units"), F.sum("money").alias("money"))
    )
    ranked = top_n_per_group(
        product_revenue, SEGMENT_COLUMNS, [F.desc("money"), "product_id"], n
    )
    return ranked.select(
        *SEGMENT_COLUMNS,
        "rank",
        "product_id",
        "units",
        F.col("money").cast("double").alias("money_sum"),
    )


def sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue per platform with its 7-day mean, week-over-week change and month-to-date total."""
    lines, headers, products = read_sales_tables(spark, source)
    orders = attribute_order_values(lines, headers, products, "platform")
    daily_revenue = materialize(
        orders.groupBy("day", "platform").agg(F.sum("money").alias("money"))
    )
    spine = date_spine(daily_revenue).withColumn(
        "platform", F.explode(F.lit(list(PLATFORMS)))
    )
    series = spine.join(daily_revenue, ["day", "platform"], "left").withColumn(
        "money", coalesce_zero("money")
    )

    platform_window = Window.partitionBy("platform").orderBy("day")
    month_window = Window.partitionBy("platform", F.trunc("day", "month")).orderBy(
        "day"
    )
    revenue = F.col("money").cast("double")
    previous_week_revenue = F.lag(revenue, 7).over(platform_window)
    return series.select(
        day_key("day").alias("date"),
        "platform",
        revenue.alias("money_sum"),
        F.avg(revenue).over(platform_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.try_divide(revenue - previous_week_revenue, previous_week_revenue).alias(
            "week_change"
        ),
        F.sum("money").over(month_window).cast("double").alias("month_to_date"),
    )


def order_value_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute each day's mean basket size and its exact mean, p50, p90, p99 and maximum order values."""
    orders = matched_orders(*read_sales_tables(spark, source))
    order_values = orders.withColumn("value", F.col("money") * F.col("header_rows"))
    value_counts = distribution(
        order_values, ["day"], "value", F.sum("line_rows").alias("line_rows")
    )
    order_count = F.sum("copies")
    return value_counts.groupBy(day_key("day").alias("order_date")).agg(
        order_count.alias("order_count"),
        (F.sum("line_rows") / order_count).alias("mean_size"),
        (sum_money(F.col("value") * F.col("copies")) / order_count).alias("mean_value"),
        *(
            percentile("value", percent).cast("double").alias(f"p{percent}_value")
            for percent in (50, 90, 99)
        ),
        F.max("value").cast("double").alias("max_value"),
    )
