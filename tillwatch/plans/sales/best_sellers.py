"""Product rankings by units sold and by revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.operators.frames import date_spine
from tillwatch.operators.orders import attribute_values, line_values
from tillwatch.operators.ranking import pad_ranking, product_sales, top_products
from tillwatch.operators.running import with_range_blocks, running_sums
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_sales_tables, read_table

# Upper bounds of classes A and B, as cumulative percentages of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def daily_product_ranking(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` products, padded to ``n`` rows, with their overall rank on the previous day.

    To avoid a full sort per day, the previous rank is computed by counting the products ranked at least as high.
    """
    sales = materialize(product_sales(read_table(spark, source, "order_lines")))
    top_sellers = materialize(top_products(sales, ["day"], n))

    previous_sales = (
        top_sellers.select(F.date_sub("day", 1).alias("day"), "product_id")
        .join(sales, ["day", "product_id"])
        .withColumnsRenamed({"product_id": "leader", "sells": "leader_sells"})
    )
    is_tied = F.col("sells") == F.col("leader_sells")
    previous_ranks = (
        sales.join(previous_sales, "day")
        .filter(
            (F.col("sells") > F.col("leader_sells"))
            | (is_tied & (F.col("product_id") <= F.col("leader")))
        )
        .groupBy(F.date_add("day", 1).alias("day"), F.col("leader").alias("product_id"))
        .agg(F.count("*").alias("previous_rank"))
    )
    padded = pad_ranking(
        top_sellers.join(previous_ranks, ["day", "product_id"], "left"),
        date_spine(top_sellers),
        n,
    )
    return padded.select(
        day_key("day").alias("date"), "rank", "product_id", "sells", "previous_rank"
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by revenue and classify them as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    lines, headers, products = read_sales_tables(spark, source)
    product_revenue = (
        attribute_values(line_values(lines, products), headers)
        .groupBy("product_id")
        .agg(F.sum("money").alias("money"), F.lit(1).alias("products"))
        .filter(F.col("money") > 0)
    )
    order_by = [F.desc("money"), "product_id"]
    ranked = running_sums(
        with_range_blocks(product_revenue, order_by), [], order_by, "products", "money"
    )

    preceding_revenue = F.col("money_so_far") - F.col("money")
    total_revenue = F.col("money_overall")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        F.col("products_so_far").alias("rank"),
        F.col("money").cast("double").alias("money_sum"),
        (F.col("money_so_far").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )
