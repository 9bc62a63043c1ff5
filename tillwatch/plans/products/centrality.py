"""Product centrality in the graph of add-to-cart transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.graph import page_rank
from tillwatch.operators.joins import TILE_ROWS, repartition_by_keys, tiled_skew_join
from tillwatch.sinks.scratch import materialize_and_clean_up, materialize
from tillwatch.sources.warehouse import read_table


def count_cart_transitions(cart_items: DataFrame) -> DataFrame:
    """Count the orders (``weight``) in which a ``target`` product was added immediately after a ``source``.

    Small carts are collected into an array and exploded into pairs. Only large carts need a self-join.
    """
    row_count = cart_items.count()
    cart_items = cart_items.select(
        "order_id", F.col("cart_position").cast("long").alias("position"), "product_id"
    )
    large_orders = materialize(
        cart_items.groupBy("order_id")
        .count()
        .filter(F.col("count") > TILE_ROWS)
        .drop("count")
    )

    small_carts = repartition_by_keys(
        cart_items.join(large_orders, "order_id", "anti"), ["order_id"], row_count
    )
    small_cart_edges = (
        small_carts.groupBy("order_id")
        .agg(F.collect_list(F.struct("position", "product_id")).alias("cart"))
        .withColumn("before", F.explode("cart"))
        .withColumn("after", F.explode("cart"))
        .filter(F.col("after.position") == F.col("before.position") + 1)
        .select(
            "order_id",
            F.col("before.product_id").alias("source"),
            F.col("after.product_id").alias("target"),
        )
    )

    large_carts = materialize(cart_items.join(large_orders, "order_id").distinct())
    sources = large_carts.withColumn(
        "position", F.col("position") + 1
    ).withColumnRenamed("product_id", "source")
    targets = large_carts.withColumnRenamed("product_id", "target")
    large_cart_edges = tiled_skew_join(sources, targets, ["order_id", "position"]).drop(
        "position"
    )

    edges = union_by_name(
        small_cart_edges.distinct(), large_cart_edges.distinct()
    ).filter(F.col("source") != F.col("target"))
    keys = ["source", "target"]
    return (
        repartition_by_keys(edges.select(keys), keys, row_count)
        .groupBy(keys)
        .agg(F.count("*").alias("weight"))
    )


def product_centrality(
    spark: SparkSession, source: str, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Compute each product's PageRank and in-degree in the cart transition graph."""
    lines = read_table(spark, source, "order_lines")
    cart_items = lines.select("order_id", "cart_position", "product_id").dropna()
    edges = materialize_and_clean_up(spark, lambda: count_cart_transitions(cart_items))
    nodes = cart_items.select(F.col("product_id").alias("node")).distinct()
    scores = materialize_and_clean_up(
        spark, lambda: page_rank(nodes, edges, damping, tolerance)
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return scores.join(in_degrees, "node", "left").select(
        F.col("node").alias("product_id"),
        coalesce_zero("count").alias("sources"),
        "score",
    )
