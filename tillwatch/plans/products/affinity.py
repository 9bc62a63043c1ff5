"""Market basket analysis. A basket is the set of products in an order; basket size is not capped."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.frames import scalar_aggregate
from tillwatch.operators.graph import connected_components
from tillwatch.operators.itemsets import frequent_sets
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.orders import numbered_baskets, purchases
from tillwatch.operators.overlap import (
    in_both_directions,
    overlapping_pairs,
    paired_items,
)
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_table


def _load_baskets(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        numbered_baskets(read_table(spark, source, "order_lines")).toDF(
            "group", "item", "size"
        )
    )


def products_bought_together(
    spark: SparkSession, source: str, n: int = 5, min_orders: int = 3
) -> DataFrame:
    """Return each product's top ``n`` co-purchased products by shared orders, with confidence and lift."""
    baskets = _load_baskets(spark, source)
    pairs = in_both_directions(overlapping_pairs(baskets, min_orders, best=n))
    confidence = F.col("shared") / F.col("support")
    expected_confidence = F.col("partner_support") / scalar_aggregate(
        baskets, F.count_distinct("group")
    )
    return top_n_per_group(pairs, ["item"], [F.desc("shared"), "partner"], n).select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("partner").alias("partner_id"),
        F.col("shared").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence / expected_confidence).alias("lift"),
    )


def frequent_baskets(
    spark: SparkSession,
    source: str,
    min_baskets: int = 10,
    min_share: Fraction = Fraction("0.0005"),
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates for bundles."""
    baskets = _load_baskets(spark, source)
    basket_count = baskets.select("group").distinct().count()
    return frequent_sets(
        baskets, max(min_baskets, math.ceil(min_share * basket_count))
    ).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("count").alias("baskets"),
        (F.col("count") / basket_count).alias("support"),
    )


def product_families(
    spark: SparkSession,
    source: str,
    min_baskets: int = 5,
    min_similarity: Fraction = Fraction("0.1"),
) -> DataFrame:
    """Group products into families: the connected components of the basket similarity graph."""
    baskets = _load_baskets(spark, source)
    edges = materialize(
        overlapping_pairs(baskets, min_baskets, min_similarity).select(
            "item_a", "item_b"
        )
    )
    components = connected_components(edges.toDF("a", "b")).toDF("item", "family_id")
    sizes = components.groupBy("family_id").agg(F.count("*").alias("family_size"))
    connected = lookup_join(components, sizes, ["family_id"]).join(
        paired_items(edges).groupBy("item").count(), "item"
    )
    return (
        baskets.select("item")
        .distinct()
        .join(connected, "item", "left")
        .select(
            F.col("item").alias("product_id"),
            F.coalesce("family_id", "item").alias("family_id"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
            coalesce_zero("count").alias("links"),
        )
    )


def approx_similar_products(
    spark: SparkSession,
    source: str,
    min_buyers: int = 10,
    min_similarity: Fraction = Fraction("0.3"),
) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their buyer sets.

    With MinHash, one user who buys everything, such as a guest account, could put most of the catalogue into
    one bucket. Prefix filtering avoids this skew and has no false negatives.
    """
    user_purchases = purchases(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
    )
    user_products = materialize(
        user_purchases.select("user_name", "product_id")
        .distinct()
        .toDF("group", "item")
    )
    # Minimum overlap needed for two sets of size min_buyers to reach the similarity threshold.
    min_overlap = math.ceil(2 * min_buyers * min_similarity / (1 + min_similarity))
    return overlapping_pairs(
        user_products, min_overlap, min_similarity, min_support=min_buyers
    ).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("shared_buyers"),
        (
            F.col("shared")
            / (F.col("support_a") + F.col("support_b") - F.col("shared"))
        ).alias("similarity"),
    )
