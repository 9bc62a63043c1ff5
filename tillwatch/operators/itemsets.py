"""Frequent itemset mining by pattern growth (Han, Pei and Yin, SIGMOD 2000), one Spark job per itemset size.

A *projection* consists of a frequent ``prefix``, a suffix (``tail``) of later items that occur with it, and the
number of groups in which they do (``weight``). MLlib's FP-growth stores these in trees as deep as the largest group
and fails on a group of a few thousand items. As rows, they are aggregated, spilled and partitioned like any others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.overlap import overlapping_pairs, paired_items
from tillwatch.sinks.scratch import materialize

# Tails up to this length are expanded into all their suffixes, at a cost quadratic in the length.
MAX_SHORT_SUFFIX_LENGTH = 256


def frequent_sets(
    group_items: DataFrame, min_support: int, short_tail: int = MAX_SHORT_SUFFIX_LENGTH
) -> DataFrame:
    """Return each sorted set of two or more ``items`` found in at least ``min_support`` groups, with its ``count``.

    ``group_items`` holds distinct ``group`` and ``item`` rows and is read several times. Groups are collected into
    arrays only after pruning to the items in frequent pairs, of which there are at most rows / ``min_support``.
    """
    pairs = materialize(overlapping_pairs(group_items, min_support))
    groups = lookup_join(group_items, paired_items(pairs).distinct(), ["item"]).groupBy(
        "group"
    )
    tails = groups.agg(F.sort_array(F.collect_list("item")).alias("tail"))
    root_projections = tails.select(
        F.slice("tail", 1, 0).alias("prefix"), "tail", F.lit(1).alias("weight")
    )
    projections = _extend_prefixes(materialize(root_projections), pairs, short_tail)

    levels = [
        pairs.select(F.array("item_a").alias("prefix"), "item_b", "shared").toDF(
            "prefix", "item", "count"
        )
    ]
    while not levels[-1].isEmpty():
        extensions = (
            levels[-1].groupBy("prefix").agg(F.collect_list("item").alias("frequent"))
        )
        pruned = lookup_join(projections, extensions, ["prefix"]).withColumn(
            "tail", F.array_intersect("tail", "frequent")
        )
        merged = (
            pruned.filter(F.size("tail") > 1)
            .groupBy("prefix", "tail")
            .agg(F.sum("weight").alias("weight"))
        )
        projections = _extend_prefixes(materialize(merged), pairs, short_tail)
        candidates = projections.select(
            "prefix", F.explode("tail").alias("item"), "weight"
        ).groupBy("prefix", "item")
        levels.append(
            materialize(
                candidates.agg(F.sum("weight").alias("count")).filter(
                    F.col("count") >= min_support
                )
            )
        )
    return union_by_name(*levels).select(
        F.array_append("prefix", F.col("item")).alias("items"), "count"
    )


def _extend_prefixes(
    projections: DataFrame, pairs: DataFrame, short_tail: int
) -> DataFrame:
    """Extend each prefix by each tail item except the last, using the items after it as the new tail.

    For long tails, only items that form one of the frequent ``pairs`` with the added item are kept. They are found
    with joins, so the work is distributed across tasks and scales with the output size.
    """
    short_projections = projections.filter(F.size("tail").between(2, short_tail))
    extended = short_projections.select(
        "*", F.posexplode(F.slice("tail", 1, F.size("tail") - 1)).alias("place", "item")
    )
    extended = extended.withColumn(
        "tail", F.slice("tail", F.col("place") + 2, F.size("tail"))
    )

    long_projections = projections.filter(F.size("tail") > short_tail)
    if not long_projections.isEmpty():
        indexed = long_projections.withColumn(
            "projection", F.monotonically_increasing_id()
        )
        items = materialize(
            indexed.select(
                "projection", "prefix", "weight", F.explode("tail").alias("item")
            )
        )
        tail_items = items.select("projection", F.col("item").alias("item_b"))
        tail_pairs = items.join(pairs.withColumnRenamed("item_a", "item"), "item").join(
            tail_items, tail_items.columns, "semi"
        )
        extended = union_by_name(
            extended,
            tail_pairs.groupBy(items.columns).agg(
                F.sort_array(F.collect_list("item_b")).alias("tail")
            ),
        )
    return extended.select(
        F.array_append("prefix", F.col("item")).alias("prefix"), "tail", "weight"
    )
