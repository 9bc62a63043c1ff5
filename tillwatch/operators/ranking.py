"""Best-seller rankings and the top-three summaries shown on dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.frames import filter_valid_days
from tillwatch.operators.joins import repartition_by_keys

RANK_NAMES = ("first", "second", "third")
PADDING_VALUES = {"product_id": "", "sells": 0}
TOP_THREE_SCHEMA = "date bigint, " + ", ".join(
    f"{rank_name}_info map<string, string>" for rank_name in RANK_NAMES
)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark keeps only ``n`` rows per group in each task before the shuffle, so large groups don't cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def product_sales(lines: DataFrame) -> DataFrame:
    """Count ``sells`` per product and valid ``day``: lines with a non-null order ID, with or without a header."""
    keys = ["order_date", "product_id"]
    product_lines = lines.filter(F.col("product_id").isNotNull()).select(
        *keys, F.isnotnull("order_id").alias("ordered")
    )
    sales = (
        repartition_by_keys(product_lines, keys, lines.count())
        .groupBy(keys)
        .agg(F.count_if("ordered").alias("sells"))
    )
    return filter_valid_days(sales, "order_date").drop("order_date")


def top_products(
    sales: DataFrame, keys: Sequence[str], n: int = len(RANK_NAMES)
) -> DataFrame:
    """Return each group's best sellers. Ties are broken by product ID in string order, for deterministic results."""
    return top_n_per_group(sales, keys, [F.desc("sells"), "product_id"], n)


def pad_ranking(
    ranked: DataFrame, groups: DataFrame, n: int = len(RANK_NAMES)
) -> DataFrame:
    """Return exactly ``n`` ranks for each row of ``groups``, padding missing ranks with product '' and 0 ``sells``."""
    all_ranks = groups.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(n))))
    return all_ranks.join(ranked, all_ranks.columns, "left").fillna(PADDING_VALUES)


def pivot_top_three(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot each group's top three into one row: ``first_product``, ``first_sells`` and so on."""

    def value_at_rank(rank: int, column: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("rank") == rank, F.col(column))),
            F.lit(PADDING_VALUES[column]),
        )

    return ranked.groupBy(*keys).agg(
        *(
            value_at_rank(rank, column).alias(f"{rank_name}_{suffix}")
            for rank, rank_name in enumerate(RANK_NAMES, start=1)
            for column, suffix in (("product_id", "product"), ("sells", "sells"))
        )
    )


def top_three_to_maps(id_key: str) -> list[Column]:
    """Convert the top-three columns to the string maps stored in documents; ``id_key`` is the product ID's map key."""
    return [
        F.create_map(
            F.lit(id_key),
            F.col(f"{rank_name}_product"),
            F.lit("sells"),
            F.col(f"{rank_name}_sells").cast("string"),
        ).alias(f"{rank_name}_info")
        for rank_name in RANK_NAMES
    ]


def top_three_from_maps(id_key: str) -> list[Column]:
    """Extract the top-three columns from their string maps. The inverse of :func:`top_three_to_maps`."""
    return [
        column
        for rank_name in RANK_NAMES
        for column in (
            F.col(f"{rank_name}_info")[id_key].alias(f"{rank_name}_product"),
            F.col(f"{rank_name}_info")["sells"]
            .cast("long")
            .alias(f"{rank_name}_sells"),
        )
    ]
