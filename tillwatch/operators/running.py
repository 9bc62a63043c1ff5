"""Running sums, running maxima and exact percentiles over groups too large for one task.

A plain window sends a whole group to one task. Here each group is range-partitioned into ordered *blocks*.
Each block is scanned independently, starting from a seed row that aggregates the preceding blocks; only the
seeds, one per block, need a window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.frames import union_by_name
from tillwatch.sinks.scratch import materialize

Order = Sequence[Column | str]


def with_range_blocks(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` into blocks of roughly equal size and add the ascending ``block`` ID.

    The range boundaries are sampled, so the result is materialized to give all downstream reads the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Order, *columns: str
) -> DataFrame:
    """Add ``<column>_so_far``, the cumulative sum including the current row and its ties, and ``<column>_overall``.

    The rows must have a ``block`` column that is non-decreasing in ``order`` within each group.
    """
    return running_aggregates(rows, keys, order, dict.fromkeys(columns, F.sum))


def running_maxima(
    rows: DataFrame, keys: Sequence[str], order: Order, *columns: str
) -> DataFrame:
    """Like :func:`running_sums`, with the maximum instead of the sum."""
    return running_aggregates(rows, keys, order, dict.fromkeys(columns, F.max))


def running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Like :func:`running_sums`, with a separate aggregate function for each column, such as ``sum`` or ``max``."""
    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggs = rows.groupBy(*keys, "block").agg(
        *(agg_func(name).alias(name) for name, agg_func in columns.items())
    )
    seeds = block_aggs.select(
        *keys,
        "block",
        F.lit(True).alias("is_seed"),
        *(
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in columns.items()
        ),
        *(
            agg_func(name).over(full_window).alias(f"{name}_overall")
            for name, agg_func in columns.items()
        ),
    )

    block_window = Window.partitionBy(*keys, "block").orderBy(
        F.desc_nulls_last("is_seed"), *order
    )
    running_cols = {
        f"{name}_so_far": agg_func(name).over(block_window)
        for name, agg_func in columns.items()
    }
    overall_cols = {
        f"{name}_overall": F.first(f"{name}_overall").over(block_window)
        for name in columns
    }
    return (
        union_by_name(rows, seeds)
        .withColumns(running_cols | overall_cols)
        .filter(F.isnull("is_seed"))
        .drop("is_seed", "block")
    )


def with_next(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``next_<column>``, the next larger value in the row's group. Values must be distinct within a group.

    The rows must have a ``block`` column that is non-decreasing in ``column``.
    """
    block_minima = rows.groupBy(*keys, "block").agg(F.min(column).alias(column))
    next_block_min = F.lead(column).over(Window.partitionBy(*keys).orderBy("block"))
    seeds = block_minima.withColumns(
        {column: next_block_min, "is_seed": F.lit(True)}
    ).filter(F.col(column).isNotNull())
    block_window = Window.partitionBy(*keys, "block").orderBy(column)
    rows_with_next = union_by_name(rows, seeds).withColumn(
        f"next_{column}", F.lead(column).over(block_window)
    )
    return rows_with_next.filter(F.isnull("is_seed")).drop("is_seed", "block")


def distribution(
    rows: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's distinct values with their count (``copies``), ``copies_so_far`` and ``copies_overall``.

    ``extra_aggs`` are additional aggregates computed over the rows of each value.
    """
    histogram = rows.groupBy(*keys, value_col).agg(
        F.count("*").alias("copies"), *extra_aggs
    )
    return running_sums(
        with_range_blocks(histogram, [*keys, value_col]), keys, [value_col], "copies"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`distribution` to the smallest value with at least ``percent`` percent of rows at or below it."""
    return F.min(
        F.when(
            F.col("copies_so_far") * 100 >= F.col("copies_overall") * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Aggregate a :func:`distribution` to its median, averaging the two middle values if the row count is even."""
    upper_median = F.min(
        F.when(F.col("copies_so_far") * 2 > F.col("copies_overall"), F.col(value_col))
    )
    return percentile(value_col, 50) / 2 + upper_median / 2
