"""General-purpose DataFrame helpers."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.dates import parse_day


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for downstream filters on it.

    The optimizer would inline the expression into every filter that it pushes down. It can't push a filter
    below a generator, so passing the value through ``explode`` ensures it is evaluated once per row.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def filter_valid_days(df: DataFrame, day_column: str) -> DataFrame:
    """Parse ``day_column`` into the date column ``day`` and drop rows without a valid date."""
    return with_pushdown_barrier(df, "day", parse_day(F.col(day_column))).filter(
        F.col("day").isNotNull()
    )


def date_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Return one ``day`` row for each date from ``start`` to ``end``, inclusive."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )


def date_spine(df: DataFrame) -> DataFrame:
    """Return one ``day`` row for each date from the earliest to the latest ``day`` in ``df``."""
    return df.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("day")
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used in any expression."""
    return df.agg(aggregate).scalar()


def explode_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Generate one row for each condition that is true, containing the condition's name."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.explode(F.array_remove(F.array(*names), ""))


def with_trailing_median(
    df: DataFrame,
    value_column: str,
    window_spec: WindowSpec,
    window_size: int = 7,
    min_rows: int = 3,
) -> DataFrame:
    """Add ``expected``: the median over the preceding ``window_size`` rows, or null with fewer than ``min_rows``."""
    preceding_values = F.sort_array(
        F.collect_list(value_column).over(window_spec.rowsBetween(-window_size, -1))
    )
    count = F.size("earlier")
    median = (
        F.get("earlier", F.shiftright(count - 1, 1))
        + F.get("earlier", F.shiftright(count, 1))
    ) / 2
    expected = F.when(count >= min_rows, median)
    return (
        df.withColumn("earlier", preceding_values)
        .withColumn("expected", expected)
        .drop("earlier")
    )
