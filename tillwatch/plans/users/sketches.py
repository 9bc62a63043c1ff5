"""Approximate active users for any period from stored HyperLogLog sketches, without rescanning the logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key, week_start
from tillwatch.functions.shop import user_sketch
from tillwatch.operators.accounts import filter_info_rows_with_user
from tillwatch.operators.frames import filter_valid_days
from tillwatch.sinks.scratch import new_scratch_path
from tillwatch.sinks.tables import read_partitions, replace_partitions
from tillwatch.sources.warehouse import read_table


def store_daily_sketches(logins: DataFrame, target: str) -> None:
    """Write one HyperLogLog sketch of users per day, overwriting any existing sketch for that day."""
    sketches = (
        filter_info_rows_with_user(logins)
        .groupBy("login_date")
        .agg(user_sketch().alias("users"))
    )
    replace_partitions(
        filter_valid_days(sketches, "login_date").select("users", "day"),
        _sketch_path(target),
        "day",
    )


def period_active_users(spark: SparkSession, target: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users using only the stored sketches."""
    starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(name).alias("period"), start.alias("start"))
            for name, start in starts.items()
        )
    )
    sketches = read_partitions(
        spark, _sketch_path(target), "users binary, day date"
    ).select("*", F.inline(periods))
    return (
        sketches.groupBy("period", "start")
        .agg(
            day_key(F.coalesce("start", F.min("day"))).alias("period_start"),
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
        .drop("start")
    )


def approx_period_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the daily user sketches, then estimate daily, weekly, monthly and all-time active users."""
    target = target or new_scratch_path(spark, "warehouse")
    store_daily_sketches(read_table(spark, source, "logins"), target)
    return period_active_users(spark, target)


def _sketch_path(target: str) -> str:
    return f"{target}/daily_user_sketches"
