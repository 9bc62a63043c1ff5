"""Active users over time. Per-user windows run over distinct days, so the date range bounds their size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key, week_start
from tillwatch.functions.shop import ANDROID, IOS, PC, coalesce_zero, platform, total
from tillwatch.operators.accounts import active_days, filter_info_rows_with_user
from tillwatch.operators.frames import date_spine, filter_valid_days, scalar_aggregate
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_table

# Trailing window length in days for each active-user metric, including the reported day.
ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for every day, with the stickiness ratio.

    Each active day starts an interval that ends by the user's next one, so no user is counted twice. Intervals are
    pre-aggregated by start and length, and only that small table is exploded into the days it covers.
    """
    max_window_days = max(ROLLING_DAYS.values())
    next_day = F.lead("day").over(Window.partitionBy("user_name").orderBy("day"))
    interval_counts = materialize(
        active_days(read_table(spark, source, "logins"))
        .withColumn(
            "length", F.least(F.datediff(next_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "length")
        .count()
    )
    active_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *(
                total(F.when(F.col("age") < days, F.col("count"))).alias(name)
                for name, days in ROLLING_DAYS.items()
            )
        )
    )
    series = date_spine(interval_counts).join(active_counts, "day", "left").fillna(0)
    return series.select(
        day_key("day").alias("date"),
        *ROLLING_DAYS,
        F.try_divide("dau", "mau").alias("stickiness")
    )


def user_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Count each week's new, retained and returning active users, and the users churned since the previous week."""
    active_weeks = active_days(read_table(spark, source, "logins")).withColumn(
        "day", week_start("day")
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("user_name").orderBy("day"))
    )
    counts = materialize(
        active_weeks.withColumn("away", gap_days)
        .groupBy("day")
        .agg(
            F.count_if(F.isnull("away")).alias("new_users"),
            F.count_if(F.col("away") == 7).alias("retained_users"),
            F.count_if(F.col("away") > 7).alias("returning_users"),
        )
        .withColumn(
            "active_users",
            F.col("new_users") + F.col("retained_users") + F.col("returning_users"),
        )
    )
    week_spine = date_spine(counts).filter(F.col("day") == week_start("day"))
    previous_week = counts.select(
        F.date_add("day", 7).alias("day"), F.col("active_users").alias("active_before")
    )
    return (
        week_spine.join(counts, "day", "left")
        .join(previous_week, "day", "left")
        .fillna(0)
        .select(
            day_key("day").alias("week"),
            "active_users",
            "new_users",
            "retained_users",
            "returning_users",
            (F.col("active_before") - F.col("retained_users")).alias("lost_users"),
        )
    )


def login_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's longest and current streaks of consecutive active days."""
    logins = read_table(spark, source, "logins")
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_name").orderBy("day"))
    )
    streaks = (
        active_days(logins)
        .withColumn("run", streak_id)
        .groupBy("user_name", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    all_days = filter_valid_days(
        filter_info_rows_with_user(logins).select("login_date").distinct(), "login_date"
    )
    streaks = streaks.withColumn(
        "is_current", F.col("last_day") == scalar_aggregate(all_days, F.max("day"))
    )
    return streaks.groupBy("user_name").agg(
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        day_key(F.min_by("first_day", F.struct(-F.col("days"), "first_day"))).alias(
            "longest_start"
        ),
        coalesce_zero(F.max(F.when(F.col("is_current"), F.col("days")))).alias(
            "current_days"
        ),
    )


def platform_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each month's users by the exact combination of platforms they used."""
    flags = {"on_pc": PC, "on_ios": IOS, "on_android": ANDROID}
    logins = filter_valid_days(
        filter_info_rows_with_user(read_table(spark, source, "logins")), "login_date"
    )
    users = logins.groupBy(
        F.floor(day_key("day") / 100).alias("month"), "user_name"
    ).agg(*(F.bool_or(platform() == name).alias(flag) for flag, name in flags.items()))
    counts = users.groupBy("month", *flags).agg(F.count("*").alias("user_count"))
    return counts.withColumn(
        "share",
        F.col("user_count") / F.sum("user_count").over(Window.partitionBy("month")),
    )
