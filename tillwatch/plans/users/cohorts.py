"""Cohort retention, revenue and funnel analyses. A user's cohort is the day of their first registration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.accounts import active_days, cohorts
from tillwatch.operators.frames import scalar_aggregate
from tillwatch.operators.joins import repartition_by_keys
from tillwatch.operators.orders import attribute_order_values, fulfilled_headers
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_sales_tables, read_table


def _cohort_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cohort's daily retention rate, up to the last day with any activity."""
    members = cohorts(read_table(spark, source, "registrations"))
    activity = active_days(read_table(spark, source, "logins")).join(
        members, "user_name", "left"
    )
    retained_counts = materialize(
        activity.groupBy("cohort", "day").agg(F.count("*").alias("retained"))
    )
    cohort_spine = (
        _cohort_sizes(members)
        .withColumn("last_day", scalar_aggregate(retained_counts, F.max("day")))
        .filter(F.col("cohort") <= F.col("last_day"))
        .withColumn("day", F.explode(F.sequence("cohort", "last_day")))
    )
    return cohort_spine.join(retained_counts, ["cohort", "day"], "left").select(
        day_key("cohort").alias("cohort"),
        F.datediff("day", "cohort").alias("age_days"),
        "cohort_size",
        coalesce_zero("retained").alias("retained"),
        (coalesce_zero("retained") / F.col("cohort_size")).alias("retention"),
    )


def cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cohort's cumulative revenue per registered user by week since sign-up."""
    lines, headers, products = read_sales_tables(spark, source)
    registrations = read_table(spark, source, "registrations")
    members = cohorts(registrations)
    row_count = max(headers.count(), registrations.count())
    orders = repartition_by_keys(
        attribute_order_values(lines, headers, products, "user_name"),
        ["user_name", "day"],
        row_count,
    )
    daily_spend = orders.groupBy("user_name", "day").agg(F.sum("money").alias("money"))
    weekly_revenue = (
        repartition_by_keys(daily_spend, ["user_name"], row_count)
        .join(repartition_by_keys(members, ["user_name"], row_count), "user_name")
        .filter(F.col("day") >= F.col("cohort"))
        .groupBy(
            "cohort",
            F.floor(F.datediff("day", "cohort") / 7).cast("int").alias("age_weeks"),
        )
        .agg(
            F.count_distinct("user_name").alias("buyers"), F.sum("money").alias("money")
        )
    )
    cumulative_revenue = F.sum("money").over(
        Window.partitionBy("cohort").orderBy("age_weeks")
    )
    return (
        weekly_revenue.withColumn("money_so_far", cumulative_revenue)
        .join(_cohort_sizes(members), "cohort")
        .select(
            day_key("cohort").alias("cohort"),
            "age_weeks",
            "cohort_size",
            "buyers",
            F.col("money").cast("double").alias("money_sum"),
            (F.col("money_so_far").cast("double") / F.col("cohort_size")).alias(
                "value_per_user"
            ),
        )
    )


def signup_funnel(spark: SparkSession, source: str, days: int = 14) -> DataFrame:
    """Count each cohort's users who become active, then order, then order on a second day, within ``days`` days."""
    members = cohorts(read_table(spark, source, "registrations"))
    orders = fulfilled_headers(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
    )
    in_conversion_window = F.datediff("day", "cohort").between(0, days - 1)

    # Deduplicate both logins and orders to one row per user and day before joining.
    users = (
        members.join(
            active_days(read_table(spark, source, "logins")), "user_name", "left"
        )
        .groupBy("user_name", "cohort")
        .agg(F.min(F.when(in_conversion_window, F.col("day"))).alias("first_active"))
        .join(orders.select("user_name", "day").distinct(), "user_name", "left")
        .groupBy("user_name", "cohort", "first_active")
        .agg(
            F.count_if(
                in_conversion_window & (F.col("day") >= F.col("first_active"))
            ).alias("order_days")
        )
    )
    return users.groupBy(day_key("cohort").alias("cohort")).agg(
        F.count("*").alias("registered"),
        F.count("first_active").alias("activated"),
        F.count_if(F.col("order_days") >= 1).alias("ordered"),
        F.count_if(F.col("order_days") >= 2).alias("reordered"),
    )
