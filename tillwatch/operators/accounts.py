"""User activity metrics from the warehouse's login and registration logs.

The warehouse counts a row only if its level is exactly INFO, whereas the live feeds count everything but
errors. The two are not expected to match; the reconciliation audits measure the discrepancy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.frames import filter_valid_days
from tillwatch.operators.joins import repartition_by_keys


def filter_info_rows(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("log_level") == "INFO")


def filter_info_rows_with_user(log_df: DataFrame) -> DataFrame:
    return filter_info_rows(log_df).filter(F.col("user_name").isNotNull())


def daily_active_users(logins: DataFrame) -> DataFrame:
    """Return ``dau`` and ``distinct_users`` for each valid day.

    ``dau`` is the published metric. It counts distinct rows across all columns, so a user counts once for every
    combination of action and client; ``distinct_users`` counts distinct user names.
    """
    keys = ["login_date", "user_name"]
    per_user = (
        repartition_by_keys(filter_info_rows(logins), keys, logins.count())
        .distinct()
        .groupBy(keys)
        .count()
    )
    per_day = per_user.groupBy("login_date").agg(
        F.sum("count").alias("dau"), F.count("user_name").alias("distinct_users")
    )
    return filter_valid_days(per_day, "login_date").drop("login_date")


def daily_registrations(registrations: DataFrame) -> DataFrame:
    """Return the registration count ``regCnt`` for each valid day, without deduplicating rows or users."""
    per_day = (
        filter_info_rows(registrations)
        .groupBy("reg_time")
        .agg(F.count("*").alias("regCnt"))
    )
    return filter_valid_days(per_day, "reg_time").drop("reg_time")


def active_days(logins: DataFrame) -> DataFrame:
    """Deduplicate logins to one row per ``user_name`` and ``day``."""
    user_days = (
        filter_info_rows_with_user(logins).select("user_name", "login_date").distinct()
    )
    return filter_valid_days(user_days, "login_date").drop("login_date")


def cohorts(registrations: DataFrame) -> DataFrame:
    """Return each user's first registration date as ``cohort``."""
    signups = filter_valid_days(
        filter_info_rows_with_user(registrations).select("user_name", "reg_time"),
        "reg_time",
    )
    return signups.groupBy("user_name").agg(F.min("day").alias("cohort"))
