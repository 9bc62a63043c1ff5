"""Intermediate datasets from the account logs to the active-user and registration reports, over the full history."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import accounts
from tillwatch.operators.frames import date_spine
from tillwatch.plans.nightly import reports
from tillwatch.sinks.scratch import materialize, new_scratch_path
from tillwatch.sources.warehouse import read_table


def _fill_date_gaps(metrics: DataFrame) -> DataFrame:
    metrics = materialize(metrics)
    return reports.fill_missing_days(date_spine(metrics), metrics)


def counted_logins(spark: SparkSession, source: str) -> DataFrame:
    """Return the login rows whose log level the nightly report accepts."""
    return accounts.filter_info_rows(read_table(spark, source, "logins"))


def active_user_history(spark: SparkSession, source: str) -> DataFrame:
    """Count daily active users, by distinct rows and by distinct user names."""
    return _fill_date_gaps(
        accounts.daily_active_users(
            read_table(spark, source, "logins", extra_columns=True)
        )
    )


def registration_history(spark: SparkSession, source: str) -> DataFrame:
    """Count registrations per day."""
    return _fill_date_gaps(
        accounts.daily_registrations(read_table(spark, source, "registrations"))
    )


def republish_registrations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill only the registration report for every day, and return the stored documents."""
    target = target or new_scratch_path(spark, "reports")
    reports.REGISTRATIONS.publish(registration_history(spark, source), target)
    return reports.REGISTRATIONS.read(spark, target)
