"""Maintain one profile row per user by incrementally upserting newly loaded days."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key, text_of
from tillwatch.operators.accounts import cohorts, filter_info_rows_with_user
from tillwatch.operators.frames import filter_valid_days
from tillwatch.sinks.scratch import new_scratch_path
from tillwatch.sinks.versions import VersionedTable
from tillwatch.sources.schemas import DAY_COLUMNS
from tillwatch.sources.warehouse import scan_days

# Profiles store login counts per day instead of a total. Reloading a day overwrites that day's entry, so
# loads are idempotent and independent of batching and order. The map has at most one entry per date.
PROFILE_SCHEMA = (
    "user_name string, registered_day bigint, logins_by_day map<bigint, bigint>"
)

# Default dates on which a new load batch starts.
SAMPLE_LOAD_START_DATES = (dt.date(2024, 3, 12), dt.date(2024, 3, 13))


def user_activity_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    load_starts: Sequence[dt.date] = SAMPLE_LOAD_START_DATES,
) -> DataFrame:
    """Upsert logins and registrations for a date range (all dates by default) into the user profile table.

    The range is split into consecutive batches at ``load_starts``, and each batch is committed separately.
    Returns the stored profiles.
    """
    table = profile_table(spark, target or new_scratch_path(spark, "warehouse"))
    logs = {
        name: scan_days(spark, source, name, first, last)
        for name in ("logins", "registrations")
    }
    boundaries = [
        text_of(day)
        for day in sorted(load_starts)
        if (first or dt.date.min) < day <= (last or dt.date.max)
    ]
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        upsert_profiles(
            table,
            *(
                _filter_date_range(df, DAY_COLUMNS[name], start, end)
                for name, df in logs.items()
            ),
        )
    return read_profiles(table)


def profile_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/user_profiles", PROFILE_SCHEMA)


def upsert_profiles(
    table: VersionedTable, logins: DataFrame, registrations: DataFrame
) -> None:
    """Insert new users and update existing ones from a batch of complete days."""
    daily_counts = filter_valid_days(
        filter_info_rows_with_user(logins).groupBy("user_name", "login_date").count(),
        "login_date",
    )
    updates = daily_counts.groupBy("user_name").agg(
        F.map_from_entries(F.collect_list(F.struct(day_key("day"), "count"))).alias(
            "loaded"
        )
    )
    empty_map = F.create_map().cast("map<bigint, bigint>")
    logins_by_day = F.map_zip_with(
        F.coalesce("logins_by_day", empty_map),
        F.coalesce("loaded", empty_map),
        lambda day, stored, new: F.coalesce(new, stored),
    )
    users = (
        table.read()
        .join(updates, "user_name", "full")
        .join(cohorts(registrations), "user_name", "full")
    )
    merged = users.select(
        "user_name",
        F.least("registered_day", day_key("cohort")).alias("registered_day"),
        logins_by_day.alias("logins_by_day"),
        F.lit(0).alias("part"),
    )
    table.commit(merged)


def read_profiles(table: VersionedTable) -> DataFrame:
    """Return each user's registration day, first and last active days, active day count and login count."""
    days = F.map_keys("logins_by_day")
    login_rows = F.aggregate(
        F.map_values("logins_by_day"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return table.read().select(
        "user_name",
        "registered_day",
        F.array_min(days).alias("first_active_day"),
        F.array_max(days).alias("last_active_day"),
        F.size(days).cast("long").alias("active_days"),
        login_rows.alias("login_rows"),
    )


def _filter_date_range(
    df: DataFrame, day_column: str, start: str | None, end: str | None
) -> DataFrame:
    if start:
        df = df.filter(F.col(day_column) >= start)
    if end:
        df = df.filter(F.col(day_column) < end)
    return df
