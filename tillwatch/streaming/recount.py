"""Backfill of days for which a live job dropped messages that arrived behind its watermark."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import to_day_key
from tillwatch.session import run_concurrently
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.scratch import new_scratch_path
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sources.feeds import ALL_TOPICS, Subscription
from tillwatch.streaming.compaction import (
    recover_staged_days,
    get_latest_revision,
    replace_day,
)
from tillwatch.streaming.dashboard import SHOP_JOBS, SHOP_TABLES
from tillwatch.streaming.runner import LiveSettings, JobStarter, run

# Local days and sliding windows overlap the adjacent UTC days.
RECOUNT_MARGIN = dt.timedelta(days=1)


def recount_days(
    spark: SparkSession,
    settings: LiveSettings,
    first: dt.date | None,
    last: dt.date,
    tables: Iterable[LiveTable],
    *starters: JobStarter,
) -> list[str]:
    """Rerun windowed jobs over closed days of an archived feed and overwrite the live results for those days.

    Running this nightly for the day that has just passed the lateness threshold adds the late data while keeping
    the live jobs' state bounded. Revenue is recomputed at current prices, since the price list has no history.
    Only the ``tables`` that the jobs write are backfilled, and their names are returned. Other days are left
    unchanged, an interrupted run loses no days, and reruns are idempotent.
    """
    recount_settings = replace(
        settings,
        target=new_scratch_path(spark, "recount"),
        drain=True,
        lateness=None,
        index=None,
        days=(first and first - RECOUNT_MARGIN, last + RECOUNT_MARGIN),
    )
    run(spark, recount_settings, *starters)

    def backfill_day(table: LiveTable, day: int, revisions: list[int]) -> None:
        recounted = table.read(spark, recount_settings.target, [day])
        latest_revision = get_latest_revision(spark, settings.target, table, day)
        if not replace_day(
            table,
            recounted,
            settings.target,
            day,
            after=latest_revision,
            rebalance=len(revisions) > 1,
        ):
            raise RuntimeError(f"a live job is still revising {day} in {table.name}")
        if settings.index:
            table.mirror(
                recounted.withColumn("revision", F.lit(latest_revision | 1)),
                settings.index,
            )

    written_tables = [
        table for table in tables if table.exists(spark, recount_settings.target)
    ]
    tasks = []
    for table in written_tables:
        recover_staged_days(spark, settings.target, table)
        days = table.revisions(spark, recount_settings.target)
        tasks += [
            (table, day, days[day])
            for day in days
            if to_day_key(first or dt.date.min) <= day <= to_day_key(last)
        ]
    run_concurrently(spark, lambda task: backfill_day(*task), tasks)
    return [table.name for table in written_tables]


def recount_dashboard(
    spark: SparkSession,
    archive: str,
    store: str,
    run_date: dt.date,
    first: dt.date | None = None,
    last: dt.date | None = None,
    index: SearchIndex | None = None,
) -> list[str]:
    """Recompute users, registrations, orders and best sellers before the run date, optionally for a date range."""
    settings = LiveSettings(
        Subscription(archive, ALL_TOPICS, "recount", "earliest"), store, index=index
    )
    last = min(last or run_date, run_date - dt.timedelta(days=1))
    return recount_days(spark, settings, first, last, SHOP_TABLES, *SHOP_JOBS)
