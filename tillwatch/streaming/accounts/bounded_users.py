"""Streaming daily active users (DAU) with bounded state and a side output for late logins."""

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import utc_day_key
from tillwatch.operators.closing import (
    compute_closing_offsets,
    day_watermarks,
    with_late_flag,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import parse_logins
from tillwatch.operators.windows import (
    ACCOUNT_INTERVAL,
    sum_partial_aggregates,
    aggregate_with_new_flag,
    with_daily_window,
    share_via_shuffle,
)
from tillwatch.session import cached
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.snapshots import SnapshotTable
from tillwatch.sources.schemas import MESSAGE_ID
from tillwatch.streaming.accounts.active_users import DAU
from tillwatch.streaming.runner import LiveJob, LiveSettings, collect_day_keys, replay

DEFAULT_LATENESS = dt.timedelta(minutes=10)

# Spark's watermark closes a day between batches, while offsets can close it mid-batch. This extra state retention
# ensures that offsets alone determine lateness, even for a login with the same offset as the closing message.
_STATE_MARGIN = dt.timedelta(days=1)

BOUNDED_DAU = LiveTable(
    "bounded_dau", "dau bigint, late_logins bigint", whole_days=True
)
LOGINS_AFTER_CLOSING = LiveTable(
    "logins_after_closing",
    "topic string, partition_id bigint, msg_offset bigint, ts timestamp, user_name string",
)
CLOSED_DAYS = SnapshotTable(
    "closed_days", "day bigint, reached_at bigint, closed_at bigint"
)


def start_bounded_dau(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Publish running DAU for each open UTC day, evict expired state, and write late logins to a side output.

    Allowed lateness defaults to ten minutes. Batches must arrive in offset order; order within a batch
    doesn't matter. This job is a replacement for the ``dau`` job and writes the same documents.
    """
    settings = replace(
        settings,
        lateness=DEFAULT_LATENESS if settings.lateness is None else settings.lateness,
    )
    job = LiveJob(spark, settings, "bounded_dau", ACCOUNT_INTERVAL)
    # Keep messages other than successful logins, with a null user, because they also advance the watermark.
    parsed = job.parsed("login", parse_logins).withColumn(
        "user_name", F.when(F.col("successful"), F.col("user_name"))
    )
    messages = share_via_shuffle(
        with_daily_window(parsed, lateness=settings.lateness + _STATE_MARGIN),
        "window",
        "ts",
        "user_name",
    )
    users = aggregate_with_new_flag(
        messages, ["window", "user_name"], F.min("msg_offset").alias("msg_offset")
    )
    new_users = users.filter(F.col("is_new")).select(
        utc_day_key("window.start").alias("day"), "user_name", "msg_offset"
    )
    message_rows = messages.select(
        utc_day_key("ts").alias("day"), "user_name", *MESSAGE_ID, "ts"
    )
    return job.start(
        union_by_name(new_users, message_rows), partial(_process_batch, job)
    )


def _process_batch(job: LiveJob, batch: DataFrame, batch_id: int) -> None:
    """Update daily totals from a batch with one row per message, plus a null-``ts`` row per new (day, user) pair."""
    spark = batch.sparkSession
    target = job.settings.target
    with cached(batch):
        messages = batch.filter(F.col("ts").isNotNull())
        previous_offsets = CLOSED_DAYS.read(spark, target, before_batch=batch_id)
        write_snapshot = partial(CLOSED_DAYS.write, target=target, batch_id=batch_id)
        closing_offsets = compute_closing_offsets(
            day_watermarks(messages, job.settings.lateness),
            messages.select("day"),
            previous_offsets,
            store=write_snapshot,
        )
        logins = with_late_flag(
            batch.filter(F.col("user_name").isNotNull()), closing_offsets
        )

        late_logins = logins.filter(F.col("ts").isNotNull() & F.col("is_late"))
        new_users = logins.filter(F.isnull("ts") & ~F.col("is_late"))
        days_with_new_users = collect_day_keys(new_users)
        changed_days = days_with_new_users | set(
            LOGINS_AFTER_CLOSING.write(late_logins, target, batch_id)
        )
        totals = sum_partial_aggregates(
            ["day"],
            new_users.select("day", F.lit(1).alias("dau")),
            late_logins.select("day", F.lit(1).alias("late_logins")),
            BOUNDED_DAU.recall(spark, target, changed_days, batch_id),
        )
        BOUNDED_DAU.write(totals, target, batch_id)
    job.publish(
        DAU,
        BOUNDED_DAU.read_batch(spark, target, batch_id, days_with_new_users).withColumn(
            "time", job.now()
        ),
        batch_id,
    )


def bounded_dau(spark: SparkSession, target: str) -> DataFrame:
    """Return the DAU, late login count and closed flag for each day."""
    daily_totals = BOUNDED_DAU.read(spark, target).join(
        CLOSED_DAYS.read(spark, target), "day"
    )
    return daily_totals.select(
        F.col("day").alias("date"),
        "dau",
        "late_logins",
        F.col("closed_at").isNotNull().alias("closed"),
    )


def live_dau_bounded_state(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_bounded_dau` and return its daily totals."""
    return bounded_dau(spark, replay(spark, source, start_bounded_dau))
