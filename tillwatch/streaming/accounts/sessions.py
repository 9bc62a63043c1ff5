"""Streaming user sessionization and failed-login alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import MINUTE, utc_day_key
from tillwatch.operators.messages import is_action, is_failure, parse_logins
from tillwatch.operators.stretches import (
    session_pieces,
    stitch_sessions,
    whole_sessions,
)
from tillwatch.operators.windows import (
    ACCOUNT_INTERVAL,
    with_optional_watermark,
    sliding_aggregate,
)
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.streaming.rebuilding import IncrementalSessionizer
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

SESSION_PAUSE = 30 * MINUTE
ALERT_WINDOW = 5 * MINUTE
MIN_FAILURES = 5

SESSION_EVENTS = LiveTable(
    "session_events",
    "user_name string, ts timestamp, logged_out boolean",
    period="hour",
)
PARTIAL_SESSIONS = LiveTable(
    "session_pieces",
    "user_name string, first_at timestamp, last_at timestamp, messages bigint, logged_out boolean",
    key=("user_name", "first_at"),
    period="shelf",
)
SESSIONS = LiveTable(
    "login_sessions",
    "user_name string, started_at timestamp, ended_at timestamp, messages bigint, logged_out boolean",
    key=("user_name", "started_at"),
)
FAILED_LOGIN_ALERTS = LiveTable(
    "failed_login_alerts",
    "user_name string, window_start timestamp, failures bigint, successes bigint, ended_in_success boolean",
    key=("user_name", "window_start"),
)

SESSION_KEEPER = IncrementalSessionizer(
    SESSION_EVENTS,
    PARTIAL_SESSIONS,
    SESSIONS,
    keys=["user_name"],
    cut=partial(session_pieces, pause=SESSION_PAUSE),
    stitch=partial(stitch_sessions, pause=SESSION_PAUSE),
    sum_up=whole_sessions,
)


def start_login_sessions(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Maintain a table of user sessions, each ending at a logout or after 30 minutes of inactivity.

    A late event may merge two sessions, and a late logout may split one.
    """
    job = LiveJob(spark, settings, "login_sessions", MINUTE)
    events = (
        job.events("login", parse_logins)
        .filter(~is_failure())
        .withColumn("logged_out", is_action("LOGOUT"))
    )
    return job.start(
        events.select(SESSION_EVENTS.columns),
        partial(SESSION_KEEPER.advance, settings.target),
    )


def start_failed_login_alerts(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Alert on accounts with five or more failed logins in five minutes, flagging whether a success followed."""
    job = LiveJob(spark, settings, "failed_login_alerts", ACCOUNT_INTERVAL)
    attempts = with_optional_watermark(
        job.events("login", parse_logins).filter(is_action("LOGIN")), settings.lateness
    )

    def build_aggregates(second: Column) -> list[Column]:
        failed_at = F.when(second.isNotNull() & ~F.col("successful"), F.col("ts"))
        succeeded_at = F.when(second.isNotNull() & F.col("successful"), F.col("ts"))
        return [
            F.count(failed_at).alias("failures"),
            F.count(succeeded_at).alias("successes"),
            F.coalesce(F.max(succeeded_at) > F.max(failed_at), F.lit(False)).alias(
                "ended_in_success"
            ),
        ]

    windowed_counts = sliding_aggregate(
        attempts, ["user_name"], ALERT_WINDOW, MINUTE, build_aggregates
    )
    alerts = windowed_counts.filter(F.col("failures") >= MIN_FAILURES)
    return job.start_publishing(
        alerts.withColumn("day", utc_day_key("window_start")), FAILED_LOGIN_ALERTS
    )


def live_login_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_login_sessions` and return its output."""
    return SESSIONS.read(spark, replay(spark, source, start_login_sessions)).drop("day")


def live_failed_login_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_failed_login_alerts` and return its output."""
    return FAILED_LOGIN_ALERTS.read(
        spark, replay(spark, source, start_failed_login_alerts)
    ).drop("day")
