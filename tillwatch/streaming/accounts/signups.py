"""Streaming registration counts and sign-up activation tracking."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import MICROS, MINUTE, add_seconds
from tillwatch.functions.shop import total
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import parse_logins, parse_registrations, successful
from tillwatch.operators.running import running_aggregates
from tillwatch.operators.windows import ACCOUNT_INTERVAL, with_window_labels
from tillwatch.session import cached
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sources.schemas import MESSAGE_ID
from tillwatch.streaming.rebuilding import to_epoch_hour
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

ACTIVATION_SECONDS = 30 * MINUTE
SIGNUP_COLUMNS = [*MESSAGE_ID, "user_name", "registered_at"]

REGISTRATIONS = LiveTable(
    "today_reg",
    "time bigint, date bigint, regCnt bigint",
    key=("time",),
    documents=True,
)
LOGIN_TIMES = LiveTable(
    "login_times", "user_name string, ts timestamp, logins bigint", period="hour"
)
ACTIVATIONS = LiveTable(
    "signup_activations",
    "topic string, partition_id bigint, msg_offset bigint, user_name string, registered_at timestamp, "
    "logins bigint, first_login_at timestamp",
    key=MESSAGE_ID,
    period="hour",
)


def start_registrations(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Publish registration counts per 10-second window, without deduplicating resent messages or repeat users.

    In wall-clock mode, idle intervals publish 0.
    """
    job = LiveJob(spark, settings, "registrations", ACCOUNT_INTERVAL)
    signups = job.in_windows(
        job.with_ticks(successful(job.events("registration", parse_registrations)))
    )
    counts = signups.groupBy("window").agg(F.count("msg_offset").alias("regCnt"))
    return job.start_publishing(with_window_labels(counts), REGISTRATIONS)


def with_post_signup_logins(
    signups: DataFrame, login_times: DataFrame, window_seconds: int
) -> DataFrame:
    """Add each sign-up's login count and first login time within ``window_seconds`` after ``registered_at``.

    A range join would pair every sign-up with every login for a high-volume user. Instead, compute running
    aggregates in reverse time order, in one-second blocks, and evaluate them at both bounds of each range.
    """
    negated_signup_micros = -F.unix_micros("registered_at")
    bounds = F.posexplode(
        F.array(
            negated_signup_micros, negated_signup_micros - window_seconds * MICROS - 1
        )
    ).alias("is_beyond", "ago")
    logins = login_times.withColumn("ago", -F.unix_micros("ts")).withColumn(
        "login", F.col("ago")
    )
    timeline = union_by_name(
        signups.select(*SIGNUP_COLUMNS, bounds),
        logins.select("user_name", "ago", "logins", "login"),
    )
    timeline = timeline.withColumn("block", F.floor(F.col("ago") / MICROS))
    cumulative = running_aggregates(
        timeline, ["user_name"], ["ago"], {"logins": F.sum, "login": F.max}
    )

    login_count = total(F.col("logins_so_far") * (1 - 2 * F.col("is_beyond")))
    first_login_at = F.when(login_count > 0, F.timestamp_micros(-F.max("login_so_far")))
    bounds_by_signup = cumulative.filter(F.col("is_beyond").isNotNull()).groupBy(
        SIGNUP_COLUMNS
    )
    return bounds_by_signup.agg(
        login_count.alias("logins"), first_login_at.alias("first_login_at")
    )


def advance_activations(target: str, events: DataFrame, batch_id: int) -> None:
    """Store a batch's logins, then recompute activations for the affected users and hours from the login history."""
    spark = events.sparkSession
    join_keys = ["user_name", "hour"]
    with cached(events):
        new_logins = (
            events.filter(~F.col("is_signup"))
            .groupBy("user_name", "ts")
            .agg(F.count("*").alias("logins"))
        )
        LOGIN_TIMES.write(
            new_logins.withColumn("hour", to_epoch_hour("ts")), target, batch_id
        )

        candidate_hours = F.array(
            to_epoch_hour(add_seconds("ts", -ACTIVATION_SECONDS)), to_epoch_hour("ts")
        )
        affected_keys = events.select(
            "user_name", F.explode(candidate_hours).alias("hour")
        ).distinct()
        hours = {row.hour for row in affected_keys.select("hour").distinct().collect()}
        existing_activations = lookup_join(
            ACTIVATIONS.recall(spark, target, hours, batch_id), affected_keys, join_keys
        )
        signups = union_by_name(
            existing_activations,
            events.filter("is_signup").withColumnRenamed("ts", "registered_at"),
        ).select(SIGNUP_COLUMNS)

        logins = LOGIN_TIMES.recall(
            spark, target, hours | {hour + 1 for hour in hours}, batch_id + 1
        )
        logins = lookup_join(
            logins, signups.select("user_name").distinct(), ["user_name"]
        )
        updated_activations = with_post_signup_logins(
            signups, logins, ACTIVATION_SECONDS
        ).withColumn("hour", to_epoch_hour("registered_at"))
        ACTIVATIONS.replace(existing_activations, updated_activations, target, batch_id)


def start_signup_activation(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Match the sign-up and login feeds to track whether each new user logs in within 30 minutes.

    Sign-ups are published immediately and updated as logins arrive; either feed may lag behind the other.
    """
    settings.subscription.require_topics_per_feed()
    job = LiveJob(spark, settings, "signup_activation", MINUTE)
    events = union_by_name(
        successful(job.events("registration", parse_registrations)).withColumn(
            "is_signup", F.lit(True)
        ),
        successful(job.events("login", parse_logins)).withColumn(
            "is_signup", F.lit(False)
        ),
    )
    return job.start(
        events.select(*MESSAGE_ID, "user_name", "ts", "is_signup"),
        partial(advance_activations, settings.target),
    )


def live_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_registrations` and return the published documents."""
    return REGISTRATIONS.read(spark, replay(spark, source, start_registrations)).drop(
        "day"
    )


def live_signup_activation(spark: SparkSession, source: str) -> DataFrame:
    """Replay the archived feeds through :func:`start_signup_activation` and return its output."""
    return ACTIVATIONS.read(spark, replay(spark, source, start_signup_activation)).drop(
        "hour"
    )
