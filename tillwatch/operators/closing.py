"""Daily watermarks in offset order, so that late-data detection doesn't depend on batch boundaries.

A message closes every UTC day that ended at or before its ``ts`` minus the allowed lateness. A message is late if
one with a strictly smaller offset closes its day. Offsets are compared across topics and partitions.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import add_seconds, utc_day_key
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.sinks.scratch import materialize


def day_watermarks(messages: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Return each message's watermark ``day`` (the earliest day it leaves open) and its offset as ``reached_at``."""
    watermark_day = utc_day_key(add_seconds("ts", -int(lateness.total_seconds())))
    return messages.select(
        watermark_day.alias("day"), F.col("msg_offset").alias("reached_at")
    )


def compute_closing_offsets(
    *day_dfs: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return the ``closed_at`` offset (null if open) for each ``day`` in :func:`day_watermarks` and any other inputs.

    ``store`` materializes the result by writing it and reading it back. Otherwise every use would rescan the feed,
    and a join, lacking statistics to show the result is small, would shuffle each day's messages into one task.
    """
    min_offsets = (
        union_by_name(*day_dfs)
        .groupBy("day")
        .agg(F.min("reached_at").alias("reached_at"))
    )
    later_days = Window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return store(
        min_offsets.withColumn("closed_at", F.min("reached_at").over(later_days))
    )


def with_late_flag(df: DataFrame, closing_offsets: DataFrame) -> DataFrame:
    """Add ``is_late`` from ``day`` and ``msg_offset``, given :func:`compute_closing_offsets` for all days in ``df``."""
    # Taking ``day`` from the closing offsets and using explicit null checks lets a filter for specific days' late rows
    # be pushed down to the closing offsets. If none of those days is closed, Spark skips scanning ``df`` entirely.
    joined = lookup_join(closing_offsets.select("day", "closed_at"), df, ["day"])
    is_late = (
        F.isnotnull("closed_at")
        & F.isnotnull("msg_offset")
        & (F.col("closed_at") < F.col("msg_offset"))
    )
    return joined.withColumn("is_late", is_late).drop("closed_at")
