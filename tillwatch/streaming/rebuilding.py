"""Incremental sessionization (baskets, sessions, episodes) of late and out-of-order events.

Spark's session windows emit a session only once a watermark has closed it, and drop events later than that.
Here events are partitioned by hour and aggregated into *segments* that never cross an hour boundary. Each batch
recomputes the segments of the affected hours, merges them with the adjacent stored segments and writes the diff.
Open sessions are visible immediately, late events are never dropped, and a batch reads only nearby partitions.

Segments are partitioned by *interval bucket* (the ``shelf`` column). A session is assigned to the bucket that
contains its start time, at the lowest level whose bucket width exceeds its duration. All sessions near a given
hour are therefore found in a few buckets, regardless of their duration.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import HOUR, slot, utc_day_key
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.session import cached, run_concurrently
from tillwatch.sinks.live_tables import LiveTable

# Bucket width for each level, in hours. A bucket ID is encoded as bucket index * 10 + level.
INTERVAL_BUCKET_HOURS = (1, 8, 64, 512, 4096, 10**8)


def to_epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return slot(ts, HOUR)


def get_interval_bucket(start: Column | str, end: Column | str) -> Column:
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    levels = enumerate(hours * HOUR for hours in INTERVAL_BUCKET_HOURS)
    return F.coalesce(
        *(
            F.when(seconds < width, slot(start, width) * 10 + level)
            for level, width in levels
        )
    )


def get_nearby_buckets(hours: Collection[int]) -> set[int]:
    """Return the buckets that may hold sessions overlapping the given hours or the hours adjacent to them."""
    return {
        bucket_index * 10 + level
        for hour in hours
        for level, width in enumerate(INTERVAL_BUCKET_HOURS)
        for bucket_index in range((hour - 1) // width - 1, (hour + 1) // width + 1)
    }


@dataclass(frozen=True)
class IncrementalSessionizer:
    """Maintains a session table from ``events``, which must have a ``ts`` column.

    Segments are stored in ``pieces``. Sessions are stored in ``stretches``, partitioned by the day of ``ended_at``.

    :param cut: aggregates the events of whole hours into segments spanning ``first_at`` to ``last_at``.
    :param stitch: adds the session's ``started_at`` to each segment. A one-hour gap always ends a session.
    :param sum_up: aggregates sessionized segments into sessions.
    """

    events: LiveTable
    pieces: LiveTable
    stretches: LiveTable
    keys: Sequence[str]
    cut: Callable[[DataFrame], DataFrame]
    stitch: Callable[[DataFrame], DataFrame]
    sum_up: Callable[[DataFrame], DataFrame]

    def advance(self, target: str, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        key_and_hour = [*self.keys, "hour"]
        hours = self.events.write(
            batch_df.withColumn("hour", to_epoch_hour("ts")), target, batch_id
        )
        if not hours:
            return
        affected_keys = (
            self.events.read_batch(spark, target, batch_id, hours)
            .select(key_and_hour)
            .distinct()
        )
        events = lookup_join(
            self.events.recall(spark, target, hours, batch_id + 1),
            affected_keys,
            key_and_hour,
        )
        nearby_segments = self.pieces.recall(
            spark, target, get_nearby_buckets(hours), batch_id
        )

        def build_sessions(sessionized: DataFrame) -> DataFrame:
            return self.sum_up(sessionized).withColumn("day", utc_day_key("ended_at"))

        with cached(
            nearby_segments.join(affected_keys, list(self.keys), "semi")
        ) as old:
            unaffected = old.withColumn("hour", to_epoch_hour("first_at")).join(
                affected_keys, key_and_hour, "anti"
            )
            segments = self.stitch(
                union_by_name(unaffected, self.cut(events)).select(self.pieces.columns)
            )
            ended_at = F.max("last_at").over(
                Window.partitionBy(*self.keys, "started_at")
            )
            with cached(
                segments.withColumn(
                    "shelf", get_interval_bucket("started_at", ended_at)
                )
            ) as new:
                changes = {
                    self.pieces: (old, new),
                    self.stretches: (
                        build_sessions(self.stitch(old)),
                        build_sessions(new),
                    ),
                }
                run_concurrently(
                    spark,
                    lambda table: table.replace(*changes[table], target, batch_id),
                    changes,
                )
