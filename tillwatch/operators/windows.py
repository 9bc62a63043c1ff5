"""Time windows and windowed aggregations. Every function accepts both batch and streaming DataFrames."""

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import DAY, add_seconds, timestamp_key, utc_day_key
from tillwatch.functions.shop import total
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import GAUGES
from tillwatch.sources.schemas import MESSAGE_ID

UTC = "UTC"

# Window durations of the live dashboard metrics, in seconds.
HOST_INTERVAL = 5
ACCOUNT_INTERVAL = 10
ORDER_INTERVAL = 30

# The largest backward clock shift within a time zone, and the largest offset between two time zones.
MAX_DST_SHIFT = dt.timedelta(hours=2)
MAX_TIME_ZONE_DIFFERENCE = dt.timedelta(hours=26)


def with_optional_watermark(
    df: DataFrame, lateness: dt.timedelta | None, column: str = "ts"
) -> DataFrame:
    """Set a watermark of ``lateness`` so that a stream can evict expired window state and drop late rows.

    If ``lateness`` is None, all state is retained and no row is dropped, however late it arrives.
    """
    if lateness is None:
        return df
    return df.withWatermark(column, f"{int(lateness.total_seconds())} seconds")


def with_tumbling_window(
    df: DataFrame,
    seconds: int,
    time_zone: Column | str = UTC,
    lateness: dt.timedelta | None = None,
) -> DataFrame:
    """Add the tumbling ``window`` that contains ``ts`` in local time; the time zone may vary by row.

    Spark aligns windows to UTC, so timestamps are first converted to local time. This keeps windows
    aligned to local midnight across DST transitions.
    """
    if isinstance(time_zone, str) and time_zone == UTC:
        return with_optional_watermark(df, lateness).withColumn(
            "window", F.window("ts", f"{seconds} seconds")
        )
    if lateness is not None:
        lateness += (
            MAX_DST_SHIFT if isinstance(time_zone, str) else MAX_TIME_ZONE_DIFFERENCE
        )
    local_df = df.withColumn("local_ts", F.from_utc_timestamp("ts", time_zone))
    return with_optional_watermark(local_df, lateness, "local_ts").withColumn(
        "window", F.window("local_ts", f"{seconds} seconds")
    )


def with_daily_window(
    df: DataFrame, time_zone: Column | str = UTC, lateness: dt.timedelta | None = None
) -> DataFrame:
    """Add the calendar day as ``window``. State keyed by it resets at midnight without a restart."""
    return with_tumbling_window(df, DAY, time_zone, lateness)


def with_window_labels(df: DataFrame) -> DataFrame:
    """Replace ``window`` with the timestamp key (``time``) and day key (``day`` and ``date``) of its start."""
    start = F.col("window.start")
    return df.withColumns(
        {
            "time": timestamp_key(start),
            "day": utc_day_key(start),
            "date": utc_day_key(start),
        }
    ).drop("window")


def sliding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    duration: int,
    slide: int,
    aggregates: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate by ``keys`` and ``window_start`` over windows of ``duration`` seconds that start every ``slide``.

    Grouping directly by a sliding window would duplicate each row, and keep a state row, for every window that
    contains it. Here one state row holds all the windows that start within ``duration`` seconds, so each row is
    copied only twice. ``aggregates`` receives a row's offset from the window start in whole seconds, or null if
    the row is outside the window. The result may include empty windows.
    """
    spans = df.select(
        "*", F.window("ts", f"{2 * duration} seconds", f"{duration} seconds")
    )
    spans = spans.withColumn(
        "elapsed", F.unix_seconds("ts") - F.unix_seconds("window.start")
    )

    def aggregate_window(offset: int) -> Column:
        elapsed = F.when(
            F.col("elapsed").between(offset, offset + duration - 1),
            F.col("elapsed") - offset,
        )
        return F.struct(
            add_seconds("window.start", offset).alias("window_start"),
            *aggregates(elapsed),
        )

    windows = F.array(*map(aggregate_window, range(0, duration, slide)))
    return (
        spans.groupBy("window", *keys)
        .agg(windows.alias("windows"))
        .select(*keys, F.inline("windows"))
    )


def share_via_shuffle(
    events: DataFrame, *columns: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Select and repartition columns of parsed messages so that several plan branches can reuse the exchange.

    Otherwise each branch would read and parse the feed again. Exchange reuse requires identical column pruning
    in all branches, so every column is a partition key. The message ids are included to avoid skew.
    Only the first branch may be stateful, because Spark does not propagate watermarks through a reused exchange.

    Metrics listed in ``summed`` must only ever be summed. They are pre-aggregated map-side, which removes the skew.
    They aren't partition keys, so the same shuffle also serves a :func:`partial_distinct_count` of the columns.
    """
    if summed:
        shuffled = deduplicate_map_side(
            events.select(*columns, *summed), columns, summed
        ).repartition(*columns)
        # Pass the metrics through a generator so that no branch can prune them.
        return shuffled.select(*columns, F.inline(F.array(F.struct(*summed))))
    return events.select(*MESSAGE_ID, *columns).repartition(*MESSAGE_ID, *columns)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream and add ``is_new``, true if all of a group's rows have the current micro-batch's timestamp."""
    is_new = (F.min("read_at") == F.max("read_at")).alias("is_new")
    return (
        stream.withColumn("read_at", F.current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, is_new)
    )


def deduplicate_map_side(
    df: DataFrame, columns: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Partially deduplicate rows by ``columns``, without a shuffle or state.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one task. Running
    this first keeps one row per key and Arrow batch, with the ``summed`` columns totalled over its duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch).select([*columns, *summed]).flatten()
            indexed = table.append_column("row", pa.array(np.arange(batch.num_rows)))
            grouped = indexed.group_by(
                [name for name in table.column_names if name not in summed],
                use_threads=False,
            )
            aggregated = grouped.aggregate(
                [("row", "min"), *((name, "sum") for name in summed)]
            )
            first_rows = batch.take(aggregated["row_min"].combine_chunks())
            sums = {name: aggregated[f"{name}_sum"].combine_chunks() for name in summed}
            yield pa.record_batch(
                [sums.get(name, first_rows[name]) for name in batch.column_names],
                schema=batch.schema,
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, *columns: str, thin: bool = True) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, on its first occurrence.

    ``thin`` enables map-side deduplication. Disable it if the input has already been through
    :func:`deduplicate_map_side` and partitioned by these columns, or it will be shuffled again.
    """
    selected = df.select(*columns)
    return (
        deduplicate_map_side(selected, columns) if thin and df.isStreaming else selected
    ).dropDuplicates()


def partial_distinct_count(
    df: DataFrame, keys: Sequence[str], column: str, alias: str, thin: bool = True
) -> DataFrame:
    """Build an input for :func:`sum_partial_aggregates` that gives the exact distinct count of ``column`` per group."""
    return deduplicate_stream(df, *keys, column, thin=thin).select(
        *keys, F.lit(1).alias(alias)
    )


def sum_partial_aggregates(keys: Sequence[str], *partials: DataFrame) -> DataFrame:
    """Union the partial aggregates and sum every non-key column by ``keys``; missing metrics default to 0.

    This combines several metrics with a single aggregation and no join, so it also works on streams.
    """
    combined = union_by_name(*partials)
    return combined.groupBy(*keys).agg(
        *(total(name).alias(name) for name in combined.columns if name not in keys)
    )


def host_means(windowed_samples: DataFrame) -> DataFrame:
    """Average each gauge per window, host and kind. A host's network interfaces are averaged together."""
    means = (F.avg(gauge).alias(gauge) for gauge in GAUGES)
    return with_window_labels(
        windowed_samples.groupBy("window", "hostname", "kind").agg(*means)
    )
