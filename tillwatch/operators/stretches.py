"""Gap-based sessionization of events by key, for baskets, sessions, episodes and inactivity gaps.

Window functions never run over a key's raw events. Events are first pre-aggregated per *cell*, a time
bucket as long as the inactivity timeout, so no timeout can occur within it. The number of rows sorted
per key is then bounded by the length of the history rather than by the key's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import add_seconds, slot
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import running_sums


def stitch(
    pieces: DataFrame,
    keys: Sequence[Column | str],
    pause: int,
    final: Column | None = None,
) -> DataFrame:
    """Add ``started_at``, the start time of the session that each segment in ``pieces`` belongs to.

    Segments span ``first_at`` to ``last_at`` and must not overlap. A session ends before a gap of more
    than ``pause`` seconds, or after a segment for which ``final`` is true.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_at")
    is_continuation = F.col("first_at") <= add_seconds(
        F.lag("last_at").over(window_spec), pause
    )
    if final is not None:
        is_continuation &= ~F.lag(final).over(window_spec)
    starts = pieces.withColumn(
        "started_at", F.when(is_continuation, None).otherwise(F.col("first_at"))
    )
    return starts.withColumn("started_at", F.max("started_at").over(window_spec))


def basket_pieces(lines: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate lines per order and cell into a ``messages`` count and an array of distinct ``units``."""
    return lines.groupBy("order_id", slot("ts", pause).alias("cell")).agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.count("*").alias("messages"),
        F.sort_array(F.collect_set(F.struct("product_id", "position"))).alias("units"),
    )


def whole_baskets(stitched: DataFrame) -> DataFrame:
    """Aggregate sessionized segments into one row per basket."""
    baskets = stitched.select(
        "*", F.posexplode("units").alias("place", "unit")
    ).groupBy("order_id", "started_at")
    return baskets.agg(
        F.max("last_at").alias("ended_at"),
        F.sum(F.when(F.col("place") == 0, F.col("messages"))).alias("messages"),
        F.size(F.collect_set("unit")).cast("long").alias("units"),
        F.array_join(F.sort_array(F.collect_set("unit.product_id")), ",").alias(
            "product_ids"
        ),
    )


def session_pieces(events: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate events (``ts``, ``logged_out``) per user and cell, splitting after each logout timestamp.

    The running logout count uses one-second blocks, so even a single minute of a hot key is spread across tasks.
    """
    aggregates = [
        F.sum("messages").alias("messages"),
        F.bool_or("logged_out").alias("logged_out"),
    ]
    per_timestamp = (
        events.withColumn("messages", F.lit(1))
        .groupBy("user_name", "ts")
        .agg(*aggregates)
    )
    block_columns = {
        "cell": slot("ts", pause),
        "block": slot("ts", 1),
        "logouts": F.col("logged_out").cast("int"),
    }
    logout_counts = running_sums(
        per_timestamp.withColumns(block_columns),
        ["user_name", "cell"],
        ["ts"],
        "logouts",
    )
    segments = logout_counts.groupBy(
        "user_name", "cell", (F.col("logouts_so_far") - F.col("logouts")).alias("piece")
    )
    return segments.agg(
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at"), *aggregates
    )


def stitch_sessions(pieces: DataFrame, pause: int) -> DataFrame:
    """Assign segments to user sessions, which end at a logout or after ``pause`` seconds of inactivity.

    Only the first and last segments of a cell can merge with another. Each interior segment is a complete session
    and gets its own partition key, leaving at most two segments per cell to sort for each user.
    """
    pieces = pieces.withColumn("cell", slot("first_at", pause))
    cell_keys = ["user_name", "cell"]
    bounds = pieces.groupBy(cell_keys).agg(
        F.array(F.min("first_at"), F.max("first_at")).alias("outer")
    )
    interior_key = F.when(
        ~F.array_contains("outer", F.col("first_at")), F.col("first_at")
    )
    return stitch(
        lookup_join(pieces, bounds, cell_keys),
        ["user_name", interior_key],
        pause,
        F.col("logged_out"),
    ).drop("cell", "outer")


def whole_sessions(stitched: DataFrame) -> DataFrame:
    """Aggregate sessionized segments into one row per session."""
    return stitched.groupBy("user_name", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        F.bool_or("logged_out").alias("logged_out"),
    )


def find_interval_gaps(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the gaps between intervals with a sweep over their edges: ``change`` is +1 at a start and -1 at an end.

    A gap spans ``gap_start`` to ``gap_end``; ``gap_end`` is null for each key's last gap.
    """
    window_spec = Window.partitionBy(*keys).orderBy("at")
    net_changes = edges.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    depths = net_changes.withColumns(
        {
            "depth": F.sum("change").over(window_spec),
            "gap_end": F.lead("at").over(window_spec),
        }
    )
    return depths.filter(F.col("depth") == 0).select(
        *keys, F.col("at").alias("gap_start"), "gap_end"
    )


def interval_edges(start: Column | str, end: Column | str) -> Column:
    """Explode an interval into a start row and an end row with columns ``at`` and ``change``."""
    edges = [
        F.named_struct(F.lit("at"), ts, F.lit("change"), F.lit(delta))
        for ts, delta in ((start, 1), (end, -1))
    ]
    return F.inline(F.array(*edges))
