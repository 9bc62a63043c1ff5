"""Sessionize individual order lines into baskets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import MINUTE
from tillwatch.operators.messages import parse_orders
from tillwatch.operators.stretches import basket_pieces, stitch, whole_baskets
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.streaming.rebuilding import IncrementalSessionizer
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

BASKET_SESSION_GAP = 10 * MINUTE

BASKET_LINES = LiveTable(
    "basket_lines",
    "order_id string, product_id string, position string, ts timestamp",
    period="hour",
)
PARTIAL_BASKETS = LiveTable(
    "basket_pieces",
    "order_id string, first_at timestamp, last_at timestamp, messages bigint, "
    "units array<struct<product_id: string, position: string>>",
    key=("order_id", "first_at"),
    period="shelf",
)
BASKETS = LiveTable(
    "order_baskets",
    "order_id string, started_at timestamp, ended_at timestamp, messages bigint, units bigint, product_ids string",
    key=("order_id", "started_at"),
)
BASKET_SESSIONIZER = IncrementalSessionizer(
    BASKET_LINES,
    PARTIAL_BASKETS,
    BASKETS,
    keys=["order_id"],
    cut=partial(basket_pieces, pause=BASKET_SESSION_GAP),
    stitch=partial(stitch, keys=["order_id"], pause=BASKET_SESSION_GAP),
    sum_up=whole_baskets,
)


def start_order_baskets(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Maintain a table of baskets using a 10-minute session gap. A late order line may merge two baskets."""
    job = LiveJob(spark, settings, "order_baskets", MINUTE)
    lines = job.events("order", parse_orders).select(BASKET_LINES.columns)
    return job.start(lines, partial(BASKET_SESSIONIZER.advance, settings.target))


def live_order_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_order_baskets` and return the output table."""
    return BASKETS.read(spark, replay(spark, source, start_order_baskets)).drop("day")
