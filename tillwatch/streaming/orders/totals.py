"""Streaming order counts and revenue by window, day and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import MINUTE, utc_day_key
from tillwatch.operators.messages import parse_orders
from tillwatch.operators.windows import (
    ORDER_INTERVAL,
    sum_partial_aggregates,
    partial_distinct_count,
    deduplicate_stream,
    with_window_labels,
    share_via_shuffle,
    with_tumbling_window,
)
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

CATEGORY_WINDOW = 5 * MINUTE

ORDER_TOTALS = LiveTable(
    "today_order_count",
    "time bigint, order_date bigint, order_count bigint, money_sum double",
    key=("time",),
    documents=True,
)
SALES_TODAY = LiveTable(
    "sales_today",
    "date bigint, order_count bigint, units bigint, resent bigint, money_sum double",
    whole_days=True,
)
CATEGORY_SALES = LiveTable(
    "category_sales",
    "window_start timestamp, listed boolean, category string, units bigint, order_count bigint, money_sum double",
    key=("window_start", "listed", "category"),
)
PRICED_LINES = LiveTable(
    "priced_feed_lines",
    "order_id string, product_id string, ts timestamp, listings bigint, money double",
)


def _format_totals(totals: DataFrame) -> DataFrame:
    return with_window_labels(totals).withColumn(
        "money_sum", F.col("price").cast("double")
    )


def start_order_totals(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Publish the distinct order count and revenue per 30-second window.

    An order is counted in every window containing one of its lines, priced or not. Resent lines are not deduplicated.
    """
    job = LiveJob(spark, settings, "order_totals", ORDER_INTERVAL)
    lines = share_via_shuffle(
        job.priced(job.in_windows(job.events("order", parse_orders))),
        "window",
        "order_id",
        "price",
    )
    order_counts = partial_distinct_count(lines, ["window"], "order_id", "order_count")
    totals = sum_partial_aggregates(
        ["window"], order_counts, lines.select("window", "price")
    )
    return job.start_publishing(
        _format_totals(totals).withColumnRenamed("date", "order_date"), ORDER_TOTALS
    )


def start_sales_today(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Maintain running daily totals of orders, units and revenue, deduplicating orders and order lines."""
    job = LiveJob(spark, settings, "sales_today", ORDER_INTERVAL)
    lines = share_via_shuffle(
        job.in_days(job.events("order", parse_orders)),
        "window",
        "order_id",
        "product_id",
        "position",
    )
    # Emit each line twice: with its unit to count units, and with a null unit to count orders.
    exploded = lines.withColumn(
        "unit", F.explode(F.array(F.struct("product_id", "position"), F.lit(None)))
    )
    deduplicated = deduplicate_stream(exploded, "window", "order_id", "unit").select(
        "window", "unit.product_id"
    )
    is_order = F.isnull("product_id").cast("int")
    increments = job.priced(deduplicated).select(
        "window", is_order.alias("order_count"), (1 - is_order).alias("units"), "price"
    )
    totals = sum_partial_aggregates(
        ["window"], increments, lines.select("window", F.lit(1).alias("lines"))
    )
    return job.start_publishing(
        _format_totals(totals).withColumn("resent", F.col("lines") - F.col("units")),
        SALES_TODAY,
    )


def start_sales_by_category(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Report sales by category per 5-minute window. Products missing from the price list are flagged as unlisted."""
    job = LiveJob(spark, settings, "sales_by_category", ORDER_INTERVAL)
    lines = with_tumbling_window(
        job.events("order", parse_orders), CATEGORY_WINDOW, lateness=settings.lateness
    )
    priced = job.priced(lines, "category").withColumns(
        {
            "listed": F.col("listings").isNotNull(),
            "units": F.coalesce("listings", F.lit(1)),
        }
    )
    keys = ["window", "listed", "category"]
    measures = ["units", "price"]
    sales = share_via_shuffle(priced, *keys, "order_id", summed=measures)
    order_counts = partial_distinct_count(
        sales, keys, "order_id", "order_count", thin=False
    )
    totals = sum_partial_aggregates(keys, order_counts, sales.select(*keys, *measures))
    return job.start_publishing(
        _format_totals(totals.withColumn("window_start", F.col("window.start"))),
        CATEGORY_SALES,
    )


def start_priced_lines(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Store each order line with its revenue contribution in ``money``, which is null for unlisted products."""
    job = LiveJob(spark, settings, "priced_lines", ORDER_INTERVAL)
    lines = job.priced(job.events("order", parse_orders))
    return job.start_publishing(
        lines.withColumns(
            {"money": F.col("price").cast("double"), "day": utc_day_key("ts")}
        ),
        PRICED_LINES,
    )


def live_priced_lines(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_priced_lines` and return the output table."""
    return PRICED_LINES.read(spark, replay(spark, source, start_priced_lines)).drop(
        "day"
    )


def live_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_order_totals` and return the published documents."""
    return ORDER_TOTALS.read(spark, replay(spark, source, start_order_totals)).drop(
        "day"
    )


def live_sales_today(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_sales_today` and return the output table."""
    return SALES_TODAY.read(spark, replay(spark, source, start_sales_today)).drop("day")


def live_sales_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_sales_by_category` and return the output table."""
    return CATEGORY_SALES.read(
        spark, replay(spark, source, start_sales_by_category)
    ).drop("day")
