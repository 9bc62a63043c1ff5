"""Streaming product sales: daily counts, the top three, trending products and frequent products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import HOUR, MINUTE, add_seconds, utc_day_key
from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import parse_sales
from tillwatch.operators.ranking import (
    TOP_THREE_SCHEMA,
    top_three_from_maps,
    top_three_to_maps,
    pivot_top_three,
    top_products,
    top_n_per_group,
)
from tillwatch.operators.windows import (
    ORDER_INTERVAL,
    with_optional_watermark,
    with_window_labels,
    sliding_aggregate,
)
from tillwatch.session import cached
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.streaming.runner import LiveJob, LiveSettings, collect_day_keys, replay

TOP_N_ID_KEY = "productid"

TREND_SLIDE = 15 * MINUTE
TREND_MIN_SALES = 5
TREND_FACTOR = 2

# A product is frequent at 1/200 or more of a day's sales, and may be undercounted by up to 1/1,000 of those sales.
INVERSE_MIN_SUPPORT = 200
INVERSE_MAX_ERROR = 1000

PRODUCT_SALES = LiveTable(
    "product_sales", "date bigint, product_id string, sells bigint", key=("product_id",)
)
TOP_PRODUCTS = LiveTable(
    "product_leaders", "rank int, product_id string, sells bigint", whole_days=True
)
TOP_N_DOCUMENTS = LiveTable("today_topn_product", TOP_THREE_SCHEMA, documents=True)
TRENDING = LiveTable(
    "trending_products",
    "window_start timestamp, product_id string, sells bigint, previous_sells bigint",
    key=("window_start", "product_id"),
)
SALES_COUNTERS = LiveTable(
    "sales_counters",
    "product_id string, sells bigint, missed bigint, day_sells bigint",
    whole_days=True,
)
FREQUENT_PRODUCTS = LiveTable(
    "notable_products",
    "date bigint, product_id string, sells bigint, day_sells bigint",
    key=("product_id",),
)


def _aggregate_daily_sales(job: LiveJob, sales: DataFrame) -> DataFrame:
    return with_window_labels(
        job.in_days(sales)
        .groupBy("window", "product_id")
        .agg(F.count("product_id").alias("sells"))
    )


def start_product_sales(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Maintain running daily sales counts per product. Each batch writes only the counts that changed."""
    job = LiveJob(spark, settings, "product_sales", ORDER_INTERVAL)
    return job.start_publishing(
        _aggregate_daily_sales(job, job.events("order", parse_sales)), PRODUCT_SALES
    )


def start_top_products(spark: SparkSession, settings: LiveSettings) -> StreamingQuery:
    """Every 30 seconds, publish the current top three products for each day that had a sale.

    Counts only increase, so the new top three come from the previous top three and the products sold in this batch.
    This avoids ranking the full catalogue. In wall-clock mode, an idle interval republishes the same ranking:
    its tick has a null product and zero sales, the same as an unfilled rank.
    """
    job = LiveJob(spark, settings, "top_products", ORDER_INTERVAL)

    def publish_batch(updated_counts: DataFrame, batch_id: int) -> None:
        with cached(top_products(updated_counts, ["day"])) as batch_top:
            previous_top = TOP_PRODUCTS.recall(
                spark, settings.target, collect_day_keys(batch_top), batch_id
            )
            candidates = (
                union_by_name(batch_top, previous_top)
                .groupBy("day", "product_id")
                .agg(F.max("sells").alias("sells"))
            )
            days = TOP_PRODUCTS.write(
                top_products(candidates, ["day"]), settings.target, batch_id
            )
        top_three = pivot_top_three(
            TOP_PRODUCTS.read_batch(spark, settings.target, batch_id, days), ["day"]
        )
        job.publish(
            TOP_N_DOCUMENTS,
            top_three.select(
                "day", job.now().alias("date"), *top_three_to_maps(TOP_N_ID_KEY)
            ),
            batch_id,
        )

    return job.start(
        _aggregate_daily_sales(job, job.with_ticks(job.events("order", parse_sales))),
        publish_batch,
    )


def start_trending_products(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Detect products whose sales in an hour are at least double those of the previous hour.

    A single two-hour sliding window covers both hours, so no join is needed. A late sale in the earlier hour can
    invalidate a trend, in which case its row is retracted.
    """
    job = LiveJob(spark, settings, "trending_products", ORDER_INTERVAL)
    sales = with_optional_watermark(job.events("order", parse_sales), settings.lateness)

    def count_sales_by_hour(offset_seconds: Column) -> list[Column]:
        return [
            F.count_if(offset_seconds >= HOUR).alias("sells"),
            F.count_if(offset_seconds < HOUR).alias("previous_sells"),
        ]

    trends = (
        sliding_aggregate(
            sales, ["product_id"], 2 * HOUR, TREND_SLIDE, count_sales_by_hour
        )
        .filter(F.col("sells") >= TREND_MIN_SALES)
        .withColumn(
            "withdrawn", F.col("sells") < TREND_FACTOR * F.col("previous_sells")
        )
        .withColumn("window_start", add_seconds("window_start", HOUR))
        .withColumn("day", utc_day_key("window_start"))
    )
    return job.start_publishing(trends, TRENDING)


def update_lossy_counters(counters: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Merge a batch's counts into the daily counters using lossy counting (Manku and Motwani, VLDB 2002).

    A counter is pruned once its upper bound is within the allowed error, and a new counter records its maximum
    undercount in ``missed``. The number of counters grows logarithmically with the day's sales. In both inputs,
    the row with a null ``product_id`` holds the daily total.
    """
    combined = union_by_name(
        counters.select(
            "day", "product_id", "sells", "missed", F.col("sells").alias("known")
        ),
        batch_counts,
    )
    daily_totals = (
        combined.filter(F.isnull("product_id"))
        .groupBy("day")
        .agg(
            F.sum("sells").alias("day_sells"),
            F.floor(coalesce_zero(F.sum("known")) / INVERSE_MAX_ERROR).alias("dropped"),
        )
    )
    product_counts = combined.groupBy("day", "product_id").agg(
        F.sum("sells").alias("sells"), F.max("missed").alias("missed")
    )
    merged = lookup_join(product_counts, daily_totals, ["day"]).withColumn(
        "missed", F.coalesce("missed", "dropped")
    )
    return merged.filter(
        (F.col("sells") + F.col("missed")) * INVERSE_MAX_ERROR > F.col("day_sells")
    )


def filter_frequent_products(counters: DataFrame) -> DataFrame:
    may_meet_min_support = (
        F.col("sells") + F.col("missed")
    ) * INVERSE_MIN_SUPPORT >= F.col("day_sells")
    return counters.filter(
        F.col("product_id").isNotNull() & may_meet_min_support
    ).withColumn("date", F.col("day"))


def start_notable_products(
    spark: SparkSession, settings: LiveSettings
) -> StreamingQuery:
    """Track each day's frequent products (heavy hitters) without keeping a counter for every product."""
    job = LiveJob(spark, settings, "notable_products", ORDER_INTERVAL)

    def publish_batch(sales: DataFrame, batch_id: int) -> None:
        with_totals = sales.withColumn(
            "product_id", F.explode(F.array("product_id", F.lit(None)))
        )
        with cached(
            with_totals.groupBy("day", "product_id").agg(F.count("*").alias("sells"))
        ) as batch_counts:
            previous_counters = SALES_COUNTERS.recall(
                spark, settings.target, collect_day_keys(batch_counts), batch_id
            )
            days = SALES_COUNTERS.write(
                update_lossy_counters(previous_counters, batch_counts),
                settings.target,
                batch_id,
            )
        current_counters = SALES_COUNTERS.read_batch(
            spark, settings.target, batch_id, days
        )
        FREQUENT_PRODUCTS.replace(
            filter_frequent_products(previous_counters),
            filter_frequent_products(current_counters),
            settings.target,
            batch_id,
        )

    return job.start(
        with_window_labels(job.in_days(job.events("order", parse_sales))).select(
            "day", "product_id"
        ),
        publish_batch,
    )


def latest_podiums(spark: SparkSession, target: str) -> DataFrame:
    """Return the most recently published top three products for each day."""
    latest = top_n_per_group(
        TOP_N_DOCUMENTS.read_stored(spark, target),
        ["day"],
        [F.desc("revision"), F.desc("date")],
        1,
    )
    return latest.select(F.col("day").alias("date"), *top_three_from_maps(TOP_N_ID_KEY))


def live_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_product_sales` and return the output table."""
    return PRODUCT_SALES.read(spark, replay(spark, source, start_product_sales)).drop(
        "day"
    )


def live_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_top_products` and return each day's final top three."""
    return latest_podiums(spark, replay(spark, source, start_top_products))


def live_trending_products(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_trending_products` and return the output table."""
    return TRENDING.read(spark, replay(spark, source, start_trending_products)).drop(
        "day"
    )


def approx_live_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Replay an archived feed through :func:`start_notable_products` and return the output table."""
    return FREQUENT_PRODUCTS.read(
        spark, replay(spark, source, start_notable_products)
    ).drop("day")
