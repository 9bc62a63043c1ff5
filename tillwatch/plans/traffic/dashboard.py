"""Rebuild the live dashboard's time series for full days. Live jobs publish only changes; these fill the gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import DAY, HOUR, slot, timestamp_key
from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.frames import scalar_aggregate
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import (
    parse_logins,
    parse_orders,
    parse_registrations,
    parse_sales,
    successful,
    filter_well_formed,
)
from tillwatch.operators.orders import price_list
from tillwatch.operators.ranking import top_products
from tillwatch.operators.windows import ORDER_INTERVAL, sum_partial_aggregates
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_feed, read_table

TICKS_PER_DAY = DAY // ORDER_INTERVAL


def _with_day_and_tick(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"day": slot("ts", DAY), "tick": slot("ts", ORDER_INTERVAL)}
    )


def _tick_stamp() -> Column:
    return timestamp_key(F.timestamp_seconds(F.col("tick") * ORDER_INTERVAL)).alias(
        "time"
    )


def _read_priced_orders(spark: SparkSession, source: str) -> DataFrame:
    lines = filter_well_formed(parse_orders(read_feed(spark, source, "order")))
    return lookup_join(
        lines, price_list(read_table(spark, source, "products")), ["product_id"], "left"
    )


def dashboard_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Compute registrations, orders, revenue and cumulative DAU for every 30-second tick of each active day."""
    priced_lines = _with_day_and_tick(_read_priced_orders(spark, source))
    logins = _with_day_and_tick(
        successful(parse_logins(read_feed(spark, source, "login")))
    )
    signups = _with_day_and_tick(
        successful(parse_registrations(read_feed(spark, source, "registration")))
    )

    orders = priced_lines.groupBy("day", "tick", "order_id").agg(
        F.sum("price").alias("money")
    )
    first_logins = logins.groupBy("day", "user_name").agg(F.min("tick").alias("tick"))
    metrics = materialize(
        sum_partial_aggregates(
            ["day", "tick"],
            signups.select("day", "tick", F.lit(1).alias("signups")),
            orders.select("day", "tick", F.lit(1).alias("orders"), "money"),
            first_logins.select("day", "tick", F.lit(1).alias("arrivals")),
        )
    )

    first_tick = F.col("day") * TICKS_PER_DAY
    ticks = F.explode(F.sequence(first_tick, first_tick + TICKS_PER_DAY - 1))
    spine = metrics.select("day").distinct().withColumn("tick", ticks)
    return spine.join(metrics, ["day", "tick"], "left").select(
        _tick_stamp(),
        coalesce_zero("signups").alias("regCnt"),
        coalesce_zero("orders").alias("order_count"),
        coalesce_zero("money").cast("double").alias("money_sum"),
        coalesce_zero(
            F.sum("arrivals").over(Window.partitionBy("day").orderBy("tick"))
        ).alias("dau"),
    )


def intraday_podium_history(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by cumulative daily sales as of each 30-second tick that had a sale.

    Counts only increase, so each ranking can be derived from the previous one and the top ``n`` products sold in
    the current tick. That leaves at most ``n`` rows for each of a day's 2,880 ticks to aggregate sequentially.
    """
    sales = _with_day_and_tick(
        filter_well_formed(parse_sales(read_feed(spark, source, "order")))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("day", "product_id").orderBy("tick")
    )
    cumulative_sales = (
        sales.groupBy("day", "product_id", "tick")
        .count()
        .withColumn("sells", running_count)
    )

    # Negate the count so that an ascending array sort puts entries in rank order.
    entry = F.struct((-F.col("sells")).alias("deficit"), "product_id")
    ticks = (
        top_products(cumulative_sales, ["day", "tick"], n)
        .groupBy("day", "tick")
        .agg(F.collect_list(entry).alias("best"))
    )
    # Each day is small but expensive to aggregate, so set the partition count explicitly rather than by data size.
    ticks = ticks.repartition(spark.sparkContext.defaultParallelism, "day")
    days = ticks.groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct("tick", "best"))).alias("ticks")
    )

    def append_ranking(acc: Column, tick: Column) -> Column:
        updated_ids = tick["best"]["product_id"]
        carried_over = F.filter(
            F.element_at(acc, -1)["best"],
            lambda x: ~F.array_contains(updated_ids, x["product_id"]),
        )
        top_n = F.slice(F.sort_array(F.concat(tick["best"], carried_over)), 1, n)
        return F.concat(acc, F.array(tick.withField("best", top_n)))

    rankings = F.aggregate(
        F.slice("ticks", 2, TICKS_PER_DAY), F.slice("ticks", 1, 1), append_ranking
    )
    ranked_entry = F.get("best", F.col("rank") - 1)
    return (
        days.select(F.inline(rankings))
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .select(
            _tick_stamp(),
            "rank",
            F.coalesce(ranked_entry["product_id"], F.lit("")).alias("product_id"),
            coalesce_zero(-ranked_entry["deficit"]).alias("sells"),
        )
    )


def intraday_sales_pace(spark: SparkSession, source: str) -> DataFrame:
    """Compare each day's cumulative revenue at the end of every hour with the same hour of the previous day.

    ``pace`` is their ratio, and ``projected_money`` is the projected end-of-day revenue at that pace.
    """
    hourly_revenue = materialize(
        _read_priced_orders(spark, source)
        .groupBy(slot("ts", HOUR).alias("hour"))
        .agg(F.sum("price").alias("money"))
    )
    first_hour = F.col("hour") - F.pmod("hour", F.lit(24))
    days = hourly_revenue.select(
        first_hour.alias("first_hour"),
        scalar_aggregate(hourly_revenue, F.max("hour")).alias("feed_end"),
    ).distinct()
    spine = days.withColumn(
        "hour",
        F.explode(
            F.sequence("first_hour", F.least(F.col("first_hour") + 23, "feed_end"))
        ),
    )

    day_window = Window.partitionBy("first_hour")
    running_totals = spine.join(hourly_revenue, "hour", "left").select(
        "hour",
        coalesce_zero(F.sum("money").over(day_window.orderBy("hour")))
        .cast("double")
        .alias("money_so_far"),
        coalesce_zero(F.sum("money").over(day_window))
        .cast("double")
        .alias("whole_day"),
    )
    previous_day = running_totals.withColumn("hour", F.col("hour") + 24).toDF(
        "hour", "day_before_so_far", "day_before"
    )
    pace = F.try_divide("money_so_far", "day_before_so_far")
    return running_totals.join(previous_day, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "money_so_far",
        "day_before_so_far",
        pace.alias("pace"),
        (pace * F.col("day_before")).alias("projected_money"),
    )
