"""Demand forecasting: daily sales per product for the coming week.

The initial estimate is the product's recent share of total sales times the shop's average volume for that weekday.
A Poisson regression, fitted on these estimates against actual sales in the last week of history, corrects for
shop growth, sampling noise in low-volume products and short-lived spikes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.functions.shop import total
from tillwatch.models.training import (
    WEEK,
    aged,
    fading,
    fit_regression,
    hold_out_week,
    predict,
    report_quality,
    run_folder,
)
from tillwatch.operators.frames import scalar_aggregate
from tillwatch.operators.ranking import product_sales
from tillwatch.sinks.tables import read_partitions, replace_partitions
from tillwatch.sources.warehouse import read_table

SHARE_HALF_LIFE = 14


def product_demand_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast daily sales per product for the last week, using only earlier data.

    Each row also includes the ``actual`` sales and a seasonal naive ``baseline`` (sales one week earlier). The
    forecasts are saved alongside the model, with error metrics for both the forecast and the baseline.
    """
    folder = run_folder(spark, target, "demand")
    sales = aged(
        product_sales(read_table(spark, source, "order_lines")).filter(
            F.col("sells") > 0
        )
    )
    history, holdout = hold_out_week(sales)
    fit_demand(history, folder)

    def select_sales_as(week_df: DataFrame, alias: str) -> DataFrame:
        return week_df.select("product_id", "age", F.col("sells").alias(alias))

    forecasts = (
        forecast_week(history, folder)
        .join(select_sales_as(holdout, "actual"), ["product_id", "age"], "left")
        .join(
            select_sales_as(hold_out_week(history)[1], "baseline"),
            ["product_id", "age"],
            "left",
        )
        .fillna(0, ["actual", "baseline"])
        .withColumn(
            "date", day_key(F.date_sub(scalar_aggregate(sales, F.max("day")), "age"))
        )
        .select("product_id", "date", "actual", "baseline", "forecast")
    )
    replace_partitions(forecasts, f"{folder}/forecasts", "date")
    stored = read_partitions(spark, f"{folder}/forecasts", forecasts.schema).select(
        forecasts.columns
    )

    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    volumes = (F.sum(name).alias(f"{name}_sales") for name in ("forecast", "actual"))
    report_quality(spark, folder, stored.agg(*errors, *volumes).first().asDict())
    return stored


def fit_demand(history: DataFrame, folder: str) -> None:
    """Fit and save a Poisson regression that calibrates the initial estimates to the last week of history."""
    prior_history, last_week = hold_out_week(history)
    products, volumes = _baseline_estimates(prior_history)
    # A day with no sales is missing data rather than zero demand, so exclude it from the expected volume.
    volume = sum(
        volumes[row.age] for row in last_week.select("age").distinct().collect()
    )
    labels = last_week.groupBy("product_id").agg(F.sum("sells").alias("label"))
    train_df = (
        products.filter(F.lit(volume > 0))
        .join(labels, "product_id", "left")
        .fillna({"label": 0})
    )
    fit_regression(
        train_df.withColumn("offset", F.log(F.col("share") * volume)),
        _feature_columns(),
        "poisson",
        folder,
    )


def forecast_week(history: DataFrame, folder: str) -> DataFrame:
    """Return each product's ``forecast`` for the seven days after the history, from ``age`` 6 (first) to 0 (last)."""
    products, volumes = _baseline_estimates(history)
    shares = predict(
        products.withColumn("offset", F.log("share")), _feature_columns(), folder
    )
    product_days = shares.select(
        "product_id", "prediction", F.posexplode(F.lit(volumes)).alias("age", "volume")
    )
    return product_days.select(
        "product_id", "age", (F.col("prediction") * F.col("volume")).alias("forecast")
    )


def _baseline_estimates(history: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return each product's time-decayed ``share`` of sales and the shop's weekday volumes, indexed by ``age``."""
    weight = fading(SHARE_HALF_LIFE)
    recent = F.when(F.col("age") < WEEK, F.col("sells"))
    aggs = (
        F.sum(weight * F.col("sells")).alias("sells"),
        F.sum(weight).alias("days"),
        total(recent).alias("lately"),
    )

    daily_sales = history.groupBy("age").agg(F.sum("sells").alias("sells"))
    weekdays = (
        daily_sales.groupBy(F.pmod("age", F.lit(WEEK)).alias("weekday"))
        .agg(*aggs)
        .collect()
    )
    sales, days, recent_sales = (
        sum(row[name] for row in weekdays) or 1.0
        for name in ("sells", "days", "lately")
    )
    weekday_means = {row.weekday: row.sells / row.days for row in weekdays}

    share = F.col("sells") / sales
    products = (
        history.groupBy("product_id")
        .agg(*aggs)
        .withColumns(
            {
                "share": share,
                "per_day": F.col("sells") / days,
                "expected_lately": share * recent_sales,
            }
        )
    )
    return products, [
        weekday_means.get(weekday, sales / days) for weekday in range(WEEK)
    ]


def _feature_columns() -> list[Column]:
    """Return features for product rarity, sales burstiness, and last week's actual-to-expected sales ratio."""
    return [
        1 / (1 + F.col("sells")),
        F.log(F.col("sells") / F.col("days") / (1 + F.col("per_day"))),
        F.log((F.col("lately") + 1) / (F.col("expected_lately") + 1)),
    ]
