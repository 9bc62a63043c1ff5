"""Reorder prediction: which products each user will buy again in the coming week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.training import (
    WEEK,
    aged,
    fit_and_score,
    hold_out_week,
    run_folder,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import hash_lookup_join, repartition_by_keys
from tillwatch.operators.orders import purchases
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_table

USER_PRODUCT_KEY = ["user_name", "product_id"]


def reorder_prediction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the last week's reorder probability and actual label for each user and previously purchased product."""
    purchases_df = purchases(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
    )
    history, holdout = hold_out_week(aged(purchases_df))
    train_df = _build_user_product_examples(*hold_out_week(history))
    test_df = _build_user_product_examples(history, holdout)
    scored = fit_and_score(
        train_df,
        test_df,
        _feature_columns(),
        "reordered",
        run_folder(spark, target, "reorders"),
    )
    return scored.select(*USER_PRODUCT_KEY, "bought_days", "reordered", "probability")


def _build_user_product_examples(history: DataFrame, next_week: DataFrame) -> DataFrame:
    combined = union_by_name(
        history.withColumn("again", F.lit(False)),
        next_week.withColumn("again", F.lit(True)),
    )
    pairs = (
        repartition_by_keys(combined, USER_PRODUCT_KEY, combined.count())
        .groupBy(USER_PRODUCT_KEY)
        .agg(
            F.count_if(~F.col("again")).alias("bought_days"),
            F.max("again").alias("reordered"),
        )
    )
    pairs = materialize(pairs.filter(F.col("bought_days") > 0))
    user_features = (
        history.select("user_name", "age")
        .distinct()
        .groupBy("user_name")
        .agg(
            F.count("*").alias("visits"),
            F.min("age").alias("idle_days"),
            F.max("age").alias("tenure"),
        )
    )
    product_features = pairs.groupBy("product_id").agg(
        F.sum("bought_days").alias("sales"), F.count("*").alias("buyers")
    )
    return hash_lookup_join(
        hash_lookup_join(pairs, product_features, ["product_id"]),
        user_features,
        ["user_name"],
    )


def _feature_columns() -> list[Column]:
    """Return features for user-product affinity, user recency and frequency, and product repeat-purchase rate."""
    return [
        F.log("bought_days"),
        F.col("bought_days") / (F.col("visits") + 1),
        F.log1p("idle_days"),
        F.log(F.col("visits") / (F.col("tenure") + WEEK)),
        F.log((F.col("sales") + 5) / (F.col("buyers") + 5)),
    ]
