"""Buyer segmentation: clustering by purchase recency, frequency and product variety."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.training import aged, as_features, report_quality, run_folder
from tillwatch.operators.orders import purchases
from tillwatch.sources.warehouse import read_table

BEHAVIOR_COLUMNS = ("recency_days", "buying_days", "product_count")


def summarize_buyer_behavior(purchases_df: DataFrame) -> DataFrame:
    """Return each buyer's days since last purchase and distinct counts of purchase days and products."""
    buyers = purchases_df.groupBy("user_name").agg(
        F.max("day").alias("day"),
        F.count_distinct("day").alias("buying_days"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return (
        aged(buyers)
        .withColumnRenamed("age", "recency_days")
        .select("user_name", *BEHAVIOR_COLUMNS)
    )


def fit_segments(behavior_df: DataFrame, folder: str, num_segments: int = 5) -> None:
    """Fit and save a scaler and k-means pipeline on the log-transformed buyer features."""
    stages = [
        StandardScaler(inputCol="features", outputCol="point", withMean=True),
        KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            maxIter=60,
            tol=5e-3,
            seed=1,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(_with_features(behavior_df))
    model.save(f"{folder}/model")
    summary = model.stages[-1].summary
    report_quality(
        behavior_df.sparkSession,
        folder,
        {"squared_distances": summary.trainingCost, "iterations": summary.numIter},
    )


def assign_segments(behavior_df: DataFrame, folder: str) -> DataFrame:
    """Assign existing or new buyers to the ``segment`` of the nearest centroid in the saved model."""
    return (
        PipelineModel.load(f"{folder}/model")
        .transform(_with_features(behavior_df))
        .select(*behavior_df.columns, "segment")
    )


def buyer_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster all buyers into five segments, and save the model so that new buyers can be assigned."""
    purchases_df = purchases(
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
    )
    behavior_df = summarize_buyer_behavior(purchases_df)
    if behavior_df.isEmpty():
        return behavior_df.withColumn("segment", F.lit(0))
    folder = run_folder(spark, target, "segments")
    fit_segments(behavior_df, folder)
    return assign_segments(behavior_df, folder)


def _with_features(behavior_df: DataFrame) -> DataFrame:
    return behavior_df.select(
        "*", as_features(*(F.log1p(column) for column in BEHAVIOR_COLUMNS))
    )
