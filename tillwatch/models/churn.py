"""Churn prediction: which users will be inactive in the coming week."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.training import (
    aged,
    fading,
    fit_and_score,
    hold_out_week,
    run_folder,
)
from tillwatch.operators.accounts import active_days
from tillwatch.sources.warehouse import read_table


def user_churn_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each user's churn probability and actual label for the last week, which is held out from training."""
    history, holdout = hold_out_week(
        aged(active_days(read_table(spark, source, "logins")))
    )
    train_df = _build_user_examples(*hold_out_week(history))
    test_df = _build_user_examples(history, holdout)
    scored = fit_and_score(
        train_df,
        test_df,
        _feature_columns(),
        "churned",
        run_folder(spark, target, "churn"),
    )
    return scored.select("user_name", "idle_days", "churned", "probability")


def _build_user_examples(history: DataFrame, next_week: DataFrame) -> DataFrame:
    user_features = history.groupBy("user_name").agg(
        F.min("age").alias("idle_days"),
        F.max("age").alias("tenure"),
        F.count("*").alias("visits"),
        F.sum(fading(3.5)).alias("visits_lately"),
        F.sum(fading(14)).alias("visits_this_month"),
    )
    retained_users = next_week.groupBy("user_name").agg(F.lit(False).alias("churned"))
    return user_features.join(retained_users, "user_name", "left").fillna(
        {"churned": True}
    )


def _feature_columns() -> list[Column]:
    """Return features for visit recency, frequency, and the visits missed given the user's usual visit rate."""
    idle_days = F.col("idle_days")
    tenure = F.col("tenure")
    visits = F.col("visits")
    return [
        F.log1p(idle_days),
        F.log1p("visits_lately"),
        F.log1p("visits_this_month"),
        visits / (tenure + 3),
        F.log1p(idle_days * visits / (tenure - idle_days + 3)),
    ]
