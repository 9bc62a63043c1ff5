"""Tests for model accuracy on the holdout period and for leakage of holdout data into training."""

import datetime as dt
import itertools
import json
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import query_definition, to_sorted_rows
from tests.shops import at, cpu_line, disk_line, memory_line, make_message, write_shop
from tillwatch.catalog import MODELS
from tillwatch.functions.dates import window_start
from tillwatch.models.churn import user_churn_scores
from tillwatch.models.demand import product_demand_forecast
from tillwatch.models.reorders import reorder_prediction
from tillwatch.models.segments import BEHAVIOR_COLUMNS, assign_segments, buyer_segments
from tillwatch.sources.warehouse import read_table

CUTOFF = dt.date(2024, 3, 6)


def quality(target: Path) -> dict:
    [report_path] = target.glob("*/*/quality/*.txt")
    return json.loads(report_path.read_text())


def check_classifier(
    predictions_pdf, label_col: str, target: Path, min_area: float, max_error: float
) -> None:
    labels = predictions_pdf[label_col]
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    auc = (
        predictions_pdf.probability.rank()[labels].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
    assert auc >= min_area
    assert (
        (predictions_pdf.probability - labels) ** 2
    ).mean() < max_error * labels.var(ddof=0)
    assert quality(target)["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_churn(spark, medium_shop, tmp_path):
    active_days = to_sorted_rows(query_definition(medium_shop, "active_days"))
    last_active_day = {user: day for user, day in active_days if day <= CUTOFF}
    retained_users = {user for user, day in active_days if day > CUTOFF}
    predictions_df = user_churn_scores(spark, medium_shop, str(tmp_path))
    assert to_sorted_rows(predictions_df.drop("probability")) == [
        (user, (CUTOFF - day).days, user not in retained_users)
        for user, day in last_active_day.items()
    ]
    check_classifier(
        predictions_df.toPandas(), "churned", tmp_path, min_area=0.85, max_error=0.7
    )


def test_reorders(spark, medium_shop, tmp_path):
    purchases = to_sorted_rows(query_definition(medium_shop, "purchases"))
    prior_purchase_days = Counter(
        (user, product) for user, product, day in purchases if day <= CUTOFF
    )
    holdout_pairs = {
        (user, product) for user, product, day in purchases if day > CUTOFF
    }
    predictions_df = reorder_prediction(spark, medium_shop, str(tmp_path))
    assert to_sorted_rows(predictions_df.drop("probability")) == [
        (*pair, days, pair in holdout_pairs)
        for pair, days in prior_purchase_days.items()
    ]
    check_classifier(
        predictions_df.toPandas(), "reordered", tmp_path, min_area=0.77, max_error=0.9
    )


def test_demand_forecast(spark, medium_shop, tmp_path):
    sales = {
        (product, day): units
        for day, product, units in to_sorted_rows(
            query_definition(medium_shop, "daily_product_sales")
        )
    }
    baseline_days = {20240307: 20240229} | {
        day: day - 7 for day in range(20240308, 20240314)
    }
    training_products = sorted(
        {product for (product, day), units in sales.items() if day < 20240307 and units}
    )
    forecasts_df = product_demand_forecast(spark, medium_shop, str(tmp_path))
    assert to_sorted_rows(forecasts_df.drop("forecast")) == [
        (
            product,
            day,
            sales.get((product, day), 0),
            sales.get((product, baseline_day), 0),
        )
        for product in training_products
        for day, baseline_day in baseline_days.items()
    ]
    forecasts_pdf = forecasts_df.toPandas()
    total_abs_error = (forecasts_pdf.forecast - forecasts_pdf.actual).abs().sum()
    assert (
        np.isfinite(forecasts_pdf.forecast).all() and forecasts_pdf.forecast.min() >= 0
    )
    assert (
        total_abs_error
        <= 0.9 * (forecasts_pdf.baseline - forecasts_pdf.actual).abs().sum()
    )
    assert forecasts_pdf.forecast.sum() == pytest.approx(
        forecasts_pdf.actual.sum(), rel=0.1
    )
    assert quality(tmp_path)["forecast_error"] == pytest.approx(total_abs_error)


def test_segments(spark, medium_shop, tmp_path):
    segments_df = buyer_segments(spark, medium_shop, str(tmp_path))
    buyers_pdf = segments_df.toPandas()
    purchases_by_user = (
        query_definition(medium_shop, "purchases").to_pandas().groupby("user_name")
    )
    assert (
        dict(zip(buyers_pdf.user_name, buyers_pdf.buying_days))
        == purchases_by_user.day.nunique().to_dict()
    )
    assert (
        dict(zip(buyers_pdf.user_name, buyers_pdf.product_count))
        == purchases_by_user.product_id.nunique().to_dict()
    )

    features = np.log1p(buyers_pdf[list(BEHAVIOR_COLUMNS)].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[buyers_pdf.segment]) ** 2).sum() <= 0.25 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == buyers_pdf.segment
    ).mean() >= 0.98

    [model_dir] = tmp_path.glob("segments/*")
    assert to_sorted_rows(
        assign_segments(segments_df.drop("segment"), str(model_dir))
    ) == to_sorted_rows(segments_df)


def test_scores_every_window_despite_malformed_input_missing_metrics_and_short_history(
    spark, tmp_path
):
    rng, start = random.Random(7), at("13 08:00")
    normal_samples = {
        window_index: (rng.gauss(30, 3), rng.gauss(50, 1))
        for window_index in range(600)
    }
    anomalies = {
        100: (95, 50),
        101: (96, 50),
        300: (30, 97),
        400: (-30, 50),
        500: (1e300, 50),
    }
    messages = [
        make_message(start + dt.timedelta(seconds=5 * window_index), line, "h1")
        for window_index, (cpu, memory) in (normal_samples | anomalies).items()
        for line in (cpu_line(cpu), memory_line(memory), disk_line(5))[
            : 3 - window_index % 2
        ]
    ]
    messages += [
        make_message("12 08:00", "junk from the day before", "h1"),
        make_message("13 09:00", disk_line(5), "seen once"),
    ]
    scores_df = MODELS["host_anomaly_detection"](
        spark, write_shop(tmp_path, host_messages=messages)
    )
    assert scores_df.where("score < 'Infinity'").count() == 601
    flagged_windows = dict(
        to_sorted_rows(
            scores_df.where("anomalous").select("window_start", "main_gauge")
        )
    )
    main_gauges = [
        flagged_windows.pop(start + dt.timedelta(seconds=5 * window_index))
        for window_index in anomalies
    ]
    assert main_gauges == [
        "cpuPercent",
        "cpuPercent",
        "memoryPercent",
        "cpuPercent",
        "cpuPercent",
    ]
    assert len(flagged_windows) < 0.01 * len(normal_samples)


def test_flags_ticketed_incidents_with_low_false_positive_rate(spark, medium_shop):
    tickets_df = read_table(spark, medium_shop, "host_incidents").withColumnRenamed(
        "hostname", "ticketed"
    )
    during_incident = F.expr(
        "lower(hostname) = lower(ticketed) AND window_start BETWEEN started_at AND ended_at"
    )
    scores_df = MODELS["host_anomaly_detection"](spark, medium_shop)
    # Tickets are imprecise and some incidents have none, so also exclude clearly overloaded windows from the normal set.
    samples_df = spark.createDataFrame(query_definition(medium_shop, "host_samples"))
    overloads_df = samples_df.where("greatest(cpuPercent, memoryPercent) > 85")
    overloads_df = overloads_df.select(
        "hostname",
        window_start(F.expr("timestamp(concat(ts, 'Z'))"), 5).alias("window_start"),
    )
    normal_df = scores_df.join(tickets_df, during_incident, "anti").join(
        overloads_df, overloads_df.columns, "anti"
    )
    anomaly_rate = F.avg(F.col("anomalous").cast("int"))
    assert (
        scores_df.join(tickets_df, during_incident, "semi").agg(anomaly_rate).first()[0]
        > 0.8
    )
    assert normal_df.agg(anomaly_rate).first()[0] < 0.01
