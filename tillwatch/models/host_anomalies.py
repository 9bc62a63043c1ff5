"""Host anomaly detection: fit a profile per host and flag anomalous five-second windows in the live feed.

A host's profile is the mean and covariance of its load. A window's score is its Mahalanobis distance from that
profile, so a combination such as high CPU with low network traffic is detected even if each gauge looks normal.
Each gauge is fitted on the windows where it is non-null. The fewer observations a host has for a gauge, the more
its profile is shrunk towards the cluster-wide profile.
"""

from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import utc_day_key
from tillwatch.models.training import newest_run, run_folder
from tillwatch.operators.frames import scalar_aggregate
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.messages import (
    is_loopback,
    parse_host_lines,
    filter_well_formed,
)
from tillwatch.operators.windows import HOST_INTERVAL, with_tumbling_window
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_feed
from tillwatch.streaming.runner import LiveJob, LiveSettings, replay

MODEL_NAME = "host_profiles"

PERCENTAGES = ("cpuPercent", "memoryPercent")
RATES = ("tps", "rxkb", "txkb")
LOAD = (*PERCENTAGES, *RATES)

# Variation that is always treated as normal: one percentage point, or 10% of a rate.
NOISE_FLOORS = (1.0, 1.0, 0.1, 0.1, 0.1)

# The 99.9% quantiles of the chi-squared distribution with 1 to 5 degrees of freedom. Squared distances are
# normalized by these, so a score of 1 means the same regardless of how many gauges a window has.
CHI_SQUARED_CRITICAL_VALUES = (10.828, 13.816, 16.266, 18.467, 20.515)

# A window is excluded from training if any gauge is more than this many interquartile ranges outside its quartiles.
OUTLIER_CUTOFF = 2

# Quantile of the inlier training scores used as the anomaly threshold. The threshold is never below 1.
THRESHOLD_QUANTILE = 0.998

WINDOW_SCORES = LiveTable(
    "host_window_scores",
    "hostname string, window_start timestamp, score double, anomalous boolean, main_gauge string",
    key=("hostname", "window_start"),
)


def window_loads(windowed_samples: DataFrame) -> DataFrame:
    """Aggregate samples into a ``load`` vector per non-null hostname and window. Unreported gauges are null.

    Rates use a signed log transform, so invalid negative readings stay negative. The loopback interface is not real
    load and is excluded; including it would make a window look anomalous whenever one interface's line is missing.
    """
    host_samples = windowed_samples.where(F.col("hostname").isNotNull())
    log_rates = (
        F.when(~is_loopback(), F.signum(name) * F.log1p(F.abs(name))) for name in RATES
    )
    gauges = F.array(*map(F.avg, (*PERCENTAGES, *log_rates)))
    loads = host_samples.groupBy("window", "hostname").agg(gauges.alias("load"))
    return loads.select("hostname", F.col("window.start").alias("window_start"), "load")


def fit_host_profiles(messages: DataFrame, folder: str) -> None:
    """Fit and save the host profiles and the anomaly threshold, using inlier windows only.

    Past incidents would inflate a profile's variance until they looked normal. A window is therefore used only if all
    its non-null gauges lie within the host's IQR fences, which are robust to incidents.
    """
    loads = materialize(
        window_loads(
            with_tumbling_window(
                filter_well_formed(parse_host_lines(messages)), HOST_INTERVAL
            )
        )
    )
    quartiles = F.array(
        *(F.percentile_approx(F.col("load")[i], [0.25, 0.75]) for i in range(len(LOAD)))
    )
    inliers = lookup_join(
        loads, loads.groupBy("hostname").agg(quartiles.alias("quartiles")), ["hostname"]
    )
    for i, noise_floor in enumerate(NOISE_FLOORS):
        gauge, (q1, q3) = F.col("load")[i], (F.col("quartiles")[i][j] for j in (0, 1))
        margin = OUTLIER_CUTOFF * (q3 - q1 + noise_floor)
        inliers = inliers.where(
            gauge.isNull() | gauge.between(q1 - margin, q3 + margin)
        )

    profiles = materialize(_build_profiles(inliers))
    threshold = F.greatest(F.percentile_approx("score", THRESHOLD_QUANTILE), F.lit(1.0))
    threshold = _with_scores(inliers, profiles).agg(threshold).first()[0]
    profiles.withColumn("limit", F.lit(threshold)).write.parquet(f"{folder}/model")


def score_windows(loads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each window's ``score``, ``anomalous`` flag and ``main_gauge`` (the gauge that deviates most).

    Gauges that no host reported in training are ignored; a window with only such gauges scores 0.
    """
    threshold = F.coalesce(scalar_aggregate(profiles, F.max("limit")), F.lit(1.0))
    return _with_scores(loads, profiles).withColumn(
        "anomalous", F.col("score") > threshold
    )


def start_host_anomalies(
    spark: SparkSession, settings: LiveSettings, folder: str | None = None
) -> StreamingQuery:
    """Start a stream scoring five-second host windows against saved profiles, by default the target's latest run."""
    folder = folder or newest_run(spark, settings.target, MODEL_NAME)
    job = LiveJob(spark, settings, "host_anomalies", HOST_INTERVAL)
    profiles = spark.read.parquet(f"{folder}/model")

    def publish_batch(loads: DataFrame, batch_id: int) -> None:
        job.publish(
            WINDOW_SCORES,
            score_windows(loads, profiles).withColumn(
                "day", utc_day_key("window_start")
            ),
            batch_id,
        )

    samples = job.events("host", parse_host_lines)
    return job.start(
        window_loads(
            with_tumbling_window(samples, HOST_INTERVAL, lateness=settings.lateness)
        ),
        publish_batch,
    )


def host_anomaly_detection(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit host profiles on a full archived feed, then replay it and score every window that has a hostname."""
    folder = run_folder(spark, target, MODEL_NAME)
    fit_host_profiles(read_feed(spark, source, "host"), folder)
    return WINDOW_SCORES.read(
        spark, replay(spark, source, partial(start_host_anomalies, folder=folder))
    ).drop("day")


def _build_profiles(loads: DataFrame) -> DataFrame:
    """Build a flat ``profile`` array of counts, means and covariances per host and for the cluster (null hostname)."""
    gauges = [F.col("load")[i] for i in range(len(LOAD))]
    moments = (
        *map(F.count, gauges),
        *map(F.avg, gauges),
        *(F.covar_pop(*pair) for pair in product(gauges, repeat=2)),
    )
    return loads.rollup("hostname").agg(F.array(*moments).alias("profile"))


def _with_scores(loads: DataFrame, profiles: DataFrame) -> DataFrame:
    dim = len(LOAD)
    gauge_names = np.array(LOAD, object)
    noise = np.array(NOISE_FLOORS)
    chi2 = np.array((1, *CHI_SQUARED_CRITICAL_VALUES))

    # These functions are nested so they are pickled by value and executors don't need this package installed.
    def unpack_profiles(packed: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = np.array(
            [np.zeros(dim * (dim + 2)) if row is None else row for row in packed], float
        )
        counts, means, covariances = np.split(
            np.nan_to_num(values).clip(-1e100, 1e100), [dim, 2 * dim], axis=1
        )
        return counts, means, covariances.reshape(-1, dim, dim)

    @F.pandas_udf("score double, main_gauge string")
    def score_loads(
        loads: pd.Series, host_profile: pd.Series, cluster_profile: pd.Series
    ) -> pd.DataFrame:
        (host_counts, host_mean, host_cov), (cluster_counts, mean, cov) = (
            unpack_profiles(host_profile),
            unpack_profiles(cluster_profile),
        )
        # Shrink towards the cluster profile, which acts as a prior with the weight of one host window.
        host_weight = host_counts / (host_counts + 1)
        mean = host_weight * host_mean + (1 - host_weight) * mean
        host_cov_weight, cluster_cov_weight = (
            np.sqrt(w[:, :, None] * w[:, None, :])
            for w in (host_weight, 1 - host_weight)
        )
        cov = (host_cov_weight * host_cov + cluster_cov_weight * cov) / np.outer(
            noise, noise
        )

        load = np.array(loads.tolist(), float)
        is_valid = ~np.isnan(load) & (cluster_counts > 0)
        deviation = np.where(is_valid, load.clip(-1e100, 1e100) - mean, 0) / noise
        eigvals, eigvecs = np.linalg.eigh(
            cov * is_valid[:, :, None] * is_valid[:, None, :]
        )
        distance_sq = (
            np.einsum("wg,wga->wa", deviation, eigvecs) ** 2 / (eigvals.clip(0) + 1)
        ).sum(axis=1)
        z_score_sq = np.where(
            is_valid, deviation**2 / (np.einsum("wgg->wg", cov) + 1), -1
        )
        main_gauge = np.where(
            is_valid.any(axis=1), gauge_names[z_score_sq.argmax(axis=1)], None
        )
        return pd.DataFrame(
            {
                "score": np.sqrt(distance_sq / chi2[is_valid.sum(axis=1)]),
                "main_gauge": main_gauge,
            }
        )

    cluster_profile = scalar_aggregate(
        profiles.where(F.isnull("hostname")), F.first("profile")
    )
    joined = loads.join(profiles, "hostname", "left").withColumn(
        "cluster", cluster_profile
    )
    return joined.withColumn(
        "outcome", score_loads("load", "profile", "cluster")
    ).select(*loads.columns, "outcome.*")
