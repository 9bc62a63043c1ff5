"""Host memory leak detection using the Theil-Sen estimator, which is robust to short spikes."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import HOUR, slot
from tillwatch.operators.frames import scalar_aggregate
from tillwatch.operators.messages import (
    parse_host_lines,
    samples_of_kind,
    filter_well_formed,
)
from tillwatch.operators.running import distribution, median
from tillwatch.sinks.scratch import materialize
from tillwatch.sources.warehouse import read_feed

MIN_POINTS = 3
WEEK_HOURS = 168

# Maximum number of slopes held in memory per host, unless more than this are close to the median.
SLOPE_BATCH_SIZE = 1_000_000


def host_memory_leaks(
    spark: SparkSession, source: str, slopes_at_once: int = SLOPE_BATCH_SIZE
) -> DataFrame:
    """Estimate each host's memory usage now and in a week, and the hours left if it runs out by then.

    Readings are downsampled to hourly medians, so the series that one task fits is bounded by the length of the
    history. The growth rate is the median pairwise slope, and *now* is the latest hour across all hosts.
    """
    samples = samples_of_kind(
        filter_well_formed(parse_host_lines(read_feed(spark, source, "host"))), "memory"
    )
    readings = samples.where(F.col("hostname").isNotNull()).withColumn(
        "hour", slot("ts", HOUR)
    )
    hourly = distribution(readings, ["hostname", "hour"], "memoryPercent").groupBy(
        "hostname", "hour"
    )
    points = materialize(hourly.agg(median("memoryPercent").alias("percent")))

    relative_points = points.withColumn(
        "hour", F.col("hour") - scalar_aggregate(points, F.max("hour"))
    )
    host_series = relative_points.groupBy("hostname").agg(
        F.count("*").alias("points"),
        F.sort_array(F.collect_list(F.struct("hour", "percent"))).alias("series"),
    )
    trend = _theil_sen("series.hour", "series.percent", slopes_at_once)
    host_trends = host_series.where(F.col("points") >= MIN_POINTS).select(
        "hostname", "points", trend.alias("line")
    )
    current_usage = F.col("line.intercept")
    growth_rate = F.col("line.slope")
    projected_usage = current_usage + WEEK_HOURS * growth_rate
    hours_left = F.when(current_usage >= 100, 0.0).otherwise(
        F.try_divide(100 - current_usage, growth_rate)
    )
    return host_trends.select(
        "hostname",
        "points",
        current_usage.alias("percent_now"),
        projected_usage.alias("percent_in_week"),
        F.when(F.round(projected_usage, 6) > 100, hours_left).alias("hours_left"),
    )


def _theil_sen(x_column: str, y_column: str, slopes_at_once: int) -> Column:
    """Return each series' exact median ``slope`` and the median ``intercept`` at that slope; x must be ascending."""

    # These functions are nested so that they are pickled by value and executors don't need this package installed.
    def median_slope(x: np.ndarray, y: np.ndarray) -> float:
        """Bracket the median by sampling pairs, then scan all pairs, keeping only the slopes inside the bracket."""
        num_pairs = len(x) * (len(x) - 1) // 2
        median_ranks = np.array([(num_pairs - 1) // 2, num_pairs // 2])
        margin = 4 / np.sqrt(slopes_at_once)
        while True:
            low, high = -np.inf, np.inf
            if num_pairs > slopes_at_once and margin < 0.5:
                i, offset = (
                    np.random.default_rng(0)
                    .integers([0, 1], len(x), (slopes_at_once, 2))
                    .T
                )
                j = (i + offset) % len(x)
                low, high = np.quantile(
                    (y[i] - y[j]) / (x[i] - x[j]),
                    [0.5 - margin, 0.5 + margin],
                    method="lower",
                )
            num_lt_low = 0
            num_le_low = 0
            num_le_high = 0
            candidates = []
            for lag in range(1, len(x)):
                slopes = (y[lag:] - y[:-lag]) / (x[lag:] - x[:-lag])
                num_lt_low += np.count_nonzero(slopes < low)
                num_le_low += np.count_nonzero(slopes <= low)
                num_le_high += np.count_nonzero(slopes <= high)
                candidates.append(slopes[(low < slopes) & (slopes < high)])
            if num_lt_low <= median_ranks[0] and median_ranks[1] < num_le_high:
                return (
                    np.sort(np.concatenate([[low, high], *candidates]))
                    .take(median_ranks - num_le_low + 1, mode="clip")
                    .mean()
                )
            margin *= 4

    @F.pandas_udf("slope double, intercept double")
    def fit(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        slopes = [median_slope(x, y) for x, y in zip(xs, ys)]
        intercepts = [np.median(y - slope * x) for x, y, slope in zip(xs, ys, slopes)]
        return pd.DataFrame({"slope": slopes, "intercept": intercepts})

    return fit(x_column, y_column)
