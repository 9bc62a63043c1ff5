"""Join order lines to headers in day-ordered partitions, so the result can be written by day without a shuffle.

Each day gets a contiguous range sized by its row count, and the combined range is split into equal partitions. An
order's hash sets its position within its day. A small day spans one or two partitions, a large one as many as needed.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.shop import total
from tillwatch.operators.frames import filter_valid_days, union_by_name
from tillwatch.operators.joins import TASK_ROWS

# Target rows (lines plus headers) per partition. Each task holds both the header hash table and the sorted result.
PART_ROWS = TASK_ROWS // 2
MAX_PARTITION_ROWS = 10 * PART_ROWS

# Number of order hash buckets per day. Counting rows per bucket detects skewed orders without a count per order.
ORDER_BUCKETS = 1024


def _order_bucket() -> Column:
    return F.pmod(F.hash("order_id"), F.lit(ORDER_BUCKETS))


def day_sizes(lines: DataFrame, headers: DataFrame) -> list[Row]:
    """For each valid ``order_date``, list the buckets over ``PART_ROWS`` (``crowded``) and count the other ``rows``."""
    order_keys = union_by_name(lines, headers).select("order_date", "order_id").dropna()
    within_limit = F.col("count") <= PART_ROWS
    bucket_counts = order_keys.groupBy(
        "order_date", _order_bucket().alias("bucket")
    ).count()
    days = bucket_counts.groupBy("order_date").agg(
        total(F.when(within_limit, F.col("count"))).alias("rows"),
        F.collect_list(F.when(~within_limit, F.col("bucket"))).alias("crowded"),
    )
    return sorted(filter_valid_days(days, "order_date").collect())


def join_by_day(
    lines: DataFrame, headers: DataFrame, keys: Sequence[str], days: Sequence[Row]
) -> DataFrame:
    """Inner join lines to headers by order, partitioned using :func:`day_sizes`. Headers must have a valid ``day``.

    Adaptive query execution can't split partitions assigned by ID. Skewed buckets therefore use a regular join, whose
    partitions it can split, and are rebalanced afterwards. If there are none, Spark prunes that branch from the plan.
    """
    is_skewed_day = F.col("order_date").isin(
        [day.order_date for day in days if day.crowded]
    )
    is_skewed = is_skewed_day & _order_bucket().isin(
        {bucket for day in days for bucket in day.crowded}
    )
    return union_by_name(
        _partitioned_join(
            lines.filter(~is_skewed),
            headers.filter(~is_skewed),
            keys,
            [day for day in days if day.rows],
        ),
        lines.filter(is_skewed)
        .join(headers.filter(is_skewed), list(keys))
        .hint("rebalance", "day"),
    )


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count targeting ``PART_ROWS`` each, allowing more rows to keep the bypass-merge shuffle.

    Above the bypass merge threshold, Spark buffers a task's entire shuffle output, which is large for a task with a
    best-selling product. If the session's shuffle partition count already exceeds the threshold, it buffers anyway.
    """
    target_count = max(1, math.ceil(rows / PART_ROWS))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > bypass_threshold:
        return target_count
    return max(
        1, min(target_count, bypass_threshold), math.ceil(rows / MAX_PARTITION_ROWS)
    )


def _partitioned_join(
    lines: DataFrame, headers: DataFrame, keys: Sequence[str], days: Sequence[Row]
) -> DataFrame:
    order_dates = [day.order_date for day in days]
    row_counts = [day.rows for day in days]
    *starts, total_rows = accumulate(row_counts, initial=0)
    day_ranges = lines.sparkSession.createDataFrame(
        pa.table(
            {
                "day_key": list(map(int, order_dates)),
                "start": starts,
                "length": row_counts,
            }
        ),
        "day_key int, start bigint, length bigint",
    )
    num_partitions = choose_partition_count(lines.sparkSession, total_rows)
    position = F.col("start") + F.pmod(F.xxhash64("order_id"), F.col("length"))

    def repartition_by_day(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("order_date").isin(order_dates))
            .join(
                F.broadcast(day_ranges),
                F.col("order_date").try_cast("int") == F.col("day_key"),
            )
            .select(
                *df.columns,
                F.floor(position * num_partitions / total_rows)
                .cast("int")
                .alias("part")
            )
            .repartitionById(num_partitions, "part")
        )

    return (
        repartition_by_day(lines)
        .join(repartition_by_day(headers).hint("shuffle_hash"), [*keys, "part"])
        .drop("part")
    )
