"""Joins that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The static side of a stream-static join is broadcast up to this measured size, and replicated per salt above it.
BROADCAST_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 16

TILE_ROWS = 128

# Target number of rows per task in an aggregation.
TASK_ROWS = 500_000


def lookup_join(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a summary that was aggregated by the join keys.

    Spark broadcasts the summary if it is small at runtime. Otherwise adaptive query execution (AQE) splits skewed
    partitions across tasks, but only when both sides come directly from a shuffle. An aggregate is already
    partitioned by its keys and skips that shuffle, so a hash of the keys is added as a join key to force it.
    """
    _require_equal_types(facts, summary, keys)
    key_hash = F.xxhash64(*keys)
    return (
        facts.withColumn("fingerprint", key_hash)
        .join(summary.withColumn("fingerprint", key_hash), ["fingerprint", *keys], how)
        .drop("fingerprint")
    )


def _require_equal_types(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> None:
    for key in keys:
        if facts.schema[key].dataType != summary.schema[key].dataType:
            raise TypeError(
                f"{key} must have the same type on both sides, or its hashes differ"
            )


def narrow_lookup_join(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, for narrow fact tables where a hash column would significantly increase shuffle size."""
    _require_equal_types(facts, summary, keys)
    aliases = {key: f"known_{key}" for key in keys}
    conditions = [
        *(F.col(key) == F.col(alias) for key, alias in aliases.items()),
        F.hash(*keys) == F.hash(*aliases.values()),
    ]
    joined = facts.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
    return joined.select(*keys, *(name for name in joined.columns if name not in keys))


def hash_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a much smaller dimension table with few rows per key, using a shuffle hash join.

    Each task holds only its partition of the dimension table and streams the facts. A sort-merge join would sort
    the facts, buffering all rows of a hot key in one task.
    """
    return narrow_lookup_join(facts, dimension.hint("shuffle_hash"), keys, how)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition about ``count`` rows by key into partitions of ``TASK_ROWS``, for high-cardinality aggregations.

    Such an aggregation would otherwise hold a whole file split or shuffle partition, which Spark sizes by
    compressed bytes. Any grouping that includes the keys needs no further shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(count / TASK_ROWS)), *keys)


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. The left side is read twice.

    Such a key's output is far larger than its input, and AQE sees only the input size. Its left rows are
    hashed into tiles of about ``tile`` rows, and its right rows are replicated to each tile.
    """
    skewed_keys = (
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    salted = lookup_join(left, skewed_keys, keys, "left").withColumn(
        "tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    replicated = lookup_join(right, skewed_keys, keys, "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return (
        salted.drop("tiles")
        .join(replicated.drop("tiles").hint("merge"), [*keys, "tile"])
        .drop("tile")
    )


def join_static(
    stream: DataFrame,
    static: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a stream to a static table.

    Stateful streams run without AQE, so the join strategy is chosen here: the table is measured and broadcast
    if it fits. Otherwise each key is salted into ``SALT_BUCKETS`` buckets by a hash of the streamed row. The
    replicated table is shuffled, sorted and cached once, so each micro-batch shuffles only its own rows.
    """
    size_bytes = (
        static.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return stream.join(F.broadcast(static), list(keys), how)
    salted = stream.withColumn(
        "salt", F.pmod(F.hash(*stream.columns), F.lit(SALT_BUCKETS))
    )
    replicated = static.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    num_partitions = int(static.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = (
        replicated.repartition(num_partitions, "salt", *keys)
        .sortWithinPartitions("salt", *keys)
        .persist()
    )
    # Populate the cache so Spark knows its partitioning and sort order. Otherwise the join shuffles and sorts it again.
    replicated.count()
    return salted.join(replicated.hint("merge"), ["salt", *keys], how).drop("salt")
