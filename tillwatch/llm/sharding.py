"""Partition an ordered corpus into shards, minimizing the largest shard and keeping duplicates together.

Spark ranks the duplicate groups and computes a running sum of their sizes. A binary search then finds the minimum
capacity at which greedy partitioning fits the requested number of shards. The search needs the running sum only
near its cut points, so it samples a few hundred boundaries around each, with a smaller stride each round, until
every cut is exact.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tables import with_row_number, unique_column_name
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import with_range_blocks, running_sums
from tillwatch.sinks.scratch import materialize

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 8

# Each round narrows the interval around a cut by this factor, and samples five times that many boundaries.
_REFINEMENT_FACTOR = 128


def stored_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def duplicate_group_key(text: Column) -> Column:
    """Return a hash key shared by identical texts. Null is treated as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Run :func:`assign_shards` on the byte size of ``text``, keeping exact duplicates in the same shard."""
    return assign_shards(
        docs,
        num_shards,
        stored_size(F.col("text")),
        duplicate_group_key(F.col("text")),
        F.col("doc_id"),
    )


def write_shards(docs: DataFrame, num_shards: int, target: str) -> None:
    """Write documents to new ``shard=<n>`` partitions. Multiple tasks write each shard, with files in slot order."""
    sorted_df = (
        shard_documents(docs, num_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_df.write.partitionBy("shard").parquet(target)


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it, given each row's positive ``size``.

    Rows with the same non-null ``group_key`` always share a shard. Groups are ordered by their minimum
    ``sort_key``, and each shard is a contiguous range of groups, chosen to minimize the largest shard. An
    oversized group gets its own shard and the rest are balanced; a shard is empty only if there are too few groups.

    Null sort keys come first, and ties are broken by group key. Duplicate rows get adjacent slots. All columns
    are preserved, except that existing ``shard`` and ``slot`` columns are replaced. An empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_col = unique_column_name(df, "sharding")
    fields = {
        "row": F.monotonically_increasing_id(),
        "size": size.cast("long"),
        "group": group_key,
        "order": sort_key,
    }
    annotated_df = df.withColumn(
        temp_col, F.struct(*(field.alias(name) for name, field in fields.items()))
    )
    materialized_df = materialize(annotated_df.drop("shard", "slot"))
    metadata_df = materialized_df.select(f"{temp_col}.*")

    groups_df = _group_boundaries(metadata_df)
    first_ranks = minimax_cuts(groups_df, num_shards)
    assignments_df = groups_df.select(
        "group",
        "rank",
        _find_shard(F.col("rank"), first_ranks, 0, num_shards).alias("shard"),
    )
    slots_df = with_row_number(
        lookup_join(metadata_df, assignments_df, ["group"]).drop("group"),
        ["shard"],
        ["rank", "order", "row"],
        "slot",
    )
    slots_df = slots_df.select(F.col("row").alias(temp_col), "shard", "slot")
    return (
        materialized_df.withColumn(temp_col, F.col(temp_col)["row"])
        .join(slots_df.hint("shuffle_hash"), temp_col)
        .drop(temp_col)
    )


def _group_boundaries(metadata_df: DataFrame) -> DataFrame:
    """Return each ``group`` with its zero-based ``rank``, ``size`` and ``offset`` (total size of preceding groups)."""
    groups_df = metadata_df.groupBy("group").agg(
        F.min("order").alias("order"), F.sum("size").alias("size")
    )
    blocks_df = with_range_blocks(groups_df, ["order", "group"]).withColumn(
        "one", F.lit(1)
    )
    cumulative_df = running_sums(blocks_df, [], ["order", "group"], "size", "one")
    return materialize(
        cumulative_df.selectExpr(
            "`group`", "one_so_far - 1 AS rank", "size", "size_so_far - size AS offset"
        )
    )


def minimax_cuts(
    groups_df: DataFrame, num_shards: int, zoom: int = _REFINEMENT_FACTOR
) -> list[int]:
    """Return the rank of each shard's first group.

    The search solves a relaxation that allows cuts wherever the boundaries have not been sampled yet. That can
    only lower the capacity, so once all cuts fall on real group boundaries they are optimal.
    """
    num_groups, total_size = groups_df.agg(F.count("*"), F.sum("size")).first()
    rank_by_offset = {0: 0, total_size or 0: num_groups}
    for group in groups_df.orderBy(F.desc("size"), "rank").take(num_shards):
        rank_by_offset |= {
            group.offset: group.rank,
            group.offset + group.size: group.rank + 1,
        }

    while True:
        offsets = sorted(rank_by_offset)
        capacities = range(1, offsets[-1] + 1)
        capacity = 1 + bisect_left(
            capacities,
            offsets[-1],
            key=lambda max_size: _greedy_cuts(
                offsets, rank_by_offset, max_size, num_shards
            )[-1],
        )
        cuts = _greedy_cuts(offsets, rank_by_offset, capacity, num_shards)
        gaps = {bisect_right(offsets, cut) for cut in cuts if cut not in rank_by_offset}
        if not gaps:
            return [
                min(
                    rank_by_offset[cuts[shard]],
                    max(shard, num_groups - num_shards + shard),
                )
                for shard in range(num_shards)
            ]
        predicates = [
            _sample_ranks_near_gap(
                rank_by_offset[offsets[gap - 1]], rank_by_offset[offsets[gap]], zoom
            )
            for gap in gaps
        ]
        rank_by_offset |= dict(
            groups_df.filter(_balanced_or(predicates))
            .select("offset", "rank")
            .collect()
        )


def _greedy_cuts(
    offsets: list[int], rank_by_offset: dict[int, int], capacity: int, num_shards: int
) -> list[int]:
    """Fill shards greedily up to ``capacity``, and return their start offsets followed by the final end offset.

    A group that exceeds the capacity gets its own shard.
    """
    cuts = [0]
    for _ in range(num_shards):
        limit = min(cuts[-1] + capacity, offsets[-1])
        next_idx = bisect_right(offsets, limit)
        prev_offset = offsets[next_idx - 1]
        if (
            prev_offset == limit
            or rank_by_offset[offsets[next_idx]] - rank_by_offset[prev_offset] > 1
        ):
            cuts.append(limit)
        else:
            cuts.append(prev_offset if prev_offset > cuts[-1] else offsets[next_idx])
    return cuts


def _sample_ranks_near_gap(first: int, last: int, zoom: int) -> Column:
    """Build a predicate for evenly spaced ranks in and around a gap, as its cut may move when capacity is refined."""
    stride = -(-(last - first) // zoom)
    margin = 2 * zoom * stride
    return F.col("rank").between(first - margin, last + margin) & (
        F.col("rank") % stride == first % stride
    )


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree, shallow enough for Spark to plan with thousands of shards."""
    half = len(conditions) // 2
    return (
        reduce(or_, conditions)
        if half < 2
        else _balanced_or(conditions[:half]) | _balanced_or(conditions[half:])
    )


def _find_shard(rank: Column, first_ranks: list[int], low: int, high: int) -> Column:
    """Build a binary search expression that maps a rank to a shard in ``[low, high)``."""
    middle = (low + high) // 2
    if middle == low:
        return F.lit(low)
    left = _find_shard(rank, first_ranks, low, middle)
    right = _find_shard(rank, first_ranks, middle, high)
    return F.when(rank < first_ranks[middle], left).otherwise(right)
