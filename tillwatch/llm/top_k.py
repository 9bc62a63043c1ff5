"""Exact top-k search by inner product, using Fagin, Lotem and Naor's no-random-access algorithm (PODS 2001).

Queries and candidates are hash-partitioned into blocks by id, so duplicate vectors don't cause skew. Each task
sorts its candidates into one list per dimension and scans the lists inwards from both ends, since a query's weights
may have either sign. Unread values lie between the two scan positions, which bounds every score. A query stops
scanning once no candidate outside its top k can reach its k-th lower bound, and only then are exact scores computed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.ragged import parent_indices, concat_ranges, run_start_mask

BLOCK_ROWS = 8192

# Number of queries that scan a block together. Each bounds matrix holds this many values per candidate.
_QUERY_BATCH_SIZE = 64

_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)


def quantize_vectors(
    df: DataFrame, scale: int, vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantized as floor(scale * x), for each valid row.

    A row is dropped if its vector is null or contains a null, infinite or NaN component.
    """
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    quantized = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return df.filter(is_finite).select(
        F.col("vec_id").cast("long"), quantized.alias("vector")
    )


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, a query never matches its
    own id, and a query with fewer than ``k`` candidates returns them all. Scores are exact, but clamped to the
    range of a long.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded. Duplicate
    candidates are ranked separately, and queries with the same id share one ranking. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, candidates_df = _filter_valid_vectors(
        queries_df
    ).distinct(), _filter_valid_vectors(candidates_df)
    query_blocks, row_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries_df, candidates_df)
    )
    queries_df = queries_df.withColumn(
        "query_block", _hash_block_id(query_blocks)
    ).withColumn("row_block", _explode_block_ids(row_blocks))
    candidates_df = candidates_df.withColumn(
        "row_block", _hash_block_id(row_blocks)
    ).withColumn("query_block", _explode_block_ids(query_blocks))

    tiles = queries_df.groupBy("query_block", "row_block").cogroup(
        candidates_df.groupBy("query_block", "row_block")
    )
    tile_top_k_df = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _RESULT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


class SortedLists:
    """A block of vectors indexed as one ascending list per dimension."""

    def __init__(self, vectors: np.ndarray):
        order = vectors.argsort(axis=0)
        self.vectors = vectors
        self.lists = np.take_along_axis(vectors, order, axis=0)
        # The scan step at which each component is read: its distance from the nearer end of its list.
        steps = np.arange(len(vectors))
        self.read_at = np.empty(vectors.shape, np.int32)
        np.put_along_axis(
            self.read_at, order, np.minimum(steps, steps[::-1])[:, None], axis=0
        )

    def depths(self) -> Iterator[int]:
        """Yield the scan depths at which to prune. They grow geometrically, by at most half the remaining distance."""
        depth, middle = 0, (len(self.vectors) + 1) // 2
        while depth < middle:
            depth = min(max(16 * depth, 16), (depth + middle + 1) // 2)
            yield depth

    def bounds(
        self, weights: np.ndarray, rows: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for ``rows``, using only the entries within ``depth`` of either end."""
        unread = self.read_at[rows] >= depth
        partial_scores = weights @ np.where(unread, 0, self.vectors[rows]).T
        low_terms = weights * self.lists[depth - 1]
        high_terms = weights * self.lists[-depth]
        unread = unread.T.astype(np.int8).astype(weights.dtype)
        return (
            partial_scores + np.minimum(low_terms, high_terms) @ unread,
            partial_scores + np.maximum(low_terms, high_terms) @ unread,
        )

    def contenders(
        self, weights: np.ndarray, eligible_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Prune each query's eligible rows to its top ``k``, including ties. Return the mask and the depth scanned."""
        candidate_mask = eligible_mask.copy()
        scanned_depth = 0
        for depth in self.depths():
            active_queries = np.flatnonzero(candidate_mask.sum(axis=1) > k)
            if not len(active_queries):
                break
            rows = np.flatnonzero(candidate_mask[active_queries].any(axis=0))
            lower, upper = self.bounds(weights[active_queries], rows, depth)
            active_mask = candidate_mask[active_queries][:, rows]
            kth_lower = np.partition(np.where(active_mask, lower, -np.inf), -k, axis=1)[
                :, [-k]
            ]
            candidate_mask[np.ix_(active_queries, rows)], scanned_depth = (
                active_mask & (upper >= kth_lower),
                depth,
            )
        return candidate_mask, scanned_depth


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    weights, vectors = _to_matrices(
        queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
    )
    sorted_lists = SortedLists(vectors)
    results = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        candidate_mask, _ = sorted_lists.contenders(
            weights[batch], query_ids[batch, None] != vec_ids, k
        )
        rows = np.flatnonzero(candidate_mask.any(axis=0))
        query_idx, candidate_idx = np.nonzero(candidate_mask[:, rows])
        scores = np.clip(
            (weights[batch] @ vectors[rows].T)[query_idx, candidate_idx],
            -_LONG.max,
            _LONG.max,
        ).astype(np.int64)
        order = np.lexsort((vec_ids[rows[candidate_idx]], -scores, query_idx))
        order = order[
            concat_ranges(
                0,
                np.diff(
                    np.flatnonzero(run_start_mask(query_idx)), append=len(query_idx)
                ),
            )
            < k
        ]
        results.append(
            np.stack(
                (query_ids[batch][query_idx], vec_ids[rows[candidate_idx]], scores)
            )[:, order]
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert list arrays to zero-padded matrices of equal width.

    Use doubles if they can represent every score bound exactly, and Python integers otherwise.
    """
    lengths_per_array = [array.value_lengths().to_numpy() for array in arrays]
    width = max(int(lengths.max(initial=0)) for lengths in lengths_per_array)
    matrices, max_abs_score = [], width
    for array, lengths in zip(arrays, lengths_per_array):
        matrix = np.zeros((len(array), width), np.int64)
        matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
            array.flatten().to_numpy()
        )
        max_abs_score *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [
        matrix.astype(np.float64 if max_abs_score < 2**53 else object)
        for matrix in matrices
    ]
