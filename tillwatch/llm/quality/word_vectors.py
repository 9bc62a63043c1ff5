"""Word vectors trained by random indexing (Kanerva et al. 2000; Sahlgren 2005) and pooled per document.

Every word has a fixed sparse *index vector* with a few random +1 and -1 entries. Its *context vector* is the sum
of its neighbours' index vectors across the corpus, so words used in similar contexts get similar vectors. Words
are hashed into a fixed-size table, which bounds the model size regardless of the vocabulary.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.ragged import run_start_mask
from tillwatch.llm.words import WORDS_AND_MARKS, split_words, text_slices

TABLE_ROWS = 1 << 16
DIMENSIONS = 48
_LAGS = (1, 2)
FEATURES = 2 * DIMENSIONS + len(_LAGS) + 2

# Number of (+1, -1) pairs per index vector. Each word has separate vectors as a left and as a right neighbour.
_PAIRS = 2

# Per-task tables are split into stripes and tree-aggregated, with at most _FAN_IN tasks per subtotal.
_STRIPES = 64
_FAN_IN = 1024

# Number of word vectors per chunk, which bounds memory use when pooling a long text.
_POOLED_AT_ONCE = 1 << 14

_PARTIAL_SUMS_SCHEMA = "stripe int, origin int, sums binary"


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn a table of L2-normalized context vectors from all words in the ``text`` column.

    The sums are integers, so the result doesn't depend on how the corpus is partitioned.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_vectors = np.random.default_rng(seed).integers(
            0, DIMENSIONS, (2, _PAIRS, 2, TABLE_ROWS), np.uint8
        )
        sums, origin = np.zeros(TABLE_ROWS * DIMENSIONS, np.int64), None
        for batch in batches:
            origin = batch["origin"][0].as_py()
            for row_slice in text_slices(batch["text"]):
                _add_contexts(
                    sums, *_table_rows(batch["text"][row_slice]), index_vectors
                )
        if origin is not None:
            yield from (
                _serialize_sums(stripe, origin, part)
                for stripe, part in enumerate(np.split(sums, _STRIPES))
            )

    def merge_sums(partials: pa.Table) -> pa.Table:
        total = sum(_deserialize_sums(sums.as_buffer()) for sums in partials["sums"])
        return pa.table(
            _serialize_sums(
                partials["stripe"][0].as_py(), partials["origin"][0].as_py(), total
            )
        )

    origin = (F.spark_partition_id() / _FAN_IN).cast("int").alias("origin")
    partials_df = docs.select(F.col("text").cast("string"), origin).mapInArrow(
        compute_partial_sums, _PARTIAL_SUMS_SCHEMA
    )
    subtotals_df = partials_df.groupBy("stripe", "origin").applyInArrow(
        merge_sums, _PARTIAL_SUMS_SCHEMA
    )
    stripes_df = subtotals_df.groupBy("stripe").applyInArrow(
        merge_sums, _PARTIAL_SUMS_SCHEMA
    )
    table = np.zeros((_STRIPES, TABLE_ROWS * DIMENSIONS // _STRIPES), np.float32)
    for stripe in stripes_df.collect():
        table[stripe.stripe] = _deserialize_sums(stripe.sums)
    table = table.reshape(TABLE_ROWS, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def _table_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word to a table row, and return the row indices and per-text offsets.

    Hashing is case-sensitive. Punctuation and line breaks count as words.
    """
    words = split_words(texts, WORDS_AND_MARKS)
    return words.hashes().view(np.int64) & (TABLE_ROWS - 1), words.bounds


def _add_contexts(
    sums: np.ndarray, rows: np.ndarray, offsets: np.ndarray, index_vectors: np.ndarray
) -> None:
    has_previous = np.ones(len(rows) + 1, bool)
    has_previous[offsets] = False
    right_indices = np.flatnonzero(has_previous)
    left = rows.take(right_indices - 1)
    right = rows.take(right_indices)
    for (word, neighbour), pairs in zip(((left, right), (right, left)), index_vectors):
        row_starts = word * DIMENSIONS
        for positive_dims, negative_dims in pairs:
            np.add.at(sums, row_starts + positive_dims.take(neighbour), 1)
            np.add.at(sums, row_starts + negative_dims.take(neighbour), -1)


def _serialize_sums(stripe: int, origin: int, sums: np.ndarray) -> pa.RecordBatch:
    columns = [
        pa.array([stripe], pa.int32()),
        pa.array([origin], pa.int32()),
        [pa.compress(sums, "zstd", True)],
    ]
    return pa.record_batch(columns, ["stripe", "origin", "sums"])


def _deserialize_sums(sums: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(sums, 8 * TABLE_ROWS * DIMENSIONS // _STRIPES, "zstd"), np.int64
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into one row of features.

    The features are the per-dimension mean and standard deviation, the mean similarity at lags 1 and 2, the log
    word count, and the log ratio of distinct words to all words.
    """
    rows, offsets = _table_rows(texts)
    sums, square_sums = np.zeros((2, len(texts), DIMENSIONS))
    lag_sums = np.zeros((len(texts), len(_LAGS)))
    distinct_counts = np.zeros(len(texts))
    for text_idx, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        distinct_counts[text_idx] = np.count_nonzero(
            run_start_mask(np.sort(rows[text_start:text_end]))
        )
        for start in range(text_start, text_end, _POOLED_AT_ONCE):
            extended_chunk = vectors.take(
                rows[start : min(start + _POOLED_AT_ONCE + max(_LAGS), text_end)],
                axis=0,
            )
            chunk = extended_chunk[:_POOLED_AT_ONCE]
            sums[text_idx] += np.einsum("wd->d", chunk)
            square_sums[text_idx] += np.einsum("wd,wd->d", chunk, chunk)
            for lag_idx, lag in enumerate(_LAGS):
                shifted = extended_chunk[lag : lag + _POOLED_AT_ONCE]
                lag_sums[text_idx, lag_idx] += np.einsum(
                    "wd,wd->", chunk[: len(shifted)], shifted
                )
    counts = np.diff(offsets)
    mean, mean_square, similarity = (
        total / np.maximum(counts, 1)[:, None]
        for total in (sums, square_sums, lag_sums)
    )
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    return np.column_stack(
        (
            mean,
            std,
            similarity,
            np.log1p(counts),
            np.log1p(distinct_counts) - np.log1p(counts),
        )
    )
