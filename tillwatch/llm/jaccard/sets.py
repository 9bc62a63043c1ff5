"""Represent documents as sets of hashed word shingles, with a global ordering that puts rare shingles first."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.ragged import lengths_to_offsets, sorted_distinct
from tillwatch.llm.words import (
    NON_SPACE,
    ngram_hashes,
    split_words,
    make_text_udf,
    text_slices,
)

# Number of one-byte buckets in the broadcast frequency table, independent of corpus size.
FREQUENCY_TABLE_SIZE = 1 << 22

# A shingle is counted in each _COUNTED_BYTES chunk of text where at least _MIN_COMMON_COUNT distinct sets contain it.
_MIN_COMMON_COUNT = 3
_COUNTED_BYTES = 16 << 20

_PROFILE_SCHEMA = "struct<size:int,digest:binary,family:long,prefix:array<long>>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order.

    A text shorter than ``width`` words produces one shingle, and a text without words produces none.
    """
    for chunk in text_slices(texts):
        words = split_words(texts[chunk], NON_SPACE, lower=True)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                yield sorted_distinct(shingles[start : end - width + 1])
            else:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))


def min_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shingles that two sets of the given sizes must share to meet the threshold."""
    return -(
        -(sizes + other_sizes)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def min_similar_size(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the smallest set size that can meet the threshold against a set of each given size."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def min_prefix_overlap(sizes: np.ndarray | int) -> np.ndarray | int:
    """Return the prefix overlap required between a set and any similar set of equal or greater size.

    Prefixes are extended to guarantee this overlap, which chance matches or quoted passages rarely reach.
    """
    return 3 + sizes // 40


def prefix_length(size: int, threshold: Fraction) -> int:
    return min(
        size - min_similar_size(size, threshold) + min_prefix_overlap(size), size
    )


def estimate_shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Build a hash-bucketed table of approximate shingle frequencies across the corpus, on a log4 scale.

    The table only determines shingle order. Any order produces the same links, but this one keeps boilerplate out
    of the index. Shingles that aren't frequent within a chunk are treated as rare and dropped before the shuffle.
    """

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _COUNTED_BYTES):
                sets = {
                    xxhash.xxh3_128_digest(hashes): hashes
                    for hashes in shingle_sets(batch["text"][chunk], width)
                }
                shingles = np.concatenate(list(sets.values()))
                shingles.sort()
                shifted = shingles[_MIN_COMMON_COUNT - 1 :]
                frequent, excess_counts = np.unique(
                    shifted[shifted == shingles[: len(shifted)]], return_counts=True
                )
                yield pa.record_batch(
                    {"shingle": frequent, "sets": excess_counts + _MIN_COMMON_COUNT - 1}
                )

    counts = docs.select("text").mapInArrow(
        count_frequent_shingles, "shingle long, sets long"
    )
    levels = counts.groupBy("shingle").agg(
        F.floor(F.log2(F.sum("sets")) / 2).cast("byte").alias("level")
    )
    bucket = F.pmod("shingle", F.lit(FREQUENCY_TABLE_SIZE)).cast("int").alias("cell")
    bucket_levels = (
        levels.filter(F.col("level") > 0)
        .groupBy(bucket)
        .agg(F.max("level").alias("level"))
        .toArrow()
    )
    table = np.zeros(FREQUENCY_TABLE_SIZE, np.uint8)
    table[bucket_levels["cell"].to_numpy()] = bucket_levels["level"].to_numpy()
    return table


def profile(docs: DataFrame, width: int, threshold: Fraction) -> Column:
    """Return a struct of the ``size``, 128-bit ``digest``, ``family`` and ``prefix`` of each text's shingle set.

    The prefix is the set's first shingles in the global order, and the family is the first prefix shingle with
    the highest frequency level. Edits introduce rare shingles, so even a very large group of near duplicates maps
    to only a few families.
    """
    frequencies_bc = docs.sparkSession.sparkContext.broadcast(
        estimate_shingle_frequencies(docs, width)
    )

    def profile_texts(texts: pa.Array) -> pa.StructArray:
        sizes = []
        digests = []
        families = []
        prefixes = []
        for shingles in shingle_sets(texts, width):
            size = len(shingles)
            levels = frequencies_bc.value.take(shingles & (FREQUENCY_TABLE_SIZE - 1))
            prefix_indices = levels.argsort(kind="stable")[
                : prefix_length(size, threshold)
            ]
            sizes.append(size)
            prefixes.append(shingles.take(prefix_indices))
            digests.append(xxhash.xxh3_128_digest(shingles))
            families.append(
                prefixes[-1][levels.take(prefix_indices).argmax()] if size else None
            )
        offsets = lengths_to_offsets([len(prefix) for prefix in prefixes]).astype(
            np.int32
        )
        fields = {
            "size": pa.array(sizes, pa.int32()),
            "digest": pa.array(digests, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "prefix": pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
        }
        return pa.record_batch(fields).to_struct_array()

    return make_text_udf(profile_texts, _PROFILE_SCHEMA)("text")
