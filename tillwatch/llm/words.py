"""Vectorized tokenization of a task's texts, in batches of a few megabytes and without a Python object per word."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.ragged import slices_by_weight

# Maximum bytes of text per batch; a longer text gets its own batch. Memory usage is about 30x the batch size.
SLICE_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 for delimiters."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
WORDS_AND_MARKS = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"\n", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The word IDs of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    utf8: bytes
    text_starts: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        ).take(self.ids)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(word_indices, "right") - 1

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range within its text, in code points."""
        continuations = np.flatnonzero(
            np.frombuffer(self.utf8, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of(first)],
                self.word_starts[first],
                self.word_ends[last],
            ]
        )
        text_offsets, starts, ends = byte_offsets - continuations.searchsorted(
            byte_offsets
        )
        return starts - text_offsets, ends - text_offsets


def split_words(texts: pa.Array, class_table: bytes, lower: bool = False) -> Words:
    """Tokenize texts into maximal runs of same-class bytes. ``lower`` lowercases A-Z. Null texts yield no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    utf8 = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]

    class_ids = np.frombuffer(utf8.translate(class_table), np.uint8)
    is_edge = np.empty(len(utf8) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_edge[1:-1])
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(utf8.lower() if lower else utf8)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)

    word_runs = np.flatnonzero(class_ids.take(edges[:-1]) != 0)
    encoded = runs.take(word_runs).dictionary_encode()
    starts = edges.take(word_runs)
    bounds = starts.searchsorted(offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        utf8,
        offsets,
        starts,
        edges.take(word_runs + 1),
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a signed 64-bit hash for each window of ``ngram_size`` consecutive word hashes."""
    count = max(0, len(hashes) - ngram_size + 1)
    ngrams = hashes[:count].copy()
    for shift in range(1, ngram_size):
        ngrams *= _ODD_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
        ngrams += hashes[shift : shift + count]
    return ngrams.view(np.int64)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. A single text is never split."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each batch of texts and the matching rows of any other columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()
