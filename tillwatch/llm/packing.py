"""Pack tokenized documents into fixed-length training sequences.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing", 2021). The packing
plan is built from the histogram of piece lengths alone, so its size depends on the capacity, not the corpus size.
Pieces are then assigned to sequences by their rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.ragged import parent_indices, concat_ranges
from tillwatch.llm.tables import select_id_and_text, with_row_number, unique_column_name
from tillwatch.llm.tokens import ID_TYPE, Encoder
from tillwatch.llm.words import text_slices
from tillwatch.sinks.scratch import materialize

CAPACITY = 2048
END_ID = 1


class Pattern(NamedTuple):
    """A layout shared by ``packs`` packs of ``used`` tokens each. ``runs`` holds (piece length, piece count) pairs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def adding(self, length: int, num_pieces: int, num_packs: int) -> "Pattern":
        existing_count = (
            self.runs[-1][1] if self.runs and self.runs[-1][0] == length else 0
        )
        runs = self.runs[:-1] if existing_count else self.runs
        return Pattern(
            self.used + length * num_pieces,
            (*runs, (length, existing_count + num_pieces)),
            num_packs,
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Split documents with :func:`token_pieces` and assign the pieces to sequences with :func:`pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document (``doc_id``, ``text``), append ``end_id``, and split it only if it exceeds ``capacity``.

    Each piece has its ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count
    ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields only the end id, and long text is not truncated. Duplicate rows and null ids are
    processed like any other row. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for rows in text_slices(batch["text"]):
                ids, offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][rows]
                )
                yield _pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = parent_indices(piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(np.int32)
    token_bytes = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and ``offset``, both contiguous from 0.

    Pieces of equal length are assigned in ``doc_id``, ``start`` order. Extra columns are preserved and shuffled
    once; existing ``sequence_id`` and ``offset`` columns are overwritten. Lengths must be between 1 and ``capacity``.
    """
    key_col = unique_column_name(pieces, "piece")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slots = _slots(pieces.sparkSession, shortest_pack_first(histogram, capacity))
    ranked = with_row_number(
        keyed_pieces.select(key_col, "doc_id", "start", "length"),
        ["length"],
        ["doc_id", "start", key_col],
        "rank",
    )
    matched = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments = matched.select(
        key_col,
        F.expr("first_sequence + (rank - first_rank) DIV per_pack").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_pack * length").alias(
            "offset"
        ),
    )
    return keyed_pieces.join(assignments.hint("shuffle_hash"), key_col).drop(key_col)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest packs, opening new packs only when no existing pack has room.

    Packs with the same layout are processed as a group. Each length adds at most three patterns.
    """
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_packs = min(shortest.packs, remaining)
            heapq.heappush(patterns, shortest.adding(length, 1, num_packs))
            if num_packs < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_packs)
                )
            remaining -= num_packs
        full_packs, remainder = divmod(remaining, capacity // length)
        for num_pieces, num_packs in ((capacity // length, full_packs), (remainder, 1)):
            if num_pieces and num_packs:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).adding(length, num_pieces, num_packs)
                )
    return sorted(patterns, reverse=True)


def _slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return one row per pattern run with its range of piece ranks: at most 3 * capacity * sqrt(2 * capacity) rows."""
    slots = []
    next_rank_by_length = {}
    next_sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + per_pack * pattern.packs
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank_by_length[length],
                    per_pack,
                    next_sequence_id,
                    offset,
                )
            )
            offset += length * per_pack
        next_sequence_id += pattern.packs
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "per_pack",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``capacity``, plus each piece's ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        concatenated,
        F.lit(capacity * ID_TYPE.itemsize),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", padded.alias("ids"), "pieces.doc_id", "pieces.length")
        .withColumnsRenamed({"doc_id": "doc_ids", "length": "lengths"})
    )
