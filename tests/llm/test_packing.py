"""Tests sequence packing against reference tokenizer IDs and by round-tripping packed sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from tests.llm.corpora import (
    in_order,
    edge_case_documents,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    shortest_pack_first,
)
from tillwatch.llm.queries import TOKENIZER, packing_manifest
from tillwatch.llm.tokens import Encoder, tokenizer_file

PIECE_SCHEMA = "doc_id long, start long, length long"


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        pieces += [
            (doc_id, start, len(piece), len(ids), piece.tobytes())
            for start, piece in chunks
        ]
    return in_order(pieces)


def sequence_lengths(pieces: list[Row], capacity: int) -> list[int]:
    """Return each sequence's length, asserting that IDs and offsets are contiguous and lengths fit the capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_packs_sample_corpus_with_little_padding(spark, medium_shop):
    pieces = packing_manifest(spark, medium_shop).collect()
    expected = expected_pieces(stored(medium_shop, "documents", "doc_id", "text"), 2048)
    actual = in_order(
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    )
    assert actual == [(*piece, zlib.crc32(ids)) for *piece, ids in expected]
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.99 * 2048


def test_edge_case_documents_round_trip_through_sequences(spark):
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, edge_case_documents())),
        tokenizer_file(TOKENIZER),
        300,
    )
    pieces = packed_df.collect()
    assert in_order(piece[:5] for piece in pieces) == expected_pieces(
        edge_case_documents(), 300
    )
    sequences = sorted(assemble_sequences(packed_df, 300, pad_id=7).collect())
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence, token_count in zip(
        sequences, sequence_lengths(pieces, 300), strict=True
    ):
        assert sum(sequence.lengths) == token_count
        assert np.frombuffer(sequence.ids, "<u4")[token_count:].tolist() == [7] * (
            300 - token_count
        )


def test_equal_length_pieces_share_sequences(spark):
    pieces_df = with_conflicting_columns(
        table(spark, [(n // 2, 0, 3) for n in range(1000)], PIECE_SCHEMA)
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert Counter(sequence_lengths(packed_df.collect(), 10)) == {9: 333, 3: 1}


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        collect_sorted(pack_documents(table(spark, []), tokenizer_file(TOKENIZER)))
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECE_SCHEMA), 10
        )


def test_fills_shortest_pack_first():
    patterns = shortest_pack_first({7: 2, 6: 1, 3: 2}, 10)
    assert [pattern[1:] for pattern in patterns] == [
        (((7, 1), (3, 1)), 1),
        (((6, 1), (3, 1)), 1),
        (((7, 1),), 1),
    ]


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_patterns_match_histogram_and_pattern_count_is_bounded(histogram):
    patterns = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            sum(length * count for length, count in pattern.runs) == pattern.used <= 40
        )
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_edge_case_text(name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(0)
    fragments = [
        *"aZ9'sΣİß. \t\n\x0b\x1c\x00 ́가\U0001f600",
        "<|endoftext|>",
        "'ll",
        "\r\n",
    ]
    encoder = Encoder(tokenizer.to_str())
    assert encoder.drops_white_space == by_word
    for _ in range(2):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(700)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
