"""Detection and removal of benchmark passages in training documents.

Each task splits its documents into shards of a few megabytes and builds an FM-index per shard. It runs a backward
search for the benchmark's phrases, locates the matches and merges them into removal spans. Documents are
never shuffled. The benchmark is broadcast in parts of bounded size, with one pass over the corpus per part.

Almost no phrases match in any given shard. As a prefilter, items are split into *anchors* of half a window, so that
every phrase contains a full anchor, and only phrases with a matching anchor are searched.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.expressions import replace_spans
from tillwatch.llm.fm_index import FMIndex
from tillwatch.llm.ragged import (
    lengths_to_offsets,
    lists_from_parent_indices,
    parent_indices,
    concat_ranges,
    sorted_distinct,
)
from tillwatch.llm.tables import select_id_and_text, unique_column_name
from tillwatch.llm.words import (
    ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    split_words,
    make_text_udf,
)
from tillwatch.sinks.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Bytes of benchmark text per broadcast. The dictionary-encoded form is about the same size.
PART_BYTES = 64 << 20

# Every anchor is searched in every shard, so shard size scales with the benchmark, up to this limit.
_MAX_SHARD_BYTES = 8 << 20

_HITS_SCHEMA = "struct<n_words:long,items:array<string>,spans:array<struct<start:int,end:int,first_word:int,words:int>>>"

# Symbol ids within a shard.
_END, _BETWEEN_TEXTS, _ABSENT_WORD, _FIRST_WORD = range(4)


class _EncodedItems(NamedTuple):
    """``size`` bytes of a benchmark, encoded as vocabulary indices. Item ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    size: int


class _MatchedPhrases(NamedTuple):
    """The distinct phrases matched in a shard, each with its FM-index row range and the items that contain it."""

    first_rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


_Sized = TypeVar("_Sized", Row, _EncodedItems)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report the overlap of each document (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's phrases
    are its n-grams of ``window`` words, or the whole item if it is shorter. The result has one row per input
    row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), the sorted matching ``items``, the
    merged ``spans`` (code points, end exclusive) and ``contaminated`` (at least ``percent`` percent of words match).

    Null and empty texts have no words in either input, and long texts are searched in full. Duplicate documents
    and null ids are reported like any other row. Item ids are deduplicated; an item with a null id still matches
    words but isn't listed. Other columns are ignored, and an empty benchmark produces no matches.
    """
    hits = F.col("hits")
    return _with_hits(
        select_id_and_text(docs), "hits", benchmark, window, part_bytes
    ).select(
        "doc_id",
        "hits.n_words",
        _count_matched_words(hits).alias("n_hit"),
        "hits.items",
        "hits.spans",
        _is_contaminated(hits, percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove any benchmark passages from the ``text`` of the rest.

    All columns are kept, and rows without a match are unchanged. See :func:`find_contamination` for the rules.
    """
    hits_col = unique_column_name(docs, "hits")
    filtered_df = _with_hits(docs, hits_col, benchmark, window, part_bytes).filter(
        ~_is_contaminated(F.col(hits_col), percent)
    )
    return filtered_df.withColumn(
        "text",
        replace_spans(F.col("text"), F.col(hits_col)["spans"], lambda _: F.lit("")),
    ).drop(hits_col)


def _count_matched_words(hits: Column) -> Column:
    return F.aggregate(
        hits["spans"], F.lit(0).cast("long"), lambda total, span: total + span["words"]
    )


def _is_contaminated(hits: Column, percent: int) -> Column:
    return (F.size(hits["spans"]) > 0) & (
        100 * _count_matched_words(hits) >= percent * hits["n_words"]
    )


def _with_hits(
    docs: DataFrame, hits_col: str, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    docs = docs.withColumn(
        hits_col, F.struct(F.lit(0), F.array(), F.array()).cast(_HITS_SCHEMA)
    )
    for part_index, items in enumerate(_parts(benchmark, part_bytes)):
        search_udf = _make_search_udf(docs.sparkSession, items, window)
        docs = (materialize(docs) if part_index else docs).withColumn(
            hits_col, search_udf(F.col("text").cast("string"), hits_col)
        )
    return docs


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[_EncodedItems]:
    """Split the benchmark into one or more encoded parts, each at most ``part_bytes`` or a single oversized item."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).filter(F.col("text") != "")
    rows = items_df.withColumn(
        "size", F.octet_length(F.concat_ws("", "item_id", "text"))
    ).toLocalIterator()
    slices = map(_encode_items, _batch_by_size(rows, min(part_bytes, SLICE_BYTES)))
    return map(_concat_items, _batch_by_size(slices, part_bytes))


def _batch_by_size(
    elements: Iterable[_Sized], max_bytes: int
) -> Iterator[list[_Sized]]:
    batch, batch_bytes = [], 0
    for element in elements:
        if batch and batch_bytes + element.size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(element)
        batch_bytes += element.size
    yield batch


def _encode_items(rows: list[Row]) -> _EncodedItems:
    words = split_words(
        pa.array([row.text for row in rows], pa.string()), ALPHANUMERIC, lower=True
    )
    ids = pa.array([row.item_id for row in rows], pa.string())
    return _EncodedItems(
        ids, words.vocabulary, words.ids, words.bounds, sum(row.size for row in rows)
    )


def _concat_items(slices: list[_EncodedItems]) -> _EncodedItems:
    ids, vocabularies, word_ids, bounds, sizes = zip(*slices)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    id_mappings = np.split(
        merged.indices.to_numpy(),
        lengths_to_offsets([len(vocab) for vocab in vocabularies])[1:-1],
    )
    words = np.concatenate(
        [
            id_mapping.take(local_ids)
            for id_mapping, local_ids in zip(id_mappings, word_ids)
        ]
    )
    counts = np.concatenate([np.diff(local_bounds) for local_bounds in bounds])
    return _EncodedItems(
        pa.concat_arrays(ids),
        merged.dictionary,
        words,
        lengths_to_offsets(counts),
        sum(sizes),
    )


def _make_search_udf(
    spark: SparkSession, items: _EncodedItems, window: int
) -> Callable[..., Column]:
    broadcast_items = spark.sparkContext.broadcast(tuple(items))

    def search(texts: pa.Array, previous_hits: pa.StructArray) -> pa.StructArray:
        return _search_shard(
            texts, previous_hits, _EncodedItems(*broadcast_items.value), window
        )

    return make_text_udf(
        search, _HITS_SCHEMA, min(max(items.size, SLICE_BYTES), _MAX_SHARD_BYTES)
    )


def _search_shard(
    texts: pa.Array, previous_hits: pa.StructArray, items: _EncodedItems, window: int
) -> pa.StructArray:
    """Search the texts for the items' phrases and merge the matches with those from previous passes."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    symbols = np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _BETWEEN_TEXTS)
    symbols[-1] = _END
    index = FMIndex(symbols, len(words.vocabulary) + _FIRST_WORD)

    word_to_symbol = pc.add(
        pc.index_in(items.vocabulary, words.vocabulary), _FIRST_WORD
    ).fill_null(_ABSENT_WORD)
    phrases = _find_matching_phrases(
        index,
        word_to_symbol.to_numpy().astype(np.int32)[items.words],
        items.bounds,
        window,
    )
    phrase_ids = parent_indices(phrases.counts)
    positions = index.locate(concat_ranges(phrases.first_rows, phrases.counts))
    separators = words.bounds[1:] + np.arange(len(words.counts))
    starts = positions - separators.searchsorted(positions)

    matched_items = _merge_matched_items(
        words.text_of(starts),
        phrase_ids,
        phrases,
        items.ids,
        previous_hits.field("items"),
    )
    spans = _merge_spans(
        words, starts, phrases.lengths[phrase_ids], previous_hits.field("spans")
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), matched_items, spans], ["n_words", "items", "spans"]
    )


def _find_matching_phrases(
    index: FMIndex, symbols: np.ndarray, bounds: np.ndarray, window: int
) -> _MatchedPhrases:
    """Search for the items' anchors, then for the phrases whose first anchor matched."""
    stride, sizes = (window + 1) // 2, np.diff(bounds)
    lengths = np.minimum(sizes, window)
    anchor_counts = np.where(sizes > 0, -(-(sizes - lengths) // stride) + 1, 0)
    items, anchors = (
        parent_indices(anchor_counts),
        concat_ranges(0, anchor_counts) * stride,
    )
    _, counts = index.search(
        symbols, bounds[items] + anchors, np.minimum(sizes, stride)[items]
    )

    items, anchors = items[counts > 0], anchors[counts > 0]
    min_starts = np.maximum(anchors - stride + 1, 0)
    phrase_counts = np.minimum(anchors, (sizes - lengths)[items]) - min_starts + 1
    starts, items = concat_ranges(bounds[items] + min_starts, phrase_counts), np.repeat(
        items, phrase_counts
    )
    first_rows, counts = index.search(symbols, starts, lengths[items])

    # Identical phrases map to the same rows. Deduplicate so a shared phrase, such as an instruction, is located once.
    items, first_rows, counts = (
        values[counts > 0] for values in (items, first_rows, counts)
    )
    _, distinct, phrase_ids = np.unique(
        first_rows << 32 | lengths[items], return_index=True, return_inverse=True
    )
    phrase_ids, phrase_items = np.divmod(
        sorted_distinct(phrase_ids << 32 | items), 1 << 32
    )
    item_bounds = lengths_to_offsets(np.bincount(phrase_ids))
    return _MatchedPhrases(
        first_rows[distinct],
        counts[distinct],
        lengths[items[distinct]],
        phrase_items,
        item_bounds,
    )


def _merge_matched_items(
    text_indices: np.ndarray,
    phrase_ids: np.ndarray,
    phrases: _MatchedPhrases,
    item_ids: pa.Array,
    previous_items: pa.ListArray,
) -> pa.ListArray:
    text_indices, phrase_ids = np.divmod(
        sorted_distinct(text_indices << 32 | phrase_ids), 1 << 32
    )
    starts = phrases.item_bounds[phrase_ids]
    item_counts = phrases.item_bounds[phrase_ids + 1] - starts
    text_indices = np.concatenate(
        (
            np.repeat(text_indices, item_counts),
            pc.list_parent_indices(previous_items).to_numpy(),
        )
    )
    new_items = item_ids.take(phrases.items[concat_ranges(starts, item_counts)])
    items = pa.concat_arrays([new_items, previous_items.flatten().cast(pa.string())])
    pairs = (
        pa.table({"text": text_indices, "item": items})
        .drop_null()
        .group_by(["text", "item"], use_threads=False)
    )
    pairs = pairs.aggregate([]).sort_by([("text", "ascending"), ("item", "ascending")])
    return lists_from_parent_indices(
        pairs["text"].to_numpy(), pairs["item"].combine_chunks(), len(previous_items)
    )


def _merge_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray, previous_spans: pa.ListArray
) -> pa.ListArray:
    """Merge overlapping or adjacent word spans within each text."""
    flat_spans = previous_spans.flatten()
    text_offsets = words.bounds[pc.list_parent_indices(previous_spans).to_numpy()]
    starts = np.concatenate(
        (starts, text_offsets + flat_spans.field("first_word").to_numpy())
    )
    ends = starts + np.concatenate((lengths, flat_spans.field("words").to_numpy()))
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = words.text_of(starts)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )

    text_indices = text_indices[is_new_span]
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    fields = [
        *words.spans(starts, ends - 1),
        starts - words.bounds[text_indices],
        ends - starts,
    ]
    names = ["start", "end", "first_word", "words"]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], names
    )
    return lists_from_parent_indices(text_indices, spans, len(previous_spans))
