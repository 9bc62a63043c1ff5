"""Tests for the FM-index and benchmark decontamination, checked against brute-force search."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    in_order,
    edge_case_documents,
    random_text,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.decontamination import decontaminate, find_contamination
from tillwatch.llm.fm_index import FMIndex, suffix_array
from tillwatch.llm.queries import contamination_report

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    ngram_index, results = {}, []
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(1, len(words) - window + 1)):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids)),
                0 < 20 * len(matched_positions) >= len(words),
            )
        )
    return in_order(results)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    text = [*text, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text), alphabet=5)
    symbols = np.array(sum(phrases, []), int)
    lengths = np.array([len(phrase) for phrase in phrases], int)
    for phrase, first, count in zip(
        phrases,
        *index.search(symbols, lengths.cumsum() - lengths, lengths),
        strict=True,
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_sample_corpus_matches_brute_force(spark, medium_shop):
    docs = stored(medium_shop, "documents", "doc_id", "text")
    items = stored(medium_shop, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_matched, ids, contaminated in brute_force_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted(contamination_report(spark, medium_shop)) == expected


@pytest.mark.parametrize("part_bytes", [10**6, 250])
def test_edge_case_items_match_brute_force_with_one_or_many_shards(spark, part_bytes):
    rng = random.Random(2)
    docs = [
        (n, random_text(rng, rng.randrange(60), 5)) for n in range(80)
    ] + edge_case_documents()
    items = [(n, random_text(rng, rng.randrange(2, 12), 5)) for n in range(2, 22)]
    items += [items[0], (2, items[1][1]), (None, items[2][1])]
    items += [(30, None), (31, "?!"), (32, "One"), (33, docs[-1][1][-99:])]
    input_dfs = with_conflicting_columns(table(spark, docs)), with_conflicting_columns(
        table(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted(
        find_contamination(*input_dfs, 4, part_bytes=part_bytes).drop("spans")
    ) == brute_force_contamination(docs, items, 4)


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_matches_full_ngrams_at_any_offset_but_not_partial_ngrams(spark, window):
    items = [
        (size, " ".join(f"i{size}w{position}" for position in range(size)))
        for size in range(1, 30)
    ]
    excerpts = {
        " ".join(text.split()[start : start + length])
        for size, text in items
        for start in range(size)
        for length in (window - 1, window)
    }
    docs = list(enumerate(sorted(excerpts)))
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA), window
    )
    assert collect_sorted(result_df.drop("spans")) == brute_force_contamination(
        docs, items, window
    )


def test_large_benchmark_with_shared_prefix_matches_brute_force(spark):
    rng = random.Random(4)
    instruction = random_text(rng, 14)
    items = [
        (n, f"{instruction if n % 3 == 0 else ''} {random_text(rng, 60, 10**6)}")
        for n in range(6000)
    ]
    docs = [
        (n, f"{random_text(rng, 20)} {items[n][1][-200:]}") for n in range(0, 6000, 100)
    ]
    docs += [(-1, f"{instruction} " * 5000), (-2, random_text(rng, 100))]
    result_df = find_contamination(table(spark, docs), table(spark, items, ITEM_SCHEMA))
    assert collect_sorted(result_df.drop("spans")) == brute_force_contamination(
        docs, items
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = (
        table(spark, [(1, "x a"), (2, "b x"), (3, "x a b"), (4, "a b x")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = find_contamination(docs_df, table(spark, [(1, "a b")], ITEM_SCHEMA))
    spans = collect_sorted(result_df.select("doc_id", "spans.start", "spans.end"))
    assert spans == [(1, [], []), (2, [], []), (3, [2], [5]), (4, [0], [3])]


def test_drops_contaminated_documents_and_removes_spans_from_the_rest(spark):
    filler = random_text(random.Random(3), 57)
    docs = [
        (1, f"{filler} What is, it?"),
        (2, f"{filler} é: What is, it? Yes"),
        (3, filler),
        (4, None),
    ]
    clean_df = decontaminate(
        with_conflicting_columns(table(spark, docs)),
        table(spark, [(1, "what IS it")], ITEM_SCHEMA),
    )
    assert collect_sorted(clean_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, f"{filler} é: ? Yes"), (3, filler), (4, None)]
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        collect_sorted(
            find_contamination(table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA))
        )
        == []
    )
    assert collect_sorted(
        find_contamination(table(spark, [(1, "a")]), table(spark, [], ITEM_SCHEMA))
    ) == [(1, 1, 0, [], [], False)]
