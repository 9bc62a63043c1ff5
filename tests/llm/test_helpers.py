"""Tests for the text, array and row-numbering helpers shared by the operators."""

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import table, collect_sorted
from tillwatch.llm.batches import rebatch_by_group
from tillwatch.llm.expressions import replace_spans, prefix_scan, span_texts
from tillwatch.llm.ragged import slices_by_weight
from tillwatch.llm.tables import with_row_number
from tillwatch.llm.words import ALPHANUMERIC, split_words

hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("aB1 .é\n\U0001f600", max_size=12), min_size=1, max_size=6
    )
)
def test_split_words_matches_regex_tokens_and_spans(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC, lower=True
    )
    for text, (start, end) in zip(texts, pairwise(words.bounds), strict=True):
        expected = list(re.finditer(r"[^ .\n]+", (text or "").replace("B", "b")))
        assert words.vocabulary.take(words.ids[start:end]).to_pylist() == [
            word[0].encode() for word in expected
        ]
        word_indices = np.arange(start, end)
        assert list(zip(*words.spans(word_indices, word_indices))) == [
            word.span() for word in expected
        ]


@hypothesis_settings
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 7))
def test_rebatch_splits_on_group_boundaries(keys, batch_size):
    record_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = (
        record_batch[start : start + batch_size]
        for start in range(0, len(keys), batch_size)
    )
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(rebatched_keys, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(rebatched_keys)
    )


def test_slices_by_weight_isolates_oversized_element():
    assert list(slices_by_weight(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_prefix_scan_computes_running_totals_across_chunks(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = table(spark, [(values,) for values in arrays], "values array<int>")
    totals = collect_sorted(
        df.select(prefix_scan(F.col("values"), lambda acc, x: acc + x))
    )
    assert totals == [(list(accumulate(values, initial=0)),) for values in arrays]


def test_extracts_and_replaces_spans_across_page_boundaries(spark):
    text = "".join(chr(0x1F600 + i % 50) if i % 3 else "a" for i in range(5000))
    spans = [(0, 2), (1, 5), (2, 3), (5, 6), (1020, 3100), (4999, 5000)]
    df = table(
        spark, [(text, spans)], "text string, spans array<struct<start:int,end:int>>"
    )
    columns = F.col("text"), F.col("spans")
    extracted, replaced = df.select(
        span_texts(*columns), replace_spans(*columns, lambda _: F.lit("#"))
    ).first()
    assert extracted == [text[start:end] for start, end in spans]
    assert replaced == f"##{text[6:1020]}#{text[3100:4999]}#"


def test_row_numbers_are_consecutive_for_skewed_key(spark):
    df = spark.range(3000).select(F.least("id", F.lit(2)).alias("key"), "id")
    assert collect_sorted(with_row_number(df, ["key"], ["id"], "place")) == [
        (min(n, 2), n, max(n - 2, 0)) for n in range(3000)
    ]
