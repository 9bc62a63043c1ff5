"""Tests the corpus pipeline with injected test cases. The injected texts and the credential are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, run_with_checkpoints
from tests.llm.corpora import (
    edge_case_documents,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.scratch import materialize


def test_each_stage_removes_its_injected_case_and_preserves_clean_documents(
    spark, medium_shop
):
    docs = stored(medium_shop, "documents", "doc_id", "text")
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored(medium_shop, "labels", "doc_id", "quality")
        if quality
    }
    lines = [
        line
        for doc_id, text in docs
        if doc_id in high_quality_ids and " the " in text
        for line in text.split("\n")
    ]
    lines = [line for line in lines if re.fullmatch("[A-Za-z,. ]{40,70}", line)]
    rng = random.Random(0)
    clean, duplicated, contaminated, with_secret, low_quality = (
        "\n".join(rng.sample(lines, 20)) for _ in range(5)
    )
    benchmark_text = max(
        (text for (text,) in stored(medium_shop, "benchmark", "text")), key=len
    )
    injected = {
        9000: clean,
        9001: low_quality.replace(" ", "### "),
        9002: duplicated,
        9003: duplicated,
        9004: f"{duplicated} The end.",
        9005: f"{contaminated} {benchmark_text}",
        9006: f"{with_secret}\npassword = made-up-for-this-test",
    }
    docs_df = with_conflicting_columns(
        table(spark, [*docs, *injected.items(), *edge_case_documents()])
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text"))
    expected_dtypes = docs_df.dtypes
    dropped_by_stage = []
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_shop))
        remaining = dict(
            docs_df.filter(F.col("doc_id").isin(list(injected)))
            .select("doc_id", "text")
            .collect()
        )
        dropped_by_stage.append(sorted(injected.keys() - remaining.keys()))
        injected = remaining
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
    assert dropped_by_stage == [[9001], [9003, 9004], [9005], []]
    assert injected == {
        9000: clean,
        9002: duplicated,
        9006: f"{with_secret}\npassword = [REDACTED]",
    }

    pieces_df = STAGES[-1][1](spark, docs_df, medium_shop)
    assert collect_sorted(
        pieces_df.filter("start = 0").select("doc_id")
    ) == collect_sorted(docs_df.select("doc_id"))


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, small_shop, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs_df, _):
        input_files.append(Folder(spark, docs_df.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs_df

    monkeypatch.setattr("corpus_pipeline.STAGES", [("unchanged", spy_stage)] * 4)
    assert run(spark, small_shop).count() == len(
        stored(small_shop, "documents", "doc_id")
    )
    assert exists_by_stage[-1] == [True, False, False, True]


def test_failed_run_resumes_from_last_checkpoint(
    spark, small_shop, tmp_path, monkeypatch
):
    started_stages = []
    marker_cols = iter(
        [F.lit("a"), F.raise_error("stopped").cast("string"), F.lit("b"), F.lit("c")]
    )

    def make_stage(name):
        return name, lambda spark, df, _: started_stages.append(name) or df.withColumn(
            name, next(marker_cols)
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [make_stage(name) for name in ("first", "second", "third")],
    )
    with pytest.raises(Exception, match="stopped"):
        run_with_checkpoints(spark, small_shop, str(tmp_path))
    expected = [
        (doc_id, "a", "b", "c")
        for (doc_id,) in sorted(stored(small_shop, "documents", "doc_id"))
    ]
    for _ in range(2):
        result_df = run_with_checkpoints(spark, small_shop, str(tmp_path))
        assert (
            collect_sorted(result_df.select("doc_id", *result_df.columns[-3:]))
            == expected
        )
    assert started_stages == ["first", "second", "second", "third"]


def test_empty_tables_produce_no_sequences(spark, small_shop, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_shop}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_sorted(run(spark, str(tmp_path))) == []
