"""Tests the quality classifier on held-out labels, and its components in isolation."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    random_text,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.quality import word_vectors
from tillwatch.llm.quality.classifier import (
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tillwatch.llm.quality.network import calibrate_temperature, fit_network
from tillwatch.llm.quality.word_vectors import (
    DIMENSIONS,
    TABLE_ROWS,
    learn_word_vectors,
    pool_word_vectors,
)
from tillwatch.llm.queries import is_held_out, quality_scores

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, medium_shop, tmp_path):
    scores = collect_sorted(quality_scores(spark, medium_shop))
    assert [row[:2] for row in scores] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for (doc_id,) in stored(medium_shop, "documents", "doc_id")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scores
    )
    labels = dict(stored(medium_shop, "labels", "doc_id", "quality"))
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in scores
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= min_recall
        )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_shop}/documents.parquet")
    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    table(spark, labels.items(), LABEL_SCHEMA).withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == scores


def test_model_trained_on_capped_sample_handles_edge_cases_and_round_trips(
    spark, tmp_path
):
    rng = random.Random(0)
    # Corrupt every third text to create low-quality examples.
    docs = [
        (n, random_text(rng, 50, 200).replace(" ", " " if n % 3 else "### "))
        for n in range(400)
    ] + edge_case_documents()
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    labels += [(0, 1), (1, 1), (2, None), (3, 7), (None, 0), (999, 0), (-7, 1)]
    docs_df = with_conflicting_columns(table(spark, docs))
    model = train_quality_model(
        docs_df,
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA)),
        max_examples=150,
    )
    scores = collect_sorted(score_quality(docs_df, model))
    assert len(scores) == len(docs) and all(0 <= score <= 1 for _, score, _ in scores)
    assert len({score for doc_id, score, _ in scores if doc_id in (-1, -2)}) == 1

    filtered_rows = collect_sorted(
        filter_by_quality(docs_df.filter("doc_id BETWEEN 300 AND 399"), model)
    )
    assert filtered_rows == [
        (*row, *CONFLICTING_COLUMNS) for row in docs[300:400] if row[0] % 3
    ]
    model.save(spark, str(tmp_path / "model"))
    assert (
        collect_sorted(
            score_quality(
                docs_df.coalesce(1), QualityModel.load(spark, str(tmp_path / "model"))
            )
        )
        == scores
    )


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 1)], 2 / 3)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = table(spark, [(1, "a b"), (2, None)])
    model = train_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert collect_sorted(score_quality(docs_df, model)) == [
        (1, pytest.approx(share), 1),
        (2, pytest.approx(share), 1),
    ]


def test_empty_input_produces_no_scores(spark):
    docs_df = table(spark, [])
    assert (
        collect_sorted(
            score_quality(
                docs_df,
                train_quality_model(docs_df, table(spark, [(1, 1)], LABEL_SCHEMA)),
            )
        )
        == []
    )


def test_similar_contexts_produce_similar_vectors_regardless_of_partitioning(spark):
    docs_df = table(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "we run fast"] * 5)
    )
    vectors = learn_word_vectors(docs_df)
    cat, dog, run = pool_word_vectors(pa.array(["cat", "dog", "run"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ run) < 0.5
    assert np.array_equal(vectors, learn_word_vectors(docs_df.coalesce(1)))


def test_pooling_long_text_is_independent_of_batch_size(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(TABLE_ROWS, DIMENSIONS))
    texts = pa.array([random_text(random.Random(1), 1001), "a"])
    expected = pool_word_vectors(texts, vectors)
    monkeypatch.setattr(word_vectors, "_POOLED_AT_ONCE", 10)
    assert np.allclose(pool_word_vectors(texts, vectors), expected)


def test_network_learns_nonlinear_boundary_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    network = fit_network(features[:6000], labels[:6000])
    overconfident = network._replace(
        output_weights=5 * network.output_weights, output_bias=5 * network.output_bias
    )
    calibrated = calibrate_temperature(overconfident, features[6000:], labels[6000:])
    errors = [
        np.abs(model.probabilities(features) - true_probs).mean()
        for model in (calibrated, overconfident)
    ]
    assert errors[0] < 0.05 and errors[1] > 0.1 and 3 < calibrated.temperature < 7
