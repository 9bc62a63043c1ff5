"""Tests top-k search against brute-force scoring of all pairs."""

import math
import operator
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    in_order,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.queries import nearest_vectors
from tillwatch.llm.top_k import SortedLists, quantize_vectors, top_k_search

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in queries:
        scores = [
            (-sum(map(operator.mul, query_vector, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return in_order(results)


def test_matches_brute_force_on_sample_embeddings(spark, medium_shop):
    embeddings = stored(medium_shop, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
    ]
    result_df = nearest_vectors(spark, medium_shop)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert (
        collect_sorted(result_df)
        == brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
        != []
    )


@pytest.mark.parametrize("spread, block_rows", [(1, 1000), (500, 17), (2**29, 64)])
def test_handles_ties_duplicates_mixed_dimensions_and_large_values_across_block_sizes(
    spark, spread, block_rows
):
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(rng.choice([0, 3, 6, 6, 6]))])
        for n in range(-20, 100)
    ]
    rows += [(n, [spread] * 6) for n in range(100, 160)] + rows[:3]
    invalid_rows = [(None, [1]), (900, None), (901, [1, None])]
    queries = rows[:-3:5]
    input_dfs = (
        with_conflicting_columns(table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA))
        for valid_rows in (queries + queries[:2], rows)
    )
    assert collect_sorted(
        top_k_search(*input_dfs, k=7, block_rows=block_rows)
    ) == brute_force_top_k(queries, rows, 7)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [1]), (2, [-3])]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert collect_sorted(top_k_search(vectors_df, vectors_df)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        collect_sorted(top_k_search(vectors_df, empty_df))
        == collect_sorted(top_k_search(empty_df, vectors_df))
        == []
    )


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [None],
        [1.0, math.nan],
        [math.inf],
        [-math.inf],
    ]
    embeddings_df = table(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    assert collect_sorted(quantize_vectors(embeddings_df, 1024)) == [
        (0, [512, -1]),
        (1, []),
    ]


def test_scan_terminates_early_when_top_k_scores_dominate():
    vectors = np.random.default_rng(0).integers(-10, 10, (5000, 4)).astype(float)
    vectors[[7, 70, 700]] = [[900, -900, 900, -900]]
    candidate_mask, depth = SortedLists(vectors).contenders(
        np.array([[1.0, -2, 3, -1]]), np.ones((1, 5000), bool), 3
    )
    assert np.flatnonzero(candidate_mask[0]).tolist() == [7, 70, 700]
    assert depth <= 16
