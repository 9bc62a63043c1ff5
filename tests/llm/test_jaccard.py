"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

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
from tillwatch.llm.jaccard import join
from tillwatch.llm.jaccard.bundles import split_into_bundles, intersection_sizes
from tillwatch.llm.jaccard.index import (
    find_candidate_family_pairs,
    candidate_entry_pairs,
)
from tillwatch.llm.jaccard.join import drop_near_duplicates, jaccard_join
from tillwatch.llm.jaccard.sets import min_overlap, profile, min_prefix_overlap
from tillwatch.llm.queries import near_copy_components
from tillwatch.sinks.scratch import materialize


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(
    docs: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [build_shingle_set(text, width) for _, text in docs]
    components = [{i} for i in range(len(docs))]
    degrees = Counter()
    for a, b in combinations(range(len(docs)), 2):
        sizes = len(shingle_sets[a]), len(shingle_sets[b])
        if 100 * min(sizes) >= threshold_pct * max(sizes) > 0:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                degrees.update((a, b))
                merged = components[a] | components[b]
                for i in merged:
                    components[i] = merged
    component_ids = [
        min({docs[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return in_order(
        (doc_id, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(docs)
    )


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int = 10**6
) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), vocab_size
        ).split()
    return " ".join(words)


def generate_similar_texts(seed: int) -> list[str]:
    """Generate star- and chain-shaped clusters near the threshold, short texts, and texts sharing only boilerplate."""
    rng, texts = random.Random(seed), []
    for length in (3, 8, 20, 50, 120, 300):
        base_text = chain_text = random_text(rng, length)
        texts += [
            apply_random_edits(
                rng, base_text, rng.randrange(2 + length // 30), rng.choice([3, 10**6])
            )
            for _ in range(40)
        ]
        texts += [
            chain_text := apply_random_edits(rng, chain_text, 1 + length // 50)
            for _ in range(15)
        ]
    boilerplate = random_text(rng, 60)
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(15))}" for _ in range(60)]
    return texts + [random_text(rng, rng.randrange(14), 2) for _ in range(100)]


def test_sample_corpus_matches_brute_force(spark, medium_shop):
    expected = brute_force_jaccard_join(
        stored(medium_shop, "documents", "doc_id", "text"), 4, 85
    )
    assert collect_sorted(near_copy_components(spark, medium_shop)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id, _ in expected)


@pytest.mark.parametrize(
    "width, percent, bundle_sets", [(4, 85, 1024), (5, 80, 7), (1, 50, 16), (2, 100, 3)]
)
def test_similar_and_edge_case_documents_match_brute_force(
    spark, concurrently, width, percent, bundle_sets
):
    def check(width, percent, bundle_sets):
        texts = generate_similar_texts(percent)
        random.Random(0).shuffle(texts)
        docs = [*enumerate(texts), *edge_case_documents()]
        result_df = jaccard_join(
            with_conflicting_columns(table(spark, docs)),
            width,
            percent / 100,
            bundle_sets,
        )
        assert collect_sorted(result_df) == brute_force_jaccard_join(
            docs, width, percent
        )

    concurrently(check)


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    pair_counts, bundle_pairs = [], join._bundle_pairs
    monkeypatch.setattr(
        join,
        "_bundle_pairs",
        lambda *args: pair_counts.append(bundle_pairs(*args).count())
        or bundle_pairs(*args),
    )
    text = F.concat_ws(" ", F.lit(random_text(random.Random(4), 100)), "id")
    result_df = jaccard_join(
        spark.range(5, 6005).select(F.col("id").alias("doc_id"), text.alias("text")),
        bundle_sets=100,
    )
    assert collect_sorted(result_df.groupBy("component_id", "n_links").count()) == [
        (5, 5999, 6000)
    ]
    assert pair_counts == [0]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = edge_case_documents(100)
    text = random_text(random.Random(5), 100)
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            table(spark, [*docs, (3, f"{text} x"), (2, f"y {text}")])
        )
    )
    expected = [docs[i] for i in (0, 1, 2, 4, 5, 6, 8, 10, 11, 13, 15)] + [
        (2, f"y {text}")
    ]
    assert collect_sorted(deduplicated_df) == in_order(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_sorted(jaccard_join(table(spark, []))) == []
    with pytest.raises(ValueError):
        jaccard_join(table(spark, []), similarity=0)


def test_candidate_pairs_are_independent_of_bucket_count(spark):
    docs_df = table(
        spark, [*enumerate(generate_similar_texts(8)), *edge_case_documents()]
    )
    threshold = Fraction(4, 5)
    profiles_df = materialize(
        docs_df.select(profile(docs_df, 5, threshold).alias("set")).select("set.*")
    )
    pairs_few_buckets, pairs_many_buckets = (
        collect_sorted(find_candidate_family_pairs(profiles_df, threshold, bucket_size))
        for bucket_size in (10**9, 1)
    )
    assert pairs_few_buckets == pairs_many_buckets != []


def test_block_skipping_returns_exactly_the_pairs_passing_filters():
    rng, threshold = random.Random(6), Fraction(4, 5)
    entries = sorted(
        (rng.randrange(3), rng.randrange(25, 55), rng.randrange(15)) for _ in range(300)
    )

    def passes_filters(probe: tuple, entry: tuple) -> bool:
        required_overlap = (
            min_overlap(probe[1], entry[1], threshold)
            - min_prefix_overlap(entry[1])
            + 1
        )
        is_compatible = probe[0] == entry[0] and entry[1] >= threshold * probe[1]
        return is_compatible and all(
            size - position >= required_overlap for _, size, position in (probe, entry)
        )

    actual_pairs = [
        pair
        for probes, hits in candidate_entry_pairs(*np.array(entries).T, threshold)
        for pair in zip(hits, probes)
    ]
    assert sorted(actual_pairs) == [
        (a, b)
        for a, b in combinations(range(300), 2)
        if passes_filters(entries[b], entries[a])
    ]


def test_pivot_based_intersection_sizes_are_exact():
    rng = np.random.default_rng(7)
    sets = [
        np.flatnonzero(rng.random(6000) < density)
        for density in rng.uniform(0.3, 0.9, 12)
    ]
    left, right = (
        next(split_into_bundles(np.arange(6), np.ones(6, int), members, Fraction(1)))[1]
        for members in (sets[:6], sets[6:])
    )
    assert intersection_sizes(left, right).tolist() == [
        [len(np.intersect1d(a, b)) for b in sets[6:]] for a in sets[:6]
    ]
