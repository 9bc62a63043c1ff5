"""Tests minimax sharding against a dynamic programming reference."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    in_order,
    edge_case_documents,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.queries import shard_manifest
from tillwatch.llm.sharding import minimax_cuts, shard_documents, write_shards


def optimal_max_shard_size(sizes: list[int], shards: int) -> int:
    prefix_sums = best = np.array([0, *accumulate(sizes)])
    for _ in range(shards - 1):
        best = np.array(
            [
                np.maximum(best[: end + 1], total - prefix_sums[: end + 1]).min()
                for end, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_well_sharded(assignments: list[tuple], shards: int) -> None:
    """Check (shard, slot, text) rows for contiguous numbering, co-located duplicates and optimal max shard size."""
    slots_by_shard = defaultdict(list)
    shard_sizes = defaultdict(int)
    group_sizes = defaultdict(int)
    shards_by_text = defaultdict(set)
    for shard, slot, text in sorted(assignments):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += len((text or "").encode()) + 8
        group_sizes[text or ""] += len((text or "").encode()) + 8
        shards_by_text[text or ""].add(shard)
    assert list(slots_by_shard) == list(range(min(shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), shards
    )


def test_shards_sample_corpus_optimally_and_preserves_order(spark, medium_shop):
    texts = dict(stored(medium_shop, "documents", "doc_id", "text"))
    manifest_df = shard_manifest(spark, medium_shop)
    assert collect_sorted(manifest_df.drop("shard", "slot")) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assignments = sorted(
        (row.shard, row.slot, texts[row.doc_id]) for row in manifest_df.collect()
    )
    assert_well_sharded(assignments, 24)
    assert list(dict.fromkeys(text for *_, text in assignments)) == list(
        dict.fromkeys(texts.values())
    )


@pytest.mark.parametrize("seed, shards", [(0, 1), (1, 5), (2, 24), (3, 60), (4, 9)])
def test_cuts_are_optimal_with_few_candidate_boundaries(spark, seed, shards):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.7 + seed / 2)) for _ in range(700)]
    groups_df = table(
        spark,
        zip(range(700), sizes, accumulate(sizes, initial=0)),
        "rank long, size long, offset long",
    )
    shard_sizes = [
        sum(sizes[start:end])
        for start, end in pairwise([*minimax_cuts(groups_df, shards, zoom=2), 700])
    ]
    assert (
        len(shard_sizes) == shards
        and min(shard_sizes) > 0
        and sum(shard_sizes) == sum(sizes)
    )
    assert max(shard_sizes) == optimal_max_shard_size(sizes, shards)


def test_skewed_group_gets_own_shard_and_other_shards_are_balanced(spark):
    docs = [(n, "hot" if n % 3 == 0 else f"{n:03}") for n in range(900)]
    counts = collect_sorted(
        shard_documents(table(spark, docs), 7).groupBy("shard").count()
    )
    assert counts == [(0, 300), *((shard, 100) for shard in range(1, 7))]


@pytest.mark.parametrize("shards", [3, 24])
def test_writes_edge_case_documents_with_all_columns(spark, tmp_path, shards):
    write_shards(
        with_conflicting_columns(table(spark, edge_case_documents())),
        shards,
        str(tmp_path / "shards"),
    )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(output_df.drop("shard", "slot")) == in_order(
        (*row, *CONFLICTING_COLUMNS) for row in edge_case_documents()
    )
    assert_well_sharded(
        collect_sorted(output_df.select("shard", "slot", "text")), shards
    )


def test_empty_input_produces_no_shards(spark):
    assert collect_sorted(shard_documents(table(spark, []), 4)) == []
