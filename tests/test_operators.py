"""Tests for the general-purpose operators, checked against brute-force results."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.shops import at, write_shop
from tillwatch.functions.dates import utc_day_key
from tillwatch.operators import graph
from tillwatch.operators.closing import (
    compute_closing_offsets,
    day_watermarks,
    with_late_flag,
)
from tillwatch.operators.joins import tiled_skew_join, join_static, lookup_join
from tillwatch.operators.running import (
    distribution,
    with_range_blocks,
    percentile,
    running_maxima,
    running_sums,
)
from tillwatch.operators.windows import deduplicate_map_side
from tillwatch.session import configured
from tillwatch.sources.warehouse import read_feed

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


@pytest.mark.parametrize(
    ("operator", "combine"), [(running_sums, sum), (running_maxima, max)]
)
def test_running_aggregates_span_blocks_and_include_ties(spark, operator, combine):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.randrange(60),
            rng.randrange(-9, 99),
        )
        for _ in range(300)
    ]
    with configured(spark, MULTI_PARTITION_CONF):
        blocked_df = with_range_blocks(
            make_df(spark, "key at value", rows), ["key", "at"]
        )
    assert (
        blocked_df.filter(F.col("key") == "hot").select("block").distinct().count() > 2
    )

    def brute_force_aggregate(key, upper_bound):
        return combine(
            value for row_key, at, value in rows if row_key == key and at <= upper_bound
        )

    result_df = operator(blocked_df, ["key"], ["at"], "value").select(
        "key", "at", "value_so_far", "value_overall"
    )
    assert Counter(to_sorted_rows(result_df)) == Counter(
        (key, at, brute_force_aggregate(key, at), brute_force_aggregate(key, 60))
        for key, at, _ in rows
    )


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randrange(500) for _ in range(1000)],
        "one": [5],
        None: list(range(1, 101)),
    }
    df = make_df(
        spark,
        "key value",
        [(key, value) for key, values in groups.items() for value in values],
    )
    with configured(spark, MULTI_PARTITION_CONF):
        result_df = (
            distribution(df, ["key"], "value")
            .groupBy("key")
            .agg(F.array(*(percentile("value", p) for p in (7, 50, 99))))
        )
    expected = {
        key: [sorted(values)[-(-len(values) * p // 100) - 1] for p in (7, 50, 99)]
        for key, values in groups.items()
    }
    assert dict(result_df.collect()) == expected


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark):
    facts_df = spark.range(0, 60_000, numPartitions=6).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    )
    summary_df = spark.range(9000).groupBy((F.col("id") % 5000).alias("key")).count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    def uses_skew_join(joined_df) -> bool:
        total_df = joined_df.agg(F.sum(F.col("id") * F.col("count")))
        total_df.collect()
        return "skew=true" in total_df._jdf.queryExecution().executedPlan().toString()

    with configured(spark, skew_conf):
        assert uses_skew_join(lookup_join(facts_df, summary_df, ["key"]))
        assert not uses_skew_join(facts_df.join(summary_df, "key"))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_tiled_and_salted_joins_match_plain_join(spark):
    left_df = make_df(spark, "key a", [(n % 2 or n, n) for n in range(40)]).repartition(
        5
    )
    right_df = make_df(spark, "key b", [(n % 2 or n, n) for n in range(30)])
    assert to_sorted_rows(
        tiled_skew_join(left_df, right_df, ["key"], tile=3)
    ) == to_sorted_rows(left_df.join(right_df, "key"))
    salted_df = join_static(left_df, right_df, ["key"], "left", broadcast_bytes=10)
    assert to_sorted_rows(salted_df) == to_sorted_rows(
        left_df.join(right_df, "key", "left")
    )


def test_with_late_flag_scans_feed_once_without_shuffle(spark, tmp_path):
    # Covers a duplicated late message, one that shares the closing offset, a null offset and a null timestamp.
    records = [
        (1, "12 09:00"),
        (2, "13 00:10"),
        (2, "12 10:00"),
        (3, "12 11:00"),
        (3, "12 11:00"),
        (None, "12 12:00"),
    ]
    feed = [
        ("a", 0, offset, time and at(time), None, None)
        for offset, time in [*records, (4, None)]
    ]
    messages_df = read_feed(
        spark, write_shop(tmp_path, order_messages=feed), "order"
    ).withColumn("day", utc_day_key("ts"))
    flagged_df = with_late_flag(
        messages_df,
        compute_closing_offsets(
            day_watermarks(messages_df, dt.timedelta(minutes=10)),
            messages_df.select("day"),
        ),
    )
    expected = [(1, False), (2, False), (2, False), (3, True), (3, True), (None, False)]
    assert to_sorted_rows(flagged_df.select("msg_offset", "is_late")) == expected
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum("FileScan" in line and "msg_offset" in line for line in plan.splitlines())
        == 1
    )
    assert "hashpartitioning" not in plan


def test_map_side_deduplication_keeps_one_row_per_key_per_task(spark):
    df = spark.range(0, 4000, numPartitions=4).select(
        F.struct(F.lit(1)).alias("window"), (F.col("id") % 2).alias("user")
    )
    assert deduplicate_map_side(df, ["window", "user"]).count() == 8


def test_map_side_deduplication_sums_measures_across_duplicates(spark):
    price = Decimal("9999999999999999.99")
    sales = [("hot", 1, price)] * 3 + [
        ("hot", 2, None),
        (None, 1, None),
        (None, 1, None),
        ("", 1, -price),
    ]
    df = spark.createDataFrame(
        sales, "order string, units long, price decimal(28, 2)"
    ).coalesce(1)
    deduplicated_df = deduplicate_map_side(df, ["order"], ["units", "price"])
    assert to_sorted_rows(deduplicated_df) == [
        ("", 1, -price),
        ("hot", 5, 3 * price),
        (None, 2, None),
    ]


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 300)
    chain = nodes[:250]
    star = nodes[250:290]
    clique = nodes[290:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.permutations(clique, 2),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    )
    assert (
        to_sorted_rows(graph.connected_components(make_df(spark, "a b", edges)))
        == expected
    )


@pytest.mark.parametrize("broadcast_nodes", [100, 0])
def test_page_rank_matches_exact_solution(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(graph, "BROADCAST_NODES", broadcast_nodes)
    # Node 3 is a dangling node, 4 and 5 form a rank sink, and 6 is isolated.
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 1),
        (2, 0, 2),
        (2, 3, 5),
        (2, 4, 1),
        (4, 5, 1),
        (5, 4, 1),
    ]
    weights, damping = np.zeros((7, 7)), 0.5
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(7) - damping * transition_matrix.T, np.full(7, (1 - damping) / 7)
    )

    scores_df = graph.page_rank(
        spark.range(7).toDF("node"),
        make_df(spark, "source target weight", edges),
        damping,
        1e-7,
    )
    assert [score for _, score in to_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-6
    )
