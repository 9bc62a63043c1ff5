"""Shuffle and per-task memory costs of batch jobs with broadcast joins disabled. All test data is synthetic."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal, query_definition, to_sorted_rows
from tests.shops import write_shop
from tillwatch.catalog import BOUNDED_JOBS
from tillwatch.operators import day_parts, graph, joins, orders
from tillwatch.plans.products.centrality import count_cart_transitions
from tillwatch.session import configured

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plans(spark, messy_shop, monkeypatch) -> Iterator[Callable[[str], str]]:
    """Yield a function that returns the physical plans of a job's intermediate writes and final result."""
    df_class = type(spark.range(0))
    captured_plans = []
    original_write = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def get_plans(name: str) -> str:
        capture_plan(BOUNDED_JOBS[name](spark, messy_shop))
        return "\n".join(captured_plans)

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture_plan(df)))
    )
    with configured(spark, NO_BROADCASTS):
        yield get_plans


@pytest.mark.parametrize(
    "name",
    [
        "approx_similar_products",
        "products_bought_together",
        "product_families",
    ],
)
def test_pair_counting_avoids_self_join(plans, name):
    plan = plans(name)
    assert "MapInArrow" in plan and not re.search(r"Join \[group#\w+, tile#", plan)


def test_transitions_count_once_per_order_in_short_and_long_carts(spark):
    lines = [
        ("short", position, product)
        for position, product in [(1, "a"), (1, "a"), (2, "b"), (3, "a"), (4, "b")]
    ]
    lines += [
        ("long", position, "abc"[position % 3])
        for position in range(joins.TILE_ROWS + 1)
    ]
    transitions_df = count_cart_transitions(
        spark.createDataFrame(
            lines, "order_id string, cart_position int, product_id string"
        )
    )
    assert to_sorted_rows(transitions_df) == [
        ("a", "b", 2),
        ("b", "a", 1),
        ("b", "c", 1),
        ("c", "a", 1),
    ]


def test_large_graph_centrality_shuffles_packed_scores_instead_of_edges(
    plans, monkeypatch
):
    monkeypatch.setattr(graph, "BROADCAST_NODES", 0)
    plan = plans("product_centrality")
    assert re.search(r"FlatMapCoGroupsInArrow.*\n.*InMemoryTableScan \[tile#", plan)
    assert not re.search(r"hashpartitioning\(to#", plan)


@pytest.mark.parametrize(
    "name",
    [
        "order_value_distribution",
        "daily_reports_backfill",
        "sales_history",
        "daily_revenue",
        "order_integrity_audit",
        "revenue_overcount_audit",
        "listed_lines",
        "sales_trend",
        "buyer_rfm",
        "cohort_revenue",
    ],
)
def test_skew_prone_product_join_stage_avoids_sort_and_aggregation(plans, name):
    plan = plans(name)
    assert re.search(r"ShuffledHashJoin \[product_id#.*BuildRight", plan)
    assert not re.search(r"Aggregate.*\n(.*Project.*\n)*.*Join \[product_id#", plan)


@pytest.mark.parametrize(
    "name",
    [
        "product_abc_classes",
        "reorder_prediction",
        "top_products_by_segment",
    ],
)
def test_narrow_rows_are_shuffled_without_hash_column(plans, name):
    assert "xxhash64" not in plans(name)


def test_fact_table_joins_prices_before_headers(plans):
    assert re.findall(r"Join \[(\w+)#", plans("priced_order_lines")) == [
        "order_id",
        "product_id",
    ]


def test_fact_table_is_written_without_shuffle_after_header_join(plans):
    plan = plans("priced_order_lines")
    assert "Exchange" not in plan.partition("Join [order_id#")[0]
    assert len(re.findall(r"- Exchange ", plan)) == 4


def test_fact_table_splits_only_large_date_partitions_into_balanced_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(day_parts, "PART_ROWS", 400)
    rows_per_day = {"20240301": 10, "20240302": 980, "20240303": 10}
    order_keys = [
        (f"o{i}", day)
        for day, row_count in rows_per_day.items()
        for i in range(row_count)
    ]
    source = write_shop(
        tmp_path,
        order_lines=[(order, "p1", 1, day) for order, day in order_keys],
        order_headers=[(order, "u1", "pc", day) for order, day in order_keys],
        products=[("p1", "Lamp", None, Decimal("2.50"))],
    )
    files = [
        path.removeprefix("file://")
        for path in BOUNDED_JOBS["priced_order_lines"](spark, source).inputFiles()
    ]
    assert [
        sum(f"order_date={day}" in path for path in files) for day in rows_per_day
    ] == [1, 5, 1]
    assert max(pq.read_metadata(path).num_rows for path in files) < 250


@pytest.mark.parametrize(
    ("partitions", "parts"), [("24", [1, 4, 200, 4000]), ("500", [1, 4, 400, 40_000])]
)
def test_fact_partition_count_scales_with_rows_but_defers_buffered_shuffle(
    spark, partitions, parts
):
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert [
            day_parts.choose_partition_count(spark, row_count)
            for row_count in (0, 10**6, 10**8, 10**10)
        ] == parts


@pytest.mark.parametrize("part_rows", [1, 6, 50])
def test_skewed_orders_use_splittable_join_without_losing_rows(
    spark, plans, messy_shop, monkeypatch, part_rows
):
    monkeypatch.setattr(day_parts, "PART_ROWS", part_rows)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(order_id#.*ENSURE_REQUIREMENTS",
                plans("priced_order_lines"),
            )
        )
        == 2
    )
    assert_tables_equal(
        BOUNDED_JOBS["priced_order_lines"](spark, messy_shop),
        query_definition(messy_shop, "priced_order_lines"),
    )


def test_fact_table_fans_out_duplicates_and_drops_null_keys_and_invalid_dates(
    spark, tmp_path
):
    keys = list(
        itertools.product(
            ["", None],
            ["20240301", "00010101", "20240301 ", "+20240301", "20240230", "", None],
        )
    )
    source = write_shop(
        tmp_path,
        order_lines=[
            (order, product, None, day)
            for order, day in keys
            for product in ("", "", None, "unlisted")
        ],
        order_headers=[(order, None, None, day) for order, day in keys] * 2,
        products=[("", None, None, None)] * 2
        + [(None, "Lamp", "home", Decimal("2.50"))],
    )
    fact_counts = Counter(
        to_sorted_rows(BOUNDED_JOBS["priced_order_lines"](spark, source))
    )
    assert fact_counts == {
        (day, "", "", None, None, None, "android", None, None): 8
        for day in (10101, 20240301)
    }


def test_sales_cube_counts_distinct_values_without_window_functions(plans):
    assert not re.search(
        "Window|Cartesian|NestedLoop|Python|InArrow|InPandas", plans("sales_cube")
    )


def test_sales_cube_totals_count_multi_platform_order_once(spark, tmp_path):
    source = write_shop(
        tmp_path,
        order_lines=[("o1", "p1", 1, "20240301")],
        order_headers=[
            ("o1", "u1", client, "20240301") for client in ("pc", "iOS", "iOS")
        ],
        products=[("p1", "Lamp", None, Decimal("2.50"))],
    )
    assert_tables_equal(
        BOUNDED_JOBS["sales_cube"](spark, source),
        query_definition(source, "sales_cube"),
    )


def test_distinct_count_partitions_scale_with_table_size(
    spark, plans, messy_shop, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_ROWS", 1)
    num_partitions = max(
        spark.read.parquet(f"{messy_shop}/order_lines.parquet").count(),
        spark.sparkContext.defaultParallelism,
    )
    assert re.search(
        rf"partial_count.*\n.*hashpartitioning\(order_id#.*, {num_partitions}\)",
        plans("load_daily_tables"),
    )


@pytest.fixture
def shuffles(
    spark, plans, messy_shop, monkeypatch
) -> Callable[[str], dict[str, list[bool]]]:
    """Return a function that reports, by shuffle key, whether each shuffle's partition count scales with table size."""
    tables = ("order_lines", "order_headers", "logins")
    min_row_count = min(
        spark.read.parquet(f"{messy_shop}/{table}.parquet").count() for table in tables
    )
    default_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    monkeypatch.setattr(joins, "TASK_ROWS", min_row_count / (default_partitions + 1))

    def get_shuffles(name: str) -> dict[str, list[bool]]:
        scaled_by_key = defaultdict(list)
        for keys, num_partitions in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plans(name)
        ):
            scaled_by_key[re.sub(r"#\w+", "", keys)].append(
                int(num_partitions) > default_partitions
            )
        return scaled_by_key

    return get_shuffles


def get_order_id_shuffles(scaled_by_key: dict[str, list[bool]]) -> list[bool]:
    return [
        scaled
        for keys, flags in scaled_by_key.items()
        if keys.startswith(("order_id", "known_order_id"))
        for scaled in flags
    ]


def test_backfill_uses_bounded_partitions_for_orders_logins_and_daily_products(
    shuffles,
):
    scaled_by_key = shuffles("daily_reports_backfill")
    assert get_order_id_shuffles(scaled_by_key) == [True, True]
    assert (
        scaled_by_key["login_date, user_name"]
        == scaled_by_key["order_date, product_id"]
        == [True]
    )


def test_sales_history_shuffles_lines_and_headers_once_into_bounded_partitions(
    shuffles,
):
    assert get_order_id_shuffles(shuffles("sales_history")) == [True, True]


def test_baskets_are_stored_by_order_id_in_bounded_partitions(shuffles):
    scaled_by_key = shuffles("products_bought_together")
    assert get_order_id_shuffles(scaled_by_key) == scaled_by_key["order_id"] == [True]


def test_daily_revenue_shuffles_lines_and_headers_once_into_bounded_partitions(
    shuffles,
):
    assert get_order_id_shuffles(shuffles("daily_revenue")) == [True, True]


def test_sales_trend_attributes_and_aggregates_orders_in_same_bounded_partitions(
    shuffles,
):
    assert get_order_id_shuffles(shuffles("sales_trend")) == [True, True]


def test_buyer_rfm_counts_distinct_orders_in_bounded_partitions(shuffles):
    scaled_by_key = shuffles("buyer_rfm")
    assert get_order_id_shuffles(scaled_by_key) == [True, True]
    assert scaled_by_key["user_name, order_id"] == [True]


def test_cohort_revenue_is_aggregated_and_joined_in_bounded_partitions(shuffles):
    scaled_by_key = shuffles("cohort_revenue")
    assert get_order_id_shuffles(scaled_by_key) == [True, True]
    assert (
        scaled_by_key["user_name, day"] == [True]
        and scaled_by_key["user_name"].count(True) == 2
    )


def test_segment_revenue_is_aggregated_and_ranked_in_bounded_partitions(shuffles):
    scaled_by_key = shuffles("top_products_by_segment")
    assert get_order_id_shuffles(scaled_by_key) == [True, True]
    assert scaled_by_key["week, platform, category, product_id"] == [True]


def test_product_families_shuffles_whole_baskets_and_only_in_range_successors(plans):
    plan = plans("product_families")
    assert re.search(r"hashpartitioning\(order_id#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert re.search(r"filter\(followers#.* < end#", plan)


@pytest.mark.parametrize("name", ["sales_history", "daily_order_counts"])
def test_platform_order_counts_avoid_sorting_headers(plans, name):
    assert not re.search(r"SortAggregate\(key=\[order_id#", plans(name))


def test_headers_are_deduplicated_before_sorting_to_select_client(plans):
    assert re.search(
        r"HashAggregate\(keys=\[order_id#\d+, order_date#\d+, client#\d+\]",
        plans("counted_orders"),
    )


def test_order_is_attributed_to_minimum_client_value(spark, tmp_path):
    clients = [None, "", "PC", "android", "iOS", "iOS ", "pc", "web"]
    clients_by_order = {
        f"o{n}": combo
        for n, combo in enumerate(itertools.combinations_with_replacement(clients, 3))
    }
    source = write_shop(
        tmp_path,
        order_lines=[(order, "p1", 1, "20240301") for order in clients_by_order],
        order_headers=[
            (order, "u1", client, "20240301")
            for order, combo in clients_by_order.items()
            for client in combo
        ],
        products=[("p1", "Lamp", None, Decimal("2.50"))],
    )
    for name in ("sales_history", "counted_orders"):
        assert_tables_equal(
            BOUNDED_JOBS[name](spark, source), query_definition(source, name)
        )


@pytest.mark.parametrize("name", ["daily_revenue", "sales_history"])
def test_order_values_are_hash_joined_to_headers_without_sorting(plans, name):
    plan = plans(name)
    assert (
        re.search(r"ShuffledHashJoin \[order_id#.*BuildRight", plan)
        and "Sort [order_id#" not in plan
    )


def test_product_families_shuffles_numeric_basket_ids_and_reuses_stored_sizes(plans):
    plan = plans("product_families")
    assert re.search(r"ReadSchema: struct<group:bigint,item:string,size:bigint>", plan)
    assert "group:string" not in plan and not re.search(
        r"keys=\[group#\w+\], functions=\[partial_count", plan
    )


def test_baskets_have_unique_ids_and_deduplicated_products(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 40)
    baskets = {
        f"o{n}": [f"p{product}" for product in range(n % 7 + 1)] for n in range(60)
    }
    lines = [
        (order, product)
        for order, products in baskets.items()
        for product in [*products, *products, None]
    ]
    lines = spark.createDataFrame(
        [*lines, (None, "p0"), ("empty", None)], "order_id string, product_id string"
    )
    actual = defaultdict(list)
    for basket_id, product, size in to_sorted_rows(orders.numbered_baskets(lines)):
        actual[basket_id].append((product, size))
    assert sorted(actual.values()) == sorted(
        [(product, len(products)) for product in products]
        for products in baskets.values()
    )
