"""Tests for product analyses that have no SQL definition, checked against brute-force results."""

import itertools
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.comparison import query_definition, query, to_sorted_rows
from tests.shops import write_shop
from tillwatch.operators import itemsets
from tillwatch.plans.products.affinity import frequent_baskets, products_bought_together
from tillwatch.plans.products.centrality import product_centrality


def find_frequent_itemsets(
    orders_by_product: dict[str, set], min_support: int
) -> dict[tuple, int]:
    """Return support counts for frequent itemsets of two or more products, by level-wise order set intersection."""
    level, support_counts = {
        (product,): orders
        for product, orders in orders_by_product.items()
        if len(orders) >= min_support
    }, {}
    while level:
        candidates = {
            (*itemset, product): orders & orders_by_product[product]
            for itemset, orders in level.items()
            for product in orders_by_product
            if product > itemset[-1]
        }
        level = {
            products: orders
            for products, orders in candidates.items()
            if len(orders) >= min_support
        }
        support_counts |= {products: len(orders) for products, orders in level.items()}
    return support_counts


@pytest.mark.parametrize(
    ("shop", "min_baskets", "min_share"),
    [("small_shop", 10, "0"), ("small_shop", 2, "0.005"), ("messy_shop", 3, "0")],
)
def test_frequent_baskets(spark, request, shop, min_baskets, min_share):
    source = request.getfixturevalue(shop)
    orders_by_product = defaultdict(set)
    for order, product in to_sorted_rows(query_definition(source, "basket_contents")):
        orders_by_product[product].add(order)
    basket_count = len(set().union(*orders_by_product.values()))
    expected = find_frequent_itemsets(
        orders_by_product, max(min_baskets, Fraction(min_share) * basket_count)
    )
    assert max(map(len, expected)) > 2
    assert to_sorted_rows(
        frequent_baskets(spark, source, min_baskets, Fraction(min_share))
    ) == sorted(
        (list(products), len(products), count, count / basket_count)
        for products, count in expected.items()
    )


def test_join_path_for_long_baskets_returns_same_itemsets(spark, messy_shop):
    baskets_df = spark.createDataFrame(
        query_definition(messy_shop, "basket_contents")
    ).toDF("group", "item")
    assert to_sorted_rows(
        itemsets.frequent_sets(baskets_df, 4, short_tail=2)
    ) == to_sorted_rows(itemsets.frequent_sets(baskets_df, 4))


def test_basket_with_all_products_counts_towards_every_itemset(spark, tmp_path):
    pairs = [(f"a{n}", f"b{n}") for n in range(1500)]
    lines = [
        (f"{pair}-{copy}", product, 1, None)
        for pair in pairs
        for copy in range(9)
        for product in pair
    ]
    lines += [("everything", product, 1, None) for pair in pairs for product in pair]
    result_df = frequent_baskets(spark, write_shop(tmp_path, order_lines=lines))
    assert to_sorted_rows(result_df.select("product_ids", "baskets")) == sorted(
        (list(pair), 10) for pair in pairs
    )


@pytest.mark.parametrize("shop", ["small_shop", "messy_shop"])
def test_product_centrality(spark, request, shop):
    source = request.getfixturevalue(shop)
    carts = defaultdict(set)
    lines = query(source, "SELECT order_id, cart_position, product_id FROM order_lines")
    for order, position, product in to_sorted_rows(lines):
        if None not in (order, position, product):
            carts[order].add((position, product))
    transition_counts = Counter()
    for cart in carts.values():
        transition_counts.update(
            {
                (a, b)
                for (pos_a, a), (pos_b, b) in itertools.permutations(cart, 2)
                if pos_b == pos_a + 1 and a != b
            }
        )

    products = sorted({product for cart in carts.values() for _, product in cart})
    weights = np.array(
        [[transition_counts[a, b] for b in products] for a in products], dtype=float
    )
    in_degrees = (weights > 0).sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    coefficient_matrix = (
        np.eye(len(products)) - 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    expected_scores = np.linalg.solve(
        coefficient_matrix, np.full(len(products), 0.15 / len(products))
    )

    actual = to_sorted_rows(product_centrality(spark, source))
    assert [row[:2] for row in actual] == list(zip(products, in_degrees))
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=1e-6)
