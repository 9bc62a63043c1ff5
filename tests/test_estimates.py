"""Check that approximate jobs stay within their documented error bounds."""

import bisect
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, query_definition, to_sorted_rows
from tests.live import LiveJobHarness, delete_last_commit
from tests.shops import make_message
from tillwatch.functions.shop import user_sketch
from tillwatch.plans.hosts.leaks import host_memory_leaks
from tillwatch.plans.hosts.statistics import approx_host_percentiles
from tillwatch.plans.users.sketches import approx_period_active_users
from tillwatch.streaming.accounts.active_users import approx_live_dau


@pytest.mark.parametrize("shop", ["medium_shop", "messy_shop"])
@pytest.mark.parametrize(
    ("job", "truth"),
    [
        (approx_live_dau, "exact_platform_dau"),
        (approx_period_active_users, "exact_period_active_users"),
    ],
)
def test_active_user_estimates_are_within_tolerance(spark, request, shop, job, truth):
    source = request.getfixturevalue(shop)
    estimated_rows = to_sorted_rows(job(spark, source))
    exact_rows = to_sorted_rows(query_definition(source, truth))
    for (*actual_keys, estimate), (*expected_keys, exact_count) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert actual_keys == expected_keys
        assert estimate == pytest.approx(exact_count, rel=0.03)


def test_hll_sketch_of_million_users_is_small_and_accurate(spark):
    users_df = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("user_name")
    )
    size_bytes, estimate = users_df.agg(
        F.length(user_sketch()), F.hll_sketch_estimate(user_sketch())
    ).first()
    assert size_bytes < 20_000
    assert estimate == pytest.approx(1_000_000, rel=0.03)


@pytest.mark.parametrize("shop", ["medium_shop", "messy_shop"])
def test_percentiles_are_within_rank_error_bound(spark, request, shop):
    source = request.getfixturevalue(shop)
    readings = defaultdict(list)
    for row in query_definition(source, "host_readings").to_pylist():
        readings[int(f"{row['ts']:%Y%m%d}"), row["gauge"]].append(row["reading"])
    actual = to_sorted_rows(approx_host_percentiles(spark, source))
    assert [row[:3] for row in actual] == sorted(
        (*series_key, len(values)) for series_key, values in readings.items()
    )
    for day, gauge, count, *estimates in actual:
        values = sorted(readings[day, gauge])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                bisect.bisect_left(values, estimate) <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect.bisect_right(values, estimate) >= (quantile - 0.002) * count - 1
            )


def test_heavy_hitter_products_are_detected_with_few_counters(spark, tmp_path):
    rng = random.Random(5)
    job = LiveJobHarness(spark, tmp_path, "notable_products")
    exact_counts = Counter()
    # "sleeper" is pruned twice as infrequent before becoming a heavy hitter; "fader" qualifies only at first.
    for batch_id, injected_counts in enumerate(
        [{"sleeper": 4, "fader": 40}, {"sleeper": 4}, {"sleeper": 70}]
    ):
        sold_products = [
            *Counter(injected_counts).elements(),
            *["steady"] * 100,
            *(f"p{rng.randrange(9000)}" for _ in range(5000)),
        ]
        exact_counts.update(sold_products)
        job.deliver(
            "order",
            *(make_message("13 10:00", f"o1,{product}") for product in sold_products),
        )
        if batch_id == 0:
            delete_last_commit(job.settings, "notable_products")

    actual = job.rows("notable_products", "product_id", "sells", "day_sells")
    assert [product for product, _, _ in actual] == ["sleeper", "steady"]
    for product, estimated_count, daily_total in actual:
        assert daily_total == exact_counts.total()
        assert 0 <= exact_counts[product] - estimated_count <= daily_total / 1000
    assert len(job.rows("sales_counters")) < len(exact_counts) / 100


@pytest.mark.parametrize("slopes_at_once", [4, 200])
def test_median_slope_is_exact_with_bracketing(spark, medium_shop, slopes_at_once):
    assert_tables_equal(
        host_memory_leaks(spark, medium_shop, slopes_at_once),
        query_definition(medium_shop, "host_memory_leaks"),
    )
