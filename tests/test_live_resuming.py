"""Tests that streaming output is independent of batch boundaries, message order, restarts and compaction."""

import datetime as dt
import random
from pathlib import Path

import pytest

from tests.comparison import assert_tables_equal, query_definition, to_sorted_rows
from tests.live import make_drain_settings, delete_last_commit
from tests.shops import (
    add_rows,
    login_line,
    make_message,
    generate_edge_case_tables,
    write_shop,
)
from tillwatch.catalog import LIVE_JOBS, LIVE_TABLES
from tillwatch.streaming.accounts.active_users import latest_dau
from tillwatch.streaming.accounts.bounded_users import bounded_dau
from tillwatch.streaming.compaction import compact_closed_days
from tillwatch.streaming.feeds import ingest
from tillwatch.streaming.feeds.outages import feed_outages
from tillwatch.streaming.hosts.monitor import host_status, published_means
from tillwatch.streaming.orders.best_sellers import latest_podiums
from tillwatch.streaming.recount import recount_days
from tillwatch.streaming.runner import run


def table(name):
    return (
        lambda spark, target: LIVE_TABLES[name]
        .read(spark, target)
        .drop(LIVE_TABLES[name].period)
    )


# Maps each job name to its output reader and the name of its reference query.
CASES = {
    "order_totals": (table("today_order_count"), "live_order_totals"),
    "top_products": (latest_podiums, "live_top_products"),
    "dau": (latest_dau, "live_dau"),
    "registrations": (table("today_reg"), "live_registrations"),
    "host_monitor": (published_means, "live_host_monitor"),
    "sales_today": (table("sales_today"), "live_sales_today"),
    "sales_by_category": (table("category_sales"), "live_sales_by_category"),
    "product_sales": (table("product_sales"), "live_product_sales"),
    "trending_products": (table("trending_products"), "live_trending_products"),
    "order_baskets": (table("order_baskets"), "live_order_baskets"),
    "market_dau": (table("market_dau"), "live_dau_local_midnight"),
    "dau_by_log_time": (table("log_time_dau"), "live_dau_by_log_time"),
    "estimated_dau": (table("estimated_dau"), "exact_platform_dau"),
    "signup_activation": (table("signup_activations"), "live_signup_activation"),
    "login_sessions": (table("login_sessions"), "live_login_sessions"),
    "failed_login_alerts": (table("failed_login_alerts"), "live_failed_login_alerts"),
    "host_status": (host_status, "live_host_status"),
    "overload_alerts": (table("overload_alerts"), "live_host_overload_alerts"),
    "host_silences": (table("host_silences"), "live_host_silences"),
    "login_partition_activity": (
        table("partition_activity/login"),
        "live_partition_activity",
    ),
    "feed_outages": (feed_outages, "live_feed_outages"),
    "order_ingest": (ingest.landed_orders, "ingest_order_messages"),
    "login_ingest": (ingest.landed_logins, "ingest_login_messages"),
    "registration_ingest": (
        ingest.landed_registrations,
        "ingest_registration_messages",
    ),
    "host_ingest": (ingest.landed_host_lines, "ingest_host_messages"),
}
NUM_DELIVERIES = 4


@pytest.fixture(scope="module", autouse=True)
def frequent_folding():
    """Lower the compaction threshold so that even a few batches compact the periods they read back."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillwatch.sinks.live_tables.FOLD_AFTER", 2)
        yield


def split_into_deliveries(messages):
    """Split messages into deliveries by timestamp, randomly reassigning about a third to simulate out-of-order data."""
    rng = random.Random(3)
    deliveries = [[] for _ in range(NUM_DELIVERIES)]
    for index, message in enumerate(sorted(messages, key=lambda message: message[3])):
        delivery_index = index * NUM_DELIVERIES // len(messages)
        deliveries[
            rng.randrange(NUM_DELIVERIES) if rng.random() < 1 / 3 else delivery_index
        ].append(message)
    return deliveries


def check_interrupted_run(spark, folder: Path, job: str) -> None:
    tables = generate_edge_case_tables()
    deliveries_by_feed = {
        name: split_into_deliveries(tables.pop(name))
        for name in list(tables)
        if name.endswith("_messages")
    }
    source = write_shop(folder / "shop", **tables)
    settings = make_drain_settings(source, folder)

    for delivery_index in range(NUM_DELIVERIES):
        for name, deliveries in deliveries_by_feed.items():
            add_rows(source, name, deliveries[delivery_index])
        run(spark, settings, LIVE_JOBS[job])
        if delivery_index == 1:
            delete_last_commit(settings, job)
            compact_closed_days(
                spark, dt.date(2024, 3, 14), settings.target, LIVE_TABLES.values()
            )

    read_output, query_name = CASES[job]
    expected = query_definition(source, query_name)
    assert expected.num_rows > 0
    assert_tables_equal(read_output(spark, settings.target), expected)


def test_days_close_by_offset_regardless_of_batch_boundaries(spark, tmp_path):
    rng = random.Random(5)
    delayed_messages = sorted(
        generate_edge_case_tables()["login_messages"],
        key=lambda row: row[3] + dt.timedelta(hours=rng.paretovariate(1)),
    )
    # Each offset appears in three partitions, and batch boundaries split messages with the same offset.
    messages = [
        ("a", index % 3, index // 3, *row[3:])
        for index, row in enumerate(delayed_messages)
    ]
    source = write_shop(tmp_path / "shop")
    settings = make_drain_settings(source, tmp_path)
    for start in range(0, len(messages), 250):
        add_rows(source, "login_messages", reversed(messages[start : start + 250]))
        run(spark, settings, LIVE_JOBS["bounded_dau"])
        delete_last_commit(settings, "bounded_dau")

    expected = query_definition(source, "live_dau_bounded_state")
    assert_tables_equal(bounded_dau(spark, settings.target), expected)
    assert to_sorted_rows(latest_dau(spark, settings.target)) == [
        row[:2] for row in to_sorted_rows(expected) if row[1]
    ]
    late_logins_df = LIVE_TABLES["logins_after_closing"].read(spark, settings.target)
    assert late_logins_df.count() == sum(expected["late_logins"].to_pylist()) > 0


@pytest.mark.parametrize(
    "job", ["order_totals", "top_products", "dau", "market_dau", "trending_products"]
)
def test_recount_restores_records_dropped_by_watermark(
    spark, concurrently, tmp_path, job
):
    concurrently(lambda job: check_recount(spark, tmp_path / job, job))


def check_recount(spark, folder: Path, job: str) -> None:
    source = write_shop(folder / "shop", **generate_edge_case_tables())
    settings = make_drain_settings(source, folder, lateness=dt.timedelta(hours=1))
    run(spark, settings, LIVE_JOBS[job])
    add_rows(
        source,
        "order_messages",
        [make_message("10 12:00", "late,p1,1") for _ in range(200)],
    )
    add_rows(source, "login_messages", [make_message("10 12:00", login_line("late"))])
    assert run(spark, settings, LIVE_JOBS[job])["too_late"] > 0

    read_output, query_name = CASES[job]
    assert to_sorted_rows(read_output(spark, settings.target)) != to_sorted_rows(
        query_definition(source, query_name)
    )
    for _ in range(2):
        recount_days(
            spark,
            settings,
            *[dt.date(2024, 3, 10)] * 2,
            LIVE_TABLES.values(),
            LIVE_JOBS[job]
        )
        assert_tables_equal(
            read_output(spark, settings.target), query_definition(source, query_name)
        )
