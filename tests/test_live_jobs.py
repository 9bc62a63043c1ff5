"""Tests for streaming job behavior across micro-batches."""

import datetime as dt
import json
import time
from dataclasses import replace
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from tests.comparison import assert_tables_equal, query_definition, to_sorted_rows
from tests.live import LiveJobHarness, make_drain_settings, delete_last_commit
from tests.shops import (
    add_rows,
    at,
    cpu_line,
    login_line,
    make_message,
    signup_line,
    write_shop,
)
from tillwatch.catalog import LIVE_JOBS, LIVE_TABLES
from tillwatch.operators.joins import join_static
from tillwatch.plans.views.events import delivery_history
from tillwatch.sources.feeds import Subscription
from tillwatch.streaming.accounts.active_users import latest_dau, live_dau
from tillwatch.streaming.dashboard import (
    dashboard_documents,
    run_dashboard_by_wall_clock,
)
from tillwatch.streaming.feeds.outages import feed_outages
from tillwatch.streaming.orders.best_sellers import latest_podiums
from tillwatch.streaming.orders.totals import (
    ORDER_TOTALS,
    live_order_totals,
    live_sales_today,
    start_order_totals,
)
from tillwatch.streaming.runner import replay, run

PRICES = {
    "products": [
        ("p1", None, None, Decimal(10)),
        ("p2", None, None, Decimal("2.5")),
        ("p3", None, None, Decimal(4)),
    ]
}
TEN_MINUTES = dt.timedelta(minutes=10)


def orders(time: str, *values: str | None, **message_kwargs) -> list[tuple]:
    return [make_message(time, value, **message_kwargs) for value in values]


def login(time: str, user: str = "u1", **line_kwargs) -> tuple:
    return make_message(time, login_line(user, **line_kwargs))


@pytest.mark.parametrize(
    "arguments",
    [
        ("", "a", "me", "latest"),
        ("in", "", "me", "latest"),
        ("in", "a", "", "latest"),
        ("in", "a", "me", None),
    ]
    + [("in", "a", "../me", "latest"), ("in", "a", "me", "middle")],
)
def test_subscription_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Subscription(*arguments)


def test_counts_malformed_messages_and_ignores_unsubscribed_topics(
    spark, tmp_path, caplog
):
    messages = orders("13 10:00", "o1,p1,1", "o1,p2,2", "o2,p1,", None) + orders(
        "13 10:00", "o3,p1,1", topic="other"
    )
    settings = make_drain_settings(
        write_shop(tmp_path / "shop", order_messages=messages, **PRICES),
        tmp_path,
        topics="a,b",
    )
    assert run(spark, settings, start_order_totals) == {
        "messages": 4,
        "malformed": 2,
        "too_late": 0,
    }
    assert "2 were malformed" in caplog.text
    [path] = Path(settings.target).glob("today_order_count/day=20240313/*/*.json")
    expected = {
        "time": 20240313100000,
        "order_date": 20240313,
        "order_count": 1,
        "money_sum": 12.5,
    }
    assert json.loads(path.read_text()) == expected

    with pytest.raises(ValueError, match="belongs to the consumer"):
        start_order_totals(
            spark,
            replace(
                settings, subscription=replace(settings.subscription, consumer="second")
            ),
        )


def test_consumer_starting_at_latest_skips_only_backlog(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "product_sales", start="latest")
    job.deliver("order", *orders("13 10:00", "o1,old"))
    job.deliver(
        "order", *orders("13 09:00", "o2,new"), *orders("13 09:00", "o3,new", part=5)
    )
    assert job.rows("product_sales") == [(20240313, "new", 2)]


def test_running_job_keeps_initial_price_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwatch.streaming.orders.totals.ORDER_INTERVAL", 1)
    source = write_shop(tmp_path / "shop", **PRICES)
    settings = replace(make_drain_settings(source, tmp_path), drain=False)
    query = start_order_totals(spark, settings)
    try:
        spark.createDataFrame(
            [("p1", 99)], "productid string, price int"
        ).write.parquet(f"{source}/products.parquet", "overwrite")
        add_rows(source, "order_messages", orders("13 10:00", "o1,p1,1"))
        deadline = time.monotonic() + 120
        while (
            not any(progress.numInputRows for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert to_sorted_rows(
        ORDER_TOTALS.read(spark, settings.target).select("money_sum")
    ) == [(10,)]


def test_resumed_job_keeps_price_snapshot_until_refresh_is_requested(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "order_totals", PRICES)
    job.deliver("order", *orders("13 10:00", "o1,p1,1"))
    add_rows(job.source, "products", [("p1", None, None, Decimal(89))])
    delete_last_commit(job.settings, "order_totals")
    refresh_settings = replace(job.settings, refresh_prices=True)
    with pytest.raises(ValueError, match="must first replay"):
        start_order_totals(spark, refresh_settings)
    job.deliver("order", *orders("13 10:01", "o2,p1,1"))
    job.deliver("order")
    job.settings = refresh_settings
    job.deliver("order", *orders("13 10:02", "o3,p1,1"))
    assert [
        revenue for _, revenue in job.rows("today_order_count", "time", "money_sum")
    ] == [10, 10, 99]


@pytest.mark.parametrize("job", [live_order_totals, live_sales_today])
def test_results_match_when_price_table_exceeds_broadcast_threshold(
    spark, messy_shop, monkeypatch, job
):
    monkeypatch.setattr(
        "tillwatch.streaming.runner.join_static",
        partial(join_static, broadcast_bytes=0),
    )
    assert_tables_equal(
        job(spark, messy_shop), query_definition(messy_shop, job.__name__)
    )


def test_login_for_evicted_log_date_is_reported_and_not_counted_as_missed(
    spark, tmp_path
):
    job = LiveJobHarness(
        spark, tmp_path, "dau_by_log_time", lateness=dt.timedelta(hours=1)
    )
    job.deliver(
        "login", login("10 08:00", "a", day="2024-03-10"), login("13 08:00", "b")
    )
    messages = [
        login("13 09:00", "a", day="2024-03-10"),
        login("13 09:00", "c", day="9999-12-31"),
        login("13 09:00", "d"),
    ]
    add_rows(job.source, "login_messages", messages)
    metrics = run(spark, job.settings, LIVE_JOBS["dau_by_log_time"])
    assert metrics["too_late"] > 0 and metrics["too_early"] == 1
    job.deliver("login", login("14 00:30", "b"), login("14 00:30", "e"))
    assert job.rows("log_time_dau") == [(20240310, 1, 0, 0), (20240313, 2, 2, 1)]


def test_reports_60k_partitions_without_keeping_state_for_empty_ones(spark, tmp_path):
    tables = {
        "topic_partitions": [
            ("a", partition_id, "login") for partition_id in range(60_000)
        ]
    }
    job = LiveJobHarness(spark, tmp_path, "login_partition_activity", tables)
    job.deliver("login", make_message("13 10:00:01", None, part=5))
    job.deliver("login", make_message("13 10:00:02", None, part=7))
    stored_df = LIVE_TABLES["partition_activity/login"].read(spark, job.settings.target)
    for activity_df in (stored_df, delivery_history(spark, job.source)):
        assert to_sorted_rows(activity_df.groupBy("is_empty").count()) == [
            (False, 2),
            (True, 59_998),
        ]
    assert job.progress[-1].stateOperators[0].numRowsTotal == 3


def test_outage_extends_counts_blackout_windows_and_closes(spark, tmp_path):
    def make_inbox_message(time: str, feed: str = "host") -> tuple:
        return *make_message("01 00:00", None), feed, at(time)

    job = LiveJobHarness(
        spark, tmp_path, "feed_outages", {"topic_partitions": [("a", 0, "order")]}
    )
    job.deliver(
        "inbox",
        make_inbox_message("13 21:59:59", "order"),
        make_inbox_message("13 22:00:20"),
        make_inbox_message("13 23:59:50"),
    )
    ongoing_outage = ("order", at("13 22:00"), at("14 00:00"), 720, 718, True)
    assert to_sorted_rows(feed_outages(spark, job.settings.target)) == [ongoing_outage]
    job.deliver("inbox", make_inbox_message("14 00:00:35", "order"))
    closed_outage = ("order", at("13 22:00"), at("14 00:00:30"), 723, 721, False)
    assert to_sorted_rows(feed_outages(spark, job.settings.target)) == [closed_outage]


def test_wall_clock_mode_publishes_idle_intervals(spark, tmp_path, monkeypatch):
    for module in (
        "accounts.signups",
        "accounts.active_users",
        "feeds.delivery",
        "feeds.outages",
    ):
        monkeypatch.setattr(f"tillwatch.streaming.{module}.ACCOUNT_INTERVAL", 1)
    monkeypatch.setattr("tillwatch.streaming.orders.best_sellers.ORDER_INTERVAL", 1)
    source = write_shop(
        tmp_path / "shop",
        order_messages=orders("01 10:00", "o1,p1,1"),
        login_messages=[login("01 10:00")],
        registration_messages=[make_message("01 10:00", signup_line("u1"))],
        topic_partitions=[("a", 0, "login")],
    )
    # Use a time zone where it is about noon so the test never crosses midnight.
    noon_utc_offset = f"{12 - dt.datetime.now(dt.UTC).hour:+03}:00"
    settings = replace(
        make_drain_settings(source, tmp_path),
        drain=False,
        wall_clock=True,
        zone=noon_utc_offset,
    )
    job_names = [
        "registrations",
        "dau",
        "top_products",
        "login_partition_activity",
        "feed_outages",
    ]
    queries = [LIVE_JOBS[name](spark, settings) for name in job_names]
    deadline = time.monotonic() + 240
    try:
        for query in queries:
            while len(query.recentProgress) < 3 and time.monotonic() < deadline:
                query.awaitTermination(0.2)
    finally:
        for query in queries:
            query.stop()
    run(spark, replace(settings, drain=True), *(LIVE_JOBS[name] for name in job_names))

    def read_first_batches(table_name: str, metric_expr: str) -> list:
        stored_df = LIVE_TABLES[table_name].read_stored(spark, settings.target)
        return [
            value
            for _, value in sorted(
                stored_df.selectExpr("revision", metric_expr).collect()
            )[:3]
        ]

    assert read_first_batches("today_reg", "regCnt") == [1, 0, 0]
    assert read_first_batches("today_dau", "dau") == [1, 1, 1]
    assert (
        read_first_batches(
            "today_topn_product", "array(first_info.productid, second_info.productid)"
        )
        == [["p1", ""]] * 3
    )
    assert read_first_batches("partition_activity/login", "is_empty") == [
        False,
        True,
        True,
    ]
    [outage] = feed_outages(spark, settings.target).collect()
    assert (
        outage.feed == "login"
        and outage.ongoing
        and outage.blackout_windows == outage.windows >= 2
    )


def test_top_product_without_new_sales_stays_ranked_until_midnight(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "top_products")
    job.deliver("order", *orders("13 23:58", "o1,p1,1", "o1,p1,2", "o2,p2,1,extra"))
    assert to_sorted_rows(latest_podiums(spark, job.settings.target)) == [
        (20240313, "p1", 2, "p2", 1, "", 0)
    ]
    job.deliver(
        "order",
        *orders("13 23:59", "o3,p9,1", "o4,p9,1", "o5,p9,", "o2,p3,2"),
        *orders("14 00:00", "o6,p3,1"),
    )
    assert to_sorted_rows(latest_podiums(spark, job.settings.target)) == [
        (20240313, "p9", 3, "p1", 2, "p2", 1),
        (20240314, "p3", 1, "", 0, "", 0),
    ]
    [path] = Path(job.settings.target).glob("today_topn_product/day=20240314/*/*.json")
    document = json.loads(path.read_text())
    assert document["first_info"] == {"productid": "p3", "sells": "1"}
    published_at = dt.datetime.strptime(f"{document['date']}+0000", "%Y%m%d%H%M%S%z")
    assert abs(dt.datetime.now(dt.UTC) - published_at) < TEN_MINUTES


def test_watermark_keeps_user_state_all_day_then_evicts_it(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "dau", lateness=TEN_MINUTES)
    job.deliver(
        "login", login("13 08:00", "a"), login("13 08:00", "b"), login("13 18:00", "c")
    )
    job.deliver(
        "login",
        login("13 23:59:59", "a"),
        login("14 00:00", "a"),
        login("14 02:00", "b"),
    )
    assert sorted(state.numRowsTotal for state in job.progress[-1].stateOperators) == [
        1,
        2,
    ]

    add_rows(job.source, "login_messages", [login("13 09:00", "z")])
    assert run(spark, job.settings, LIVE_JOBS["dau"])["too_late"] == 1
    assert to_sorted_rows(latest_dau(spark, job.settings.target)) == [
        (20240313, 3),
        (20240314, 2),
    ]


def test_closed_day_keeps_dau_and_evicts_user_state(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "bounded_dau")
    job.deliver(
        "login",
        login("10 08:00", "a"),
        login("11 00:09:59", "a"),
        login("10 09:00", "b"),
    )
    job.deliver(
        "login",
        make_message("11 00:10", "junk"),
        login("10 09:00", "c"),
        login("13 08:00", "a"),
    )
    job.deliver("login", login("10 10:00", "a"))
    daily_counts = job.rows("bounded_dau", "day", "dau", "late_logins")
    assert daily_counts == [(20240310, 2, 2), (20240311, 1, 0), (20240313, 1, 0)]
    assert job.rows("logins_after_closing", "user_name") == [("a",), ("c",)]
    assert job.progress[-1].stateOperators[0].numRowsTotal == 1


STATE_EVICTING_JOBS = {
    **dict.fromkeys(
        [
            "order_totals",
            "sales_today",
            "sales_by_category",
            "top_products",
            "trending_products",
        ],
        "order",
    ),
    **dict.fromkeys(
        [
            "market_dau",
            "estimated_dau",
            "failed_login_alerts",
            "login_partition_activity",
        ],
        "login",
    ),
    **dict.fromkeys(["host_monitor", "overload_alerts"], "host"),
    "registrations": "registration",
    **dict.fromkeys(["dau_by_log_time", "bounded_dau"], "login"),
}


@pytest.mark.parametrize("name", STATE_EVICTING_JOBS)
def test_watermark_bounds_state_size_across_days(spark, concurrently, tmp_path, name):
    def check_state_is_bounded(name):
        job = LiveJobHarness(spark, tmp_path / name, name, PRICES, lateness=TEN_MINUTES)
        feed = STATE_EVICTING_JOBS[name]
        state_sizes = []
        for day in ("12", "16"):
            payloads = {
                "order": "o1,p1,1",
                "registration": signup_line("u1"),
                "host": cpu_line(95),
            }
            job.deliver(
                feed,
                make_message(
                    f"{day} 10:00",
                    payloads.get(feed, login_line("u1", day=f"2024-03-{day}")),
                    "h1",
                ),
            )
            state_sizes.append(
                sum(state.numRowsTotal for state in job.progress[-1].stateOperators)
            )
        assert state_sizes[1] == state_sizes[0] > 0

    concurrently(check_state_is_bounded)


def test_dates_and_timestamps_use_configured_time_zone(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "registrations", zone="Asia/Shanghai")
    job.deliver(
        "registration",
        make_message("13 15:59:59", signup_line("a")),
        make_message("13 16:00", signup_line("b")),
    )
    assert job.rows("today_reg") == [
        (20240313235950, 20240313, 1),
        (20240314000000, 20240314, 1),
    ]


def test_host_monitor_skips_metric_types_without_samples(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "host_monitor")
    job.deliver(
        "host",
        make_message("13 08:00:01", cpu_line(10)),
        make_message("13 08:00:02", cpu_line(30)),
    )
    assert job.rows("realtime_cpu") == [(None, 20240313080000, 20)]
    assert [path.name for path in Path(job.settings.target).glob("realtime_*")] == [
        "realtime_cpu"
    ]


def test_late_order_line_merges_baskets_across_midnight(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "order_baskets")
    job.deliver("order", *orders("13 23:50", "o1,b,1"), *orders("14 00:10", "o1,a,2"))
    assert job.rows("order_baskets", "product_ids") == [("a",), ("b",)]
    job.deliver("order", *orders("14 00:00", "o1,b,1"))
    assert job.rows("order_baskets") == [
        ("o1", at("13 23:50"), at("14 00:10"), 3, 2, "a,b")
    ]


def test_late_logout_splits_multi_day_session(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "login_sessions")
    job.deliver(
        "login",
        *(
            make_message(at("10 00:00") + 3 * TEN_MINUTES * n, login_line("robot"))
            for n in range(200)
        ),
    )
    job.deliver("login", login("14 02:10", "robot", action="logout"))
    assert job.rows("login_sessions") == [
        ("robot", at("10 00:00"), at("14 02:10"), 198, True),
        ("robot", at("14 02:30"), at("14 03:30"), 3, False),
    ]


def test_late_sample_retracts_overload_alert(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "overload_alerts")
    job.deliver(
        "host",
        make_message("13 23:59:50", cpu_line(95), "h1"),
        make_message("13 23:59:55", cpu_line(90), "h1"),
    )
    job.deliver("host", make_message("14 00:00:04", cpu_line(92), "h1"))
    assert job.rows("overload_alerts") == [
        ("h1", "cpuPercent", at("13 23:59:50"), at("14 00:00:05"), 3, 95)
    ]
    job.deliver("host", make_message("13 23:59:56", cpu_line(10), "h1"))
    assert job.rows("overload_alerts") == []


def test_host_reporting_gap_opens_splits_on_late_sample_and_closes(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "host_silences")
    job.deliver(
        "host",
        make_message("13 23:55", cpu_line(1), "quiet"),
        make_message("14 00:05", cpu_line(1), "busy"),
    )
    assert job.rows("host_silences") == [("quiet", at("13 23:55"), None, 600)]
    job.deliver("host", make_message("13 23:58", cpu_line(1), "quiet"))
    assert job.rows("host_silences", "back_at", "silent_seconds") == [
        (at("13 23:58"), 180),
        (None, 420),
    ]
    job.deliver("host", make_message("14 00:05", "malformed", "quiet"))
    job.deliver("host", make_message("14 00:06", cpu_line(1), "quiet"))
    assert job.rows("host_silences", "back_at", "silent_seconds") == [
        (at("13 23:58"), 180),
        (at("14 00:06"), 480),
    ]


def test_late_sales_in_previous_hour_retract_trending_windows(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "trending_products")
    job.deliver("order", *orders("13 10:50", *["o1,p1"] * 5))
    assert len(job.rows("trending_products")) == 4
    job.deliver("order", *orders("13 09:20", *["o2,p1"] * 3))
    assert job.rows("trending_products", "window_start") == [
        (at("13 10:30"),),
        (at("13 10:45"),),
    ]


def test_logins_arriving_after_log_date_closes_are_recorded_as_late(spark, tmp_path):
    job = LiveJobHarness(spark, tmp_path, "late_logins")
    job.deliver(
        "login",
        login("14 00:09:59", "punctual"),
        login("14 00:10", "late"),
        login("14 09:00", day="0000-00-00"),
    )
    assert job.rows("late_logins", "day", "user_name") == [(20240313, "late")]


def test_wall_clock_dashboard_assigns_new_messages_to_current_date(spark, tmp_path):
    source = write_shop(
        tmp_path / "shop", order_messages=orders("01 10:00", "old,p1,1"), **PRICES
    )
    settings = make_drain_settings(source, tmp_path)
    run_dashboard_by_wall_clock(spark, settings)
    add_rows(
        source,
        "order_messages",
        orders("02 10:00", "o1,p1,1") + orders("09 10:00", "o2,p2,1"),
    )
    add_rows(source, "login_messages", [login("03 10:00"), login("04 10:00")])
    add_rows(
        source, "registration_messages", [make_message("05 10:00", signup_line("u1"))]
    )
    add_rows(
        source,
        "host_messages",
        [
            make_message("06 10:00", cpu_line(10), "h1"),
            make_message("07 10:00", cpu_line(30), "h1"),
        ],
    )
    start_day = int(f"{dt.datetime.now(dt.UTC):%Y%m%d}")
    run_dashboard_by_wall_clock(spark, settings)

    published_rows = dashboard_documents(spark, settings.target).collect()
    documents = {row.metric: json.loads(row.document) for row in published_rows}
    assert len(published_rows) == 5 and all(
        row.day >= start_day for row in published_rows
    )
    assert documents["today_order_count"]["money_sum"] == 12.5
    assert documents["today_topn_product"]["first_info"] == {
        "productid": "p1",
        "sells": "1",
    }
    assert (documents["today_dau"]["dau"], documents["today_reg"]["regCnt"]) == (1, 1)
    assert documents["realtime_cpu"]["cpuPercent"] == 20


def test_archive_can_be_replayed(spark, messy_shop):
    archive_path = replay(spark, messy_shop, LIVE_JOBS["login_archive"])
    assert_tables_equal(
        live_dau(spark, archive_path), query_definition(messy_shop, "live_dau")
    )
