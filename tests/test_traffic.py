"""Boundary tests for the feed history analyses, with hand-computed expected results."""

from tests.comparison import to_sorted_rows
from tests.shops import at, login_line, make_message, write_shop
from tillwatch.plans.traffic.anomalies import hourly_traffic_anomalies, robot_accounts
from tillwatch.plans.traffic.dashboard import intraday_podium_history
from tillwatch.plans.traffic.visits import (
    order_login_attribution,
    peak_concurrent_users,
)
from tillwatch.streaming.accounts.active_users import live_dau_local_midnight


def login(time: str, user: str, **fields) -> tuple:
    return make_message(time, login_line(user, **fields))


def test_online_status_expires_after_30_minutes_and_logout_wins_ties(spark, tmp_path):
    feed = [
        *(
            login("13 23:30", "lapses_at_midnight"),
            login("13 23:40", "stays"),
            login("13 23:45", "stays"),
        ),
        *(
            login("13 23:50", "never_on"),
            login("13 23:50", "never_on", action="logout"),
        ),
    ]
    assert to_sorted_rows(
        peak_concurrent_users(spark, write_shop(tmp_path, login_messages=feed))
    ) == [
        (at("13 23:00"), 2, at("13 23:40")),
        (at("14 00:00"), 1, at("14 00:00")),
    ]


def test_login_attribution_window_is_exactly_24_hours(spark, tmp_path):
    order_times = {
        "before": "12 09:59:59",
        "at once": "12 10:00",
        "last": "13 10:00",
        "too late": "13 10:00:00.000001",
    }
    source = write_shop(
        tmp_path,
        login_messages=[
            login("12 10:00", "u1", client="pc"),
            login("12 10:00", "u1", client="iOS"),
        ],
        order_messages=[
            make_message(time, f"{order},p1,1") for order, time in order_times.items()
        ],
        order_headers=[(order, "u1", None, None) for order in order_times],
    )
    assert to_sorted_rows(
        order_login_attribution(spark, source).select(
            "order_id", "login_client", "seconds_to_order"
        )
    ) == [
        ("at once", "iOS", 0),
        ("before", None, None),
        ("last", "iOS", 86_400),
        ("too late", None, None),
    ]


def test_cumulative_top_three_includes_product_ranked_lower_in_earlier_ticks(
    spark, tmp_path
):
    ticks = {"13 10:00": "a a b b c c z", "13 10:01": "d d e e f f z", "13 10:02": "z"}
    feed = [
        make_message(time, f"o1,{product}")
        for time, products in ticks.items()
        for product in products.split()
    ]
    history = to_sorted_rows(
        intraday_podium_history(spark, write_shop(tmp_path, order_messages=feed))
    )
    assert history[-3:] == [
        (20240313100200, 1, "z", 3),
        (20240313100200, 2, "a", 2),
        (20240313100200, 3, "b", 2),
    ]


def test_hour_without_traffic_is_flagged_as_low(spark, tmp_path):
    feed = [make_message(f"{day} 10:00", "o1,p1,1") for day in (10, 11, 12, 14, 14, 14)]
    hourly_df = hourly_traffic_anomalies(
        spark, write_shop(tmp_path, order_messages=feed)
    )
    anomalies_df = hourly_df.filter("verdict IN ('low', 'high')").select(
        "hour_start", "verdict"
    )
    assert to_sorted_rows(anomalies_df) == [
        (at("13 10:00"), "low"),
        (at("14 10:00"), "high"),
    ]


def test_bot_detection_uses_active_hours_not_login_volume(spark, tmp_path):
    feed = [login(f"13 {hour:02}:30", "probe") for hour in range(4, 24)] + [
        login("13 10:00", "busy")
    ] * 60
    assert to_sorted_rows(
        robot_accounts(spark, write_shop(tmp_path, login_messages=feed))
    ) == [(20240313, "probe", 20, 20, 0.25)]


def test_dst_start_day_has_23_hours(spark, tmp_path):
    feed = [
        login(time, "u1")
        for time in ("10 04:59:59", "10 05:00", "11 03:59:59", "11 04:00")
    ]
    daily_rows = to_sorted_rows(
        live_dau_local_midnight(spark, write_shop(tmp_path, login_messages=feed))
    )
    new_york_logins = [
        (day, logins)
        for zone, day, _, logins in daily_rows
        if zone == "America/New_York"
    ]
    assert new_york_logins == [(20240309, 1), (20240310, 2), (20240311, 1)]
