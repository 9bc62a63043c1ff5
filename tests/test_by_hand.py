"""Check analytics jobs against hand-calculated results on a small synthetic dataset.

Product A has two catalog entries, priced at 10 and 12. B costs 5, C has a null price and X is not in the catalog.
"""

from decimal import Decimal

import pytest

from tests.comparison import to_sorted_rows
from tests.shops import (
    at,
    cpu_line,
    login_line,
    memory_line,
    make_message,
    signup_line,
    write_shop,
)
from tillwatch.catalog import BOUNDED_JOBS

MON, TUE, NEXT_MON = 20240304, 20240305, 20240311


def with_day(day: int, *rows: tuple) -> list[tuple]:
    return [(*row, str(day)) for row in rows]


def make_login_rows(
    day: int, *users_and_clients: str, level: str = "INFO"
) -> list[tuple]:
    return with_day(
        day,
        *(
            (user, level, "login", client)
            for user, client in map(str.split, users_and_clients)
        ),
    )


SHOP = {
    "products": [("A", "", "toys", Decimal(10)), ("A", "", "toys", Decimal(12))]
    + [("B", "", None, Decimal(5)), ("C", "", "toys", None)],
    "order_headers": with_day(
        MON, ("o1", "ann", "pc"), ("o2", "bob", "iOS"), ("o2", "bob", "web")
    )
    + with_day(TUE, ("o3", "ann", "pc"), ("o5", "cy", "pc"))
    + with_day(NEXT_MON, ("o4", "ann", "iOS")),
    "order_lines": with_day(
        MON, ("o1", "A", 1), ("o1", "B", 2), ("o1", "B", 2), ("o2", "B", 1)
    )
    + with_day(TUE, ("o3", "C", 1), ("o3", "X", 2), (None, "A", 1))
    + with_day(NEXT_MON, ("o4", "A", 1), ("o5", "B", 1), ("o6", "B", 1)),
    "logins": make_login_rows(MON, "ann pc", "ann iOS")
    + make_login_rows(TUE, "ann pc", "bob pc")
    + make_login_rows(NEXT_MON, "ann iOS", "cy pc")
    + make_login_rows(NEXT_MON, "dee pc", level="WARN"),
    "registrations": with_day(
        MON, ("ann", "INFO", "pc"), ("bob", "INFO", "pc"), ("dee", "ERROR", "pc")
    )
    + with_day(TUE, ("cy", "INFO", "pc"))
    + with_day(NEXT_MON, ("cy", "INFO", "pc")),
    "order_messages": [
        make_message("11 10:00:00", "o4,A,1"),
        make_message("11 10:00:40", "o4,B,2"),
        make_message("11 10:00:45", "o9,B,1"),
        make_message("11 09:40:45", "junk"),
        make_message("11 10:00:50", None),
    ],
    "login_messages": [
        make_message("11 09:50", login_line("ann", client="iOS")),
        make_message("11 10:00:30", login_line("dee", level="WARN")),
        make_message("11 10:10", login_line("ann", "logout")),
        make_message("11 10:20", login_line("bob", level="ERROR")),
    ],
    "registration_messages": [make_message("11 10:00:10", signup_line("cy"))],
    "host_messages": [
        make_message(f"11 {hour:02}:00", cpu_line(load), "h1")
        for hour, load in ((8, 10), (9, 30), (10, 80))
    ]
    + [
        make_message(f"11 {hour:02}:00", memory_line(used), "h1")
        for hour, used in enumerate((50, 51, 99, 53, 54), 8)
    ]
    + [make_message("11 12:00:07", memory_line(54), "h1")]
    + [make_message(f"11 {hour}:00", "restarted", "h1") for hour in (10, 20)],
}

# Maps each job name to (result filter, expected rows).
CASES = {
    "buyer_rfm": ("true", [("ann", 0, 3, 54, 3, 3, 3), ("bob", 7, 1, 10, 1, 1, 1)]),
    "product_abc_classes": ("true", [("A", 1, 44, 44 / 64, "A"), ("B", 2, 20, 1, "A")]),
    "order_integrity_audit": (
        "true",
        [
            (MON, "o1", "repeated_position", 3, 1),
            (MON, "o2", "conflicting_client", 1, 2),
            (MON, "o2", "repeated_header", 1, 2),
            (TUE, "o3", "unpriced_line", 2, 1),
            (TUE, "o5", "no_lines", 0, 1),
            (NEXT_MON, "o5", "header_on_other_day", 1, 0),
            (NEXT_MON, "o6", "no_header", 1, 0),
        ],
    ),
    "revenue_overcount_audit": (
        "true",
        [(MON, 42, 37, 25, 20), (TUE, 0, 0, 0, 0), (NEXT_MON, 22, 22, 10, 10)],
    ),
    "sales_cube": (
        "rolled_up IN (5, 7)",
        [
            (5, None, "android", None, 1, 1, 1, 5),
            (5, None, "iOS", None, 3, 2, 2, 27),
            (5, None, "pc", None, 5, 2, 1, 32),
            (7, None, None, None, 9, 4, 2, 64),
        ],
    ),
    "sales_trend": (
        f"date = {NEXT_MON}",
        [
            (NEXT_MON, "android", 0, 0, -1, 5),
            (NEXT_MON, "iOS", 22, 22 / 7, 3.4, 27),
            (NEXT_MON, "pc", 0, 0, -1, 32),
        ],
    ),
    "top_products_by_segment": (
        "platform = 'pc'",
        [
            (MON, "pc", "toys", 1, "A", 2, 22),
            (MON, "pc", "toys", 2, "C", 1, 0),
            (MON, "pc", None, 1, "B", 2, 10),
        ],
    ),
    "order_value_distribution": (
        "true",
        [
            (MON, 2, 2, 21, 10, 32, 32, 32),
            (TUE, 1, 2, 0, 0, 0, 0, 0),
            (NEXT_MON, 1, 1, 22, 22, 22, 22, 22),
        ],
    ),
    "repeat_purchase_rates": (
        "product_id < 'C'",
        [("A", 1, 1, 1, 7, 7), ("B", 2, 0, 0, None, None)],
    ),
    "daily_conversion": (
        f"date <= {TUE}",
        [
            (MON, "android", 0, 1, 0, None),
            (MON, "iOS", 1, 1, 0, 0),
            (MON, "pc", 1, 1, 1, 1),
            (TUE, "pc", 2, 1, 1, 0.5),
        ],
    ),
    "rolling_active_users": (
        "date >= 20240310",
        [(20240310, 0, 2, 2, 0), (NEXT_MON, 2, 3, 3, 2 / 3)],
    ),
    "cohort_retention": (
        "retained > 0",
        [
            (MON, 0, 2, 1, 0.5),
            (MON, 1, 2, 2, 1),
            (MON, 7, 2, 1, 0.5),
            (TUE, 6, 1, 1, 1),
        ],
    ),
    "cohort_revenue": ("true", [(MON, 0, 2, 2, 42, 21), (MON, 1, 2, 1, 22, 32)]),
    "signup_funnel": ("true", [(MON, 2, 2, 1, 1), (TUE, 1, 1, 0, 0)]),
    "user_growth_accounting": (
        "true",
        [(MON, 2, 2, 0, 0, 0), (NEXT_MON, 2, 1, 1, 0, 1)],
    ),
    "login_streaks": (
        "true",
        [("ann", 2, 2, MON, 1), ("bob", 1, 1, TUE, 0), ("cy", 1, 1, NEXT_MON, 1)],
    ),
    "platform_overlap": (
        "true",
        [(202403, True, False, False, 2, 2 / 3), (202403, True, True, False, 1, 1 / 3)],
    ),
    "daily_product_ranking": (
        f"date = {TUE} AND rank <= 4",
        [
            (TUE, 1, "C", 1, None),
            (TUE, 2, "X", 1, None),
            (TUE, 3, "A", 0, 2),
            (TUE, 4, "", 0, None),
        ],
    ),
    "reconcile_live_daily_sales": ("true", [(NEXT_MON, 3, 2, 1, 1, 0, 32, 22)]),
    "reconcile_live_daily_users": ("true", [(NEXT_MON, 2, 2, 2, 1, 1, 1, 1)]),
    "dashboard_ticks": (
        "time BETWEEN 20240311100000 AND 20240311100100",
        [
            (20240311100000, 1, 1, 22, 1),
            (20240311100030, 0, 2, 10, 2),
            (20240311100100, 0, 0, 0, 2),
        ],
    ),
    "intraday_podium_history": (
        "rank <= 2",
        [(20240311100000, 1, "A", 1), (20240311100000, 2, "", 0)]
        + [(20240311100030, 1, "B", 2), (20240311100030, 2, "A", 1)],
    ),
    "order_login_attribution": (
        "true",
        [
            ("o4", at("11 10:00"), "ann", at("11 09:50"), "iOS", 600),
            ("o9", at("11 10:00:45"), None, None, None, None),
        ],
    ),
    "peak_concurrent_users": (
        "true",
        [(at("11 09:00"), 1, at("11 09:50")), (at("11 10:00"), 2, at("11 10:00:30"))],
    ),
    "message_reject_report": (
        "feed = 'login' OR outcome = 'null_value'",
        [
            ("login", NEXT_MON, "accepted", 2, 0.5),
            ("login", NEXT_MON, "error_level", 1, 0.25),
            ("login", NEXT_MON, "other_action", 1, 0.25),
            ("order", NEXT_MON, "null_value", 1, 0.2),
        ],
    ),
    "feed_lateness_profile": (
        "feed = 'order'",
        [("order", "a", 0, 5, 1, 1, 1, 1200, 1200)],
    ),
    "feed_resend_report": ("feed = 'host'", [("host", NEXT_MON, 11, 2, 2 / 11, 2, 7)]),
    "cluster_load_vs_traffic": (
        "order_traffic > 0",
        [
            (at("11 09:00"), 1, 30, 30, "h1", 1, 1),
            (at("11 10:00"), 1, 80, 80, "h1", 4, 3),
        ],
    ),
    "host_cpu_traffic_model": ("true", [("h1", 3, 10, 10, 150)]),
    "host_memory_leaks": ("true", [("h1", 5, 54, 222, 46)]),
}


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("tiny"), **SHOP)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_results(spark, concurrently, tiny_shop, name):
    def check(name):
        condition, expected = CASES[name]
        actual = to_sorted_rows(BOUNDED_JOBS[name](spark, tiny_shop).filter(condition))
        assert [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in actual
        ] == expected

    concurrently(check)


def test_abc_classes_change_at_exact_revenue_share_thresholds(spark, tmp_path):
    prices = {"p1": 80, "p2": 15, "p3": 5, "free": 0}
    source = write_shop(
        tmp_path,
        products=[
            (product, "", "", Decimal(price)) for product, price in prices.items()
        ],
        order_headers=with_day(MON, ("o1", "ann", "pc")),
        order_lines=with_day(MON, *(("o1", product, 1) for product in prices)),
    )
    classes_df = BOUNDED_JOBS["product_abc_classes"](spark, source).select(
        "product_id", "abc_class"
    )
    assert to_sorted_rows(classes_df) == [("p1", "A"), ("p2", "B"), ("p3", "C")]


def test_traffic_anomaly_baseline_is_median_of_same_hour_on_previous_days(
    spark, tmp_path
):
    messages = [
        make_message(f"{day} 10:00", "o,p,1")
        for day, count in enumerate((2, 9, 2, 5, 1), 10)
        for _ in range(count)
    ]
    anomalies_df = BOUNDED_JOBS["hourly_traffic_anomalies"](
        spark, write_shop(tmp_path, order_messages=messages)
    )
    assert to_sorted_rows(
        anomalies_df.filter("expected > 0").drop("metric", "hour_start")
    ) == [(1, 3.5, "low"), (5, 2, "high")]
