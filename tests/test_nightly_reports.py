"""Tests for the nightly jobs, using a dataset small enough to verify by hand."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import to_sorted_rows
from tests.shops import add_rows, write_shop
from tillwatch.catalog import NIGHTLY_JOBS
from tillwatch.plans.nightly import reports
from tillwatch.plans.nightly.backfill import daily_reports_backfill
from tillwatch.sources.schemas import SchemaError

DAY, NEXT_DAY = "20240115", "20240116"
RUN_DATE = dt.date(2024, 1, 16)


@pytest.fixture
def shop(tmp_path) -> str:
    """Write a small shop dataset and return its path.

    Orders o4 and o5 count as Android, o6 has no order lines, o7 contains only a product missing from the
    products table, and o8 has its header on a different day.
    """
    client_by_order = {
        "o1": "pc",
        "o2": "iOS",
        "o3": "android",
        "o4": "ios",
        "o5": None,
        "o6": "pc",
        "o7": "pc",
    }
    products_by_order = {
        "o1": "p1 p1 p2",
        "o2": "p1 p3",
        "o3": "p2",
        "o4": "p3",
        "o5": "p2",
        "o7": "p9",
        "o8": "p3",
        None: "p2",
    }
    log_entries = [("u1", "INFO", "login")] * 2 + [
        ("u1", "INFO", "logout"),
        ("u2", "INFO", "login"),
        ("u3", "info", "login"),
    ]
    return write_shop(
        tmp_path / "shop",
        products=[
            (product, None, None, Decimal(price))
            for product, price in (("p1", "10"), ("p2", "2.5"), ("p3", "4"))
        ],
        order_headers=[
            (order, "u1", client, DAY) for order, client in client_by_order.items()
        ]
        + [("o8", "u1", "pc", "20240114"), ("o9", "u1", "pc", NEXT_DAY)],
        order_lines=[
            (order, product, 1, DAY)
            for order, products in products_by_order.items()
            for product in products.split()
        ]
        + [("o9", "p1", 1, NEXT_DAY)],
        logins=[(*entry, "pc", DAY) for entry in log_entries],
        registrations=[(user, level, None, DAY) for user, level, _ in log_entries],
    )


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "reports")


def documents(store: str) -> dict[str, list[dict]]:
    return {
        str(partition_dir.relative_to(store)): [
            json.loads(line)
            for path in partition_dir.glob("*.json")
            for line in path.read_text().splitlines()
        ]
        for partition_dir in Path(store).glob("day=*/report=*")
    }


@pytest.mark.parametrize(
    ("day", "sales", "podium"),
    [
        (15, (6, 2, 1, 3, 45.5, 22.5, 14, 9), ("p1", 3, "p2", 3, "p3", 3)),
        (16, (1, 1, 0, 0, 10, 10, 0, 0), ("p1", 1, "", 0, "", 0)),
        (17, (0, 0, 0, 0, 0, 0, 0, 0), ("", 0, "", 0, "", 0)),
    ],
)
def test_sales_and_top_products_reports(spark, shop, store, day, sales, podium):
    run_date = dt.date(2024, 1, day + 1)
    assert to_sorted_rows(
        reports.publish_sales_report(spark, run_date, shop, store)
    ) == [(20240100 + day, *sales)]
    assert to_sorted_rows(
        reports.publish_top_products(spark, run_date, shop, store)
    ) == [(20240100 + day, *podium)]


def test_publishes_documents_and_rerun_overwrites_only_its_partition(
    spark, shop, store
):
    for publish in NIGHTLY_JOBS.values():
        publish(spark, RUN_DATE, shop, store)
    reports.publish_registrations(spark, dt.date(2024, 1, 17), shop, store)
    published_docs = documents(store)
    assert published_docs[f"day={DAY}/report=login"] == [{"date": 20240115, "dau": 3}]
    assert published_docs[f"day={DAY}/report=reg"] == [{"date": 20240115, "regCnt": 4}]
    assert published_docs[f"day={DAY}/report=topn_products"][0]["third_info"] == {
        "product_id": "p3",
        "sells": "3",
    }

    add_rows(shop, "registrations", [("u9", "INFO", "pc", DAY)])
    reports.publish_registrations(spark, RUN_DATE, shop, store)
    assert documents(store) == published_docs | {
        f"day={DAY}/report=reg": [{"date": 20240115, "regCnt": 5}]
    }


def test_backfill_matches_nightly_job_output(spark, shop, store, tmp_path):
    for publish in NIGHTLY_JOBS.values():
        publish(spark, RUN_DATE, shop, store)
    backfill_path = str(tmp_path / "backfilled")
    daily_reports_backfill(
        spark,
        shop,
        backfill_path,
        first=dt.date(2024, 1, 15),
        last=dt.date(2024, 1, 15),
    )
    assert documents(backfill_path) == documents(store)

    backfill_df = daily_reports_backfill(
        spark, shop, backfill_path, last=dt.date(2024, 1, 18)
    )
    assert to_sorted_rows(backfill_df.select("date")) == [
        (day,) for day in range(20240114, 20240119)
    ]
    assert [len(docs) for docs in documents(backfill_path).values()] == [1] * 20


def test_extra_column_affects_deduplication_and_missing_column_raises(
    spark, tmp_path, store
):
    row = {
        "user_name": "u1",
        "log_level": "INFO",
        "log_action": "login",
        "client": "pc",
        "login_date": DAY,
    }
    logins = pa.Table.from_pylist([row | {"device": "a"}, row | {"device": "b"}])
    pq.write_table(logins, tmp_path / "logins.parquet")
    assert to_sorted_rows(
        reports.publish_active_users(spark, RUN_DATE, str(tmp_path), store)
    ) == [(20240115, 2, 1)]

    pq.write_table(logins.drop_columns("log_level"), tmp_path / "logins.parquet")
    with pytest.raises(SchemaError, match="log_level"):
        reports.publish_active_users(spark, RUN_DATE, str(tmp_path), store)


def test_reads_source_tables_from_catalog(spark, shop, store):
    spark.read.parquet(f"{shop}/registrations.parquet").createOrReplaceGlobalTempView(
        "registrations"
    )
    assert to_sorted_rows(
        reports.publish_registrations(spark, RUN_DATE, "catalog://global_temp", store)
    ) == [(20240115, 4)]
