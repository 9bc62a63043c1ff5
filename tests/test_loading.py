"""Tests for table load jobs: idempotency, partial loads and failure recovery."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.comparison import assert_tables_equal, query_definition, to_sorted_rows
from tests.shops import add_rows, cpu_line, make_message, write_shop
from tillwatch.plans.hosts.statistics import host_hourly_rollup
from tillwatch.plans.loading.daily_tables import load_daily_tables, priced_order_lines
from tillwatch.plans.loading.order_merge import MERGED_LINES_SCHEMA, merge_order_feed
from tillwatch.plans.loading.user_profiles import (
    upsert_profiles,
    profile_table,
    read_profiles,
)
from tillwatch.plans.users.sketches import approx_period_active_users
from tillwatch.sinks.versions import VersionedTable
from tillwatch.sources.warehouse import read_table, scan_day, scan_days


@pytest.mark.parametrize("job", [load_daily_tables, priced_order_lines])
def test_load_is_idempotent(spark, messy_shop, tmp_path, job):
    job(spark, messy_shop, str(tmp_path))
    assert_tables_equal(
        job(spark, messy_shop, str(tmp_path)),
        query_definition(messy_shop, job.__name__),
    )


def test_load_overwrites_only_its_partitions_and_enables_partition_pruning(
    spark, tmp_path, capsys
):
    def write_extract(name, *days):
        return write_shop(
            tmp_path / name, registrations=[(name, "INFO", "pc", day) for day in days]
        )

    target = str(tmp_path / "warehouse")
    load_daily_tables(
        spark, write_extract("old", "20240301", "20240302", "bad"), target
    )
    load_daily_tables(spark, write_extract("new", "20240302", None), target)

    stored_df = read_table(spark, target, "registrations").select(
        "reg_time", "user_name"
    )
    assert to_sorted_rows(stored_df) == [("20240301", "old"), ("20240302", "new")]
    quarantined_df = spark.read.parquet(f"{target}/quarantine/registrations").select(
        "user_name", "load_status"
    )
    assert to_sorted_rows(quarantined_df) == [("new", "null_day"), ("old", "bad_day")]

    scan_day(spark, target, "registrations", dt.date(2024, 3, 2)).explain("formatted")
    assert any(
        "PartitionFilters" in line and "20240302" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_rollups_and_sketches_overwrite_only_input_days(spark, tmp_path):
    def write_source(name, users, days):
        return write_shop(
            tmp_path / name,
            logins=[
                (user, "INFO", "login", "pc", f"202403{day}")
                for user in users
                for day in days
            ],
            host_messages=[
                make_message(f"{day} 10:00", cpu_line(5), "h1")
                for _ in users
                for day in days
            ],
        )

    for source in (
        write_source("first", "abc", (11, 12)),
        write_source("again", "d", (12,)),
    ):
        hourly_df = host_hourly_rollup(spark, source, str(tmp_path / "out"))
        active_users_df = approx_period_active_users(
            spark, source, str(tmp_path / "out")
        )
    assert to_sorted_rows(hourly_df.select("readings")) == [(1,), (3,)]
    assert to_sorted_rows(active_users_df)[:3] == [
        ("all", 20240311, 2, 4),
        ("day", 20240311, 1, 3),
        ("day", 20240312, 1, 1),
    ]


def test_merge_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    order_lines = [
        ("o1", "p1", 1, "20240301"),
        ("o2", "p1", 1, "20240312"),
        ("o2", "p2", 1, "20240312"),
        (None, "p1", 1, "bad"),
    ]
    source = write_shop(tmp_path / "shop", order_lines=order_lines)
    target = str(tmp_path / "out")
    table = VersionedTable(spark, f"{target}/merged_order_lines", MERGED_LINES_SCHEMA)
    rows_before = to_sorted_rows(merge_order_feed(spark, source, target))
    add_rows(
        source,
        "order_messages",
        [
            make_message("13 10:00", value)
            for value in ("o2,p3,1", "o3,p1,1", "o4,p1,x")
        ],
    )

    def interrupt_write(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "text", interrupt_write)
        merge_order_feed(spark, source, target)
    assert to_sorted_rows(table.read()) == rows_before

    merged_rows = to_sorted_rows(merge_order_feed(spark, source, target))
    assert merged_rows == [
        ("o1", "p1", 1, "20240301", "kept"),
        ("o2", "p3", 1, "20240313", "replaced"),
        ("o3", "p1", 1, "20240313", "inserted"),
        (None, "p1", 1, "bad", "kept"),
    ]
    assert to_sorted_rows(merge_order_feed(spark, source, target).drop("origin")) == [
        row[:4] for row in merged_rows
    ]
    assert len(list(Path(table.path).rglob("part=20240301"))) == 1
    assert to_sorted_rows(
        spark.read.parquet(f"{target}/quarantine/order_feed").select("status")
    ) == [("bad_position",)]


def test_profile_upsert_handles_out_of_order_and_overlapping_loads(
    spark, messy_shop, tmp_path
):
    table = profile_table(spark, str(tmp_path))
    march = (dt.date(2024, 3, 1), None)
    february = (None, dt.date(2024, 3, 2))
    for date_range in (march, february, march):
        upsert_profiles(
            table,
            *(
                scan_days(spark, messy_shop, name, *date_range)
                for name in ("logins", "registrations")
            ),
        )
    assert_tables_equal(
        read_profiles(table), query_definition(messy_shop, "user_activity_upsert")
    )
