"""Check that micro-batch read costs scale with batch size rather than stored history."""

import datetime as dt
import re
from dataclasses import replace
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, query_definition, to_sorted_rows
from tests.live import LiveJobHarness, make_drain_settings
from tests.shops import at, make_message
from tillwatch.catalog import LIVE_JOBS
from tillwatch.functions.dates import HOUR
from tillwatch.operators.joins import join_static
from tillwatch.sinks import live_tables, snapshots
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.snapshots import SnapshotTable
from tillwatch.streaming.accounts.sessions import SESSION_KEEPER
from tillwatch.streaming.accounts.signups import advance_activations
from tillwatch.streaming.hosts.alerts import OVERLOAD_KEEPER, advance_silences
from tillwatch.streaming.orders.baskets import BASKET_SESSIONIZER
from tillwatch.streaming.orders.totals import (
    CATEGORY_SALES,
    ORDER_TOTALS,
    start_sales_by_category,
)
from tillwatch.streaming.rebuilding import get_interval_bucket, get_nearby_buckets
from tillwatch.streaming.recount import recount_days

START = int(at("01 00:00").replace(tzinfo=dt.UTC).timestamp())
STATE_UPDATERS = {
    "baskets": BASKET_SESSIONIZER.advance,
    "sessions": SESSION_KEEPER.advance,
    "overloads": OVERLOAD_KEEPER.advance,
    "activations": advance_activations,
    "silences": advance_silences,
}


def events(spark, hours: range):
    """Generate one event per hour with the columns required by all state updaters."""
    string_columns = (
        "order_id",
        "product_id",
        "position",
        "user_name",
        "hostname",
        "gauge",
        "topic",
    )
    return spark.range(hours.start, hours.stop, numPartitions=1).withColumns(
        {
            **dict.fromkeys(string_columns, F.lit("x")),
            **{
                "partition_id": F.col("id"),
                "msg_offset": F.lit(len(hours)).cast("long"),
                "mean": F.lit(95.0),
            },
            **{"logged_out": F.lit(False), "is_signup": F.col("id") % 2 == 0},
            "ts": F.timestamp_seconds(
                START + F.col("id") * HOUR + 60 * len(hours) % 1800
            ),
        }
    )


@pytest.fixture(scope="module")
def opened():
    """Yield a list that records the input files of every live table load."""
    files, original_load = [], LiveTable._load

    def load_and_record_files(table, root, revisions):
        df = original_load(table, root, revisions)
        files.extend(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LiveTable, "_load", load_and_record_files)
        yield files


@pytest.mark.parametrize("name", STATE_UPDATERS)
def test_on_time_and_late_events_avoid_full_history_scan(
    spark, concurrently, opened, tmp_path, name
):
    def check(name):
        target = str(tmp_path / name)
        STATE_UPDATERS[name](target, events(spark, range(100)), 0)
        for batch_id, hour in enumerate((100, 20), 1):
            previous_file_count = len(opened)
            STATE_UPDATERS[name](target, events(spark, range(hour, hour + 1)), batch_id)
            files = {
                path.removeprefix("file://")
                for path in opened[previous_file_count:]
                if target in path
            }
            assert (
                0 < len(files) <= 8
                and sum(pq.read_metadata(path).num_rows for path in files) <= 24
            )

    concurrently(check)


def test_intervals_near_an_hour_map_to_small_set_of_buckets(spark):
    duration = F.pow(1.02, F.col("id") % 1000).cast("long")
    start = START + 2 * HOUR - 1 - F.pmod(F.xxhash64("id"), duration + 3 * HOUR)
    buckets_df = spark.range(50_000).select(
        get_interval_bucket(
            F.timestamp_seconds(start), F.timestamp_seconds(start + duration)
        )
    )
    nearby_buckets = get_nearby_buckets([START // HOUR])
    assert {
        bucket for (bucket,) in buckets_df.distinct().collect()
    } <= nearby_buckets and len(nearby_buckets) < 20


def test_partition_updated_every_batch_is_compacted_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = LiveTable("counts", "id bigint, batch int", key=("id",), period="hour")
    target = str(tmp_path)
    file_counts = []
    monkeypatch.setattr(live_tables, "FOLD_AFTER", 3)
    for batch_id in range(10):
        table.write(
            spark.range(2).withColumns({"batch": F.lit(batch_id), "hour": F.lit(7)}),
            target,
            batch_id,
        )
        if batch_id == 4:
            monkeypatch.delattr(Folder, "numbers")
        state_df = table.recall(spark, target, [7], batch_id + 1)
        file_counts.append(len(state_df.inputFiles()))
        assert to_sorted_rows(state_df) == [(0, batch_id, 7), (1, batch_id, 7)]
    assert file_counts == [1, 2, 3, 1, 2, 3, 1, 2, 3, 1]


def test_snapshots_use_fixed_number_of_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "SLOTS", 3)
    table = SnapshotTable("status", "id bigint")
    for batch_id in (*range(7), 6):
        table.write(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    assert len(list(Path(tmp_path).glob("status/*/batch=*"))) == 3
    assert [
        to_sorted_rows(table.read(spark, str(tmp_path), before)) for before in (None, 6)
    ] == [[(6,)], [(5,)]]


def category_sales_shuffles(spark, source: str, folder: Path) -> list[str]:
    """Run the category sales job, verify its output and return the keys of each shuffle in its micro-batch."""
    settings = make_drain_settings(source, folder)
    query = start_sales_by_category(spark, settings)
    query.awaitTermination()
    assert_tables_equal(
        CATEGORY_SALES.read(spark, settings.target).drop("day"),
        query_definition(source, "live_sales_by_category"),
    )
    plan = re.sub(r"#\w+", "", query._jsq.explainInternal(False))
    # Exclude the REPARTITION_BY_NUM shuffle, which populated the price list cache before the stream started.
    return re.findall(
        r"- Exchange hashpartitioning\((.*), \d+\), (?!REPARTITION_BY_NUM)", plan
    )


def test_category_totals_and_order_counts_share_one_order_line_shuffle(
    spark, messy_shop, tmp_path
):
    shuffle_keys = category_sales_shuffles(spark, messy_shop, tmp_path)
    assert shuffle_keys == [
        "window, listed, category",
        "window, listed, category, order_id",
    ]


def test_first_batch_does_not_reshuffle_large_price_list(
    spark, messy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillwatch.streaming.runner.join_static",
        partial(join_static, broadcast_bytes=0),
    )
    shuffle_keys = category_sales_shuffles(spark, messy_shop, tmp_path)
    assert shuffle_keys == [
        "window, listed, category",
        "window, listed, category, order_id",
        "salt, product_id",
    ]


def test_duplicate_lines_in_any_batch_increase_category_sales_but_not_order_count(
    spark, tmp_path
):
    # Synthetic products and messages, including duplicates and missing values.
    products = [("p1", "Lamp", "home", Decimal("2.50"))] * 2 + [
        ("p2", None, None, None),
        (None, None, "home", None),
    ]
    job = LiveJobHarness(spark, tmp_path, "sales_by_category", {"products": products})
    for _ in range(2):
        lines = (
            "o1,p1,1",
            "o1,p1,1",
            ",p1,1",
            "o1,p2,2",
            "o1,p2,2",
            "o1,,3",
            "o2,p1",
            None,
        )
        job.deliver("order", *(make_message("13 10:00", line) for line in lines))
    actual = job.rows(
        "category_sales", "listed", "category", "units", "order_count", "money_sum"
    )
    assert actual == [
        (False, None, 2, 1, 0),
        (True, "home", 12, 2, 30),
        (True, None, 4, 1, 0),
    ]


@pytest.mark.parametrize(
    ("options", "shuffles"), [({}, 0), ({"maxFilesPerTrigger": "1"}, 1)]
)
def test_recounted_day_is_repartitioned_only_if_written_by_multiple_batches(
    spark, tmp_path, monkeypatch, options, shuffles
):
    # Synthetic messages. The second delivery is behind the watermark and includes a duplicate and a null value.
    job = LiveJobHarness(
        spark, tmp_path, "order_totals", lateness=dt.timedelta(hours=1)
    )
    job.deliver(
        "order",
        make_message("12 10:00", "o1,p1,1"),
        make_message("14 10:00", "o2,p1,1"),
    )
    job.deliver(
        "order",
        *(make_message("12 11:00", line) for line in ("o3,p1,1", "o3,p1,1", None)),
    )
    df_class = type(spark.range(0))
    captured_plans = []
    original_write = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    settings = replace(
        job.settings, subscription=replace(job.settings.subscription, options=options)
    )
    recount_days(
        spark,
        settings,
        None,
        dt.date(2024, 3, 12),
        [ORDER_TOTALS],
        LIVE_JOBS["order_totals"],
    )
    assert (
        sum("FileScan json" in plan and "Exchange" in plan for plan in captured_plans)
        == shuffles
    )
    assert job.rows("today_order_count", "order_date", "order_count") == [
        (20240312, 1),
        (20240312, 1),
        (20240314, 1),
    ]
    assert (
        len(list(Path(settings.target).glob("today_order_count/day=20240312/*/*.json")))
        == 1
    )
