"""Tests for the command-line interface."""

import datetime as dt
import importlib
import pkgutil
import re

import pytest

import tillwatch
from tests.comparison import assert_tables_equal, query_definition
from tillwatch.catalog import LIVE_TABLES
from tillwatch.cli import main
from tillwatch.sinks.live_tables import LiveTable

pytestmark = pytest.mark.usefixtures("spark")


def test_nightly_and_backfill(small_shop, tmp_path):
    path_args = ["--source", small_shop, "--target", str(tmp_path)]
    main(
        [
            "nightly",
            *path_args,
            "--run-date",
            "2024-03-14",
            "--reports",
            "registrations",
        ]
    )
    main(["backfill", *path_args, "--first", "2024-03-01", "--last", "2024-03-02"])
    assert len(list(tmp_path.glob("day=*/report=*"))) == 9


def test_live_recount_compact_and_show(small_shop, tmp_path, capsys):
    target_args = ["--target", str(tmp_path)]
    subscription_args = [
        "--source",
        small_shop,
        "--consumer",
        "me",
        "--start",
        "earliest",
        "--topics",
        "registration=signup",
    ]
    main(
        [
            "live",
            "registrations",
            *subscription_args,
            *target_args,
            "--drain",
            "--lateness",
            "48",
        ]
    )
    date_args = ["--first", "2024-03-10", "--run-date", "2024-03-12"]
    main(
        [
            "recount",
            "--jobs",
            "registrations",
            "--source",
            small_shop,
            "--topics",
            "*",
            *date_args,
            *target_args,
        ]
    )
    main(["compact", *target_args])
    main(["show", "today_reg", *target_args])
    stdout = capsys.readouterr().out
    assert (
        "'malformed'" in stdout
        and "up to 2024-03-11 in today_reg" in stdout
        and "|202403" in stdout
    )


def test_batch_writes_result_to_output_path(spark, small_shop, tmp_path):
    output = str(tmp_path / "result")
    main(["batch", "platform_overlap", "--source", small_shop, "--output", output])
    assert_tables_equal(
        spark.read.parquet(output), query_definition(small_shop, "platform_overlap")
    )


def test_batch_uses_explicit_dates_or_defaults_to_current_date(
    spark, small_shop, tmp_path, capsys
):
    main(
        [
            "batch",
            "yesterday_registrations",
            "--source",
            small_shop,
            "--run-date",
            "2024-03-02",
        ]
    )
    main(["batch", "yesterday_registrations", "--source", small_shop])
    explicit_date, default_date = map(
        dt.date.fromisoformat, re.findall(r"\|(\d{8})\|", capsys.readouterr().out)
    )
    assert explicit_date == dt.date(2024, 3, 1) and (
        dt.datetime.now(dt.UTC).date() - default_date
    ).days in (1, 2)

    job_args = [
        "--first",
        "2024-03-11",
        "--last",
        "2024-03-13",
        "--target",
        str(tmp_path),
    ]
    main(
        [
            "batch",
            "user_activity_upsert",
            "--source",
            small_shop,
            *job_args,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .agg({"first_active_day": "min"})
        .first()[0]
        == 20240311
    )
    assert len(list(tmp_path.glob("user_profiles/versions/*"))) == 1
    with pytest.raises(SystemExit, match="takes no --first"):
        main(["batch", "platform_overlap", "--source", small_shop, *job_args])


@pytest.mark.parametrize(
    "command",
    ["nightly", "backfill", "live", "dashboard", "recount", "compact", "show", "batch"],
)
def test_missing_arguments_are_rejected(command):
    with pytest.raises(SystemExit) as exc_info:
        main([command])
    assert exc_info.value.code == 2


def test_all_live_tables_are_registered_for_compaction():
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(tillwatch.__path__, "tillwatch.")
    )
    declared_tables = {
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, LiveTable)
    }
    assert declared_tables <= set(LIVE_TABLES.values())
