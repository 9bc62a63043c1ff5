"""Tests for live table upserts, compaction and the shared scratch directory."""

import datetime as dt
import itertools
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tests.comparison import to_sorted_rows
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.live_tables import LiveTable
from tillwatch.sinks.scratch import materialize_and_clean_up, materialize, shared_folder
from tillwatch.streaming.compaction import compact_closed_days

COUNTS = LiveTable("counts", "id bigint, batch int", key=("id",), documents=True)
CLOSED, OPEN = 20240313, 20240314
RUN_DATE = dt.date(2024, 3, 14)


def write(spark, target: str, batch_id: int, ids: range, **extra_columns) -> None:
    df = spark.range(ids.start, ids.stop).withColumn(
        "day", F.explode(F.lit([CLOSED, OPEN]))
    )
    COUNTS.write(
        df.withColumns({"batch": F.lit(batch_id), **extra_columns}), target, batch_id
    )


def read_closed_day(spark, target: str, **options) -> list[tuple]:
    return to_sorted_rows(COUNTS.read(spark, target, [CLOSED], **options).drop("day"))


def get_file_mtimes(target: str, day: object = "*") -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(target).glob(f"counts/day={day}/*/*")
    }


@pytest.fixture
def target(spark, tmp_path) -> str:
    write(spark, str(tmp_path), 0, range(0, 3))
    write(spark, str(tmp_path), 1, range(1, 4), withdrawn=F.col("id") == 2)
    return str(tmp_path)


def test_read_returns_latest_record_per_key(spark, target):
    assert read_closed_day(spark, target) == [(0, 0), (1, 1), (3, 1)]
    assert read_closed_day(spark, target, before_batch=1) == [(0, 0), (1, 0), (2, 0)]


def test_batch_replay_is_idempotent(spark, target):
    stored_rows = to_sorted_rows(COUNTS.read_stored(spark, target))
    write(spark, target, 1, range(1, 4), withdrawn=F.col("id") == 2)
    assert to_sorted_rows(COUNTS.read_stored(spark, target)) == stored_rows


def read_raw_documents(target: str) -> list[tuple]:
    """Read the closed day's documents directly from its JSON files, as an external reader would."""
    lines = [
        line for path in documents(target) for line in path.read_text().splitlines()
    ]
    return sorted(tuple(json.loads(line).values()) for line in lines)


def documents(target: str) -> list[Path]:
    return list(Path(target).glob(f"counts/day={CLOSED}/*/*.json"))


def test_compaction_deduplicates_into_single_file_and_is_idempotent(spark, target):
    rows_before = to_sorted_rows(COUNTS.read(spark, target))
    open_day_mtimes = get_file_mtimes(target, OPEN)
    assert len(documents(target)) == 2
    assert compact_closed_days(spark, RUN_DATE, target, [COUNTS]) == [
        f"{target}/counts/day={CLOSED}"
    ]
    assert read_raw_documents(target) == [(0, 0), (1, 1), (3, 1)]
    assert len(documents(target)) == 1 and len(list(Path(target).rglob("*.json"))) == 3
    assert to_sorted_rows(COUNTS.read(spark, target)) == rows_before
    assert get_file_mtimes(target, OPEN) == open_day_mtimes

    all_mtimes = get_file_mtimes(target)
    assert compact_closed_days(spark, RUN_DATE, target, [COUNTS]) == []
    assert get_file_mtimes(target) == all_mtimes

    write(spark, target, 2, range(0, 1))
    assert read_closed_day(spark, target) == [(0, 2), (1, 1), (3, 1)]


@pytest.mark.parametrize("revised_meanwhile", [False, True])
@pytest.mark.parametrize("failing_write", [1, 2])
def test_compaction_loses_no_data_when_either_write_fails(
    spark, target, monkeypatch, failing_write, revised_meanwhile
):
    original_save = DataFrameWriter.save
    write_counter = itertools.count(1)

    def save_with_failure(writer, path, *args):
        if next(write_counter) == failing_write:
            writer = (
                spark.range(1)
                .select(F.raise_error(F.lit("stopped on purpose")).cast("int"))
                .write
            )
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_failure)
    with pytest.raises(Exception, match="stopped on purpose"):
        compact_closed_days(spark, RUN_DATE, target, [COUNTS])
    if revised_meanwhile:
        write(spark, target, 2, range(0, 1))
    assert read_closed_day(spark, target) == [
        (0, 2 * revised_meanwhile),
        (1, 1),
        (3, 1),
    ]
    compact_closed_days(spark, RUN_DATE, target, [COUNTS])
    assert (
        read_raw_documents(target) == [(0, 2 * revised_meanwhile), (1, 1), (3, 1)]
        and len(documents(target)) == 1
    )
    all_mtimes = get_file_mtimes(target)
    compact_closed_days(spark, RUN_DATE, target, [COUNTS])
    assert get_file_mtimes(target) == all_mtimes


def test_compaction_skips_day_until_last_batch_is_committed(spark, target):
    checkpoint_dir = Path(target, "_progress/job/consumer/checkpoint")
    for entry in ("offsets/0", "commits/0", "offsets/1"):
        (checkpoint_dir / entry).mkdir(parents=True)
    assert compact_closed_days(spark, RUN_DATE, target, [COUNTS]) == []
    (checkpoint_dir / "commits/1").touch()
    assert compact_closed_days(spark, RUN_DATE, target, [COUNTS]) != []


def test_partial_compaction_output_is_ignored_then_rewritten(spark, target):
    rows_before = read_closed_day(spark, target)
    revision_dir = Path(target, f"counts/day={CLOSED}/revision=3")
    revision_dir.mkdir()
    # Deliberately truncated to simulate an interrupted write.
    (revision_dir / "part-0.json").write_text('{"id": 0, "bat')
    assert read_closed_day(spark, target) == rows_before
    compact_closed_days(spark, RUN_DATE, target, [COUNTS])
    assert Folder(spark, str(revision_dir)).is_complete()
    assert read_closed_day(spark, target) == rows_before


def test_materialize_writes_to_shared_folder(spark):
    scratch_dir = shared_folder(spark).removeprefix("file:")
    assert all(scratch_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_materialize_and_clean_up_removes_only_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []
    result_df = materialize_and_clean_up(
        spark,
        lambda: intermediate_dfs.append(materialize(input_df))
        or intermediate_dfs[0].filter("id > 0"),
    )
    exists = [
        Folder(spark, df.inputFiles()[0]).exists()
        for df in (input_df, *intermediate_dfs, result_df)
    ]
    assert exists == [True, False, True] and to_sorted_rows(result_df) == [(1,), (2,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
