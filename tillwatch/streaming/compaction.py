"""Small-file compaction for live tables, which accumulate a new directory with every batch.

A closed day partition is replaced in two steps: the new rows are written to a hidden staging directory, then
Spark overwrites the partition from that copy. If the process stops at any point, one of the two locations
holds the complete day, and the next run recovers from it.
"""

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import to_day_key
from tillwatch.session import run_concurrently
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.live_tables import (
    APPLIED_MARKER,
    STAGING_DIR,
    LiveTable,
    StagedDay,
    revision_of,
)
from tillwatch.streaming.runner import get_uncommitted_batch_ids


def compact_closed_days(
    spark: SparkSession, run_date: dt.date, target: str, tables: Iterable[LiveTable]
) -> list[str]:
    """Compact day partitions before ``run_date`` to the latest version of each row; return the compacted paths.

    Open days are untouched, and reruns are no-ops. A day is deferred to the next run if a job modifies it
    concurrently or may still replay its latest revision. Writes during the overwrite itself are not safe,
    so stop any jobs that still write to closed days while compacting.
    """

    def compact_day(table: LiveTable, day: int, revisions: list[int]) -> list[str]:
        folder = Folder(spark, target) / table.name / f"day={day}"
        if len(folder.names()) == 1 or revisions[-1] in map(
            revision_of, get_uncommitted_batch_ids(spark, target)
        ):
            return []
        replaced = replace_day(
            table, table.read(spark, target, [day]), target, day, after=revisions[-1]
        )
        return [folder.path] if replaced else []

    compacted_paths = []
    for table in (table for table in tables if table.period == "day"):
        recover_staged_days(spark, target, table)
        closed_day_revisions = {
            day: revisions
            for day, revisions in table.revisions(spark, target).items()
            if day < to_day_key(run_date)
        }
        compacted_paths += sum(
            run_concurrently(
                spark,
                lambda day: compact_day(table, day, closed_day_revisions[day]),
                closed_day_revisions,
            ),
            [],
        )
    return compacted_paths


def replace_day(
    table: LiveTable,
    df: DataFrame,
    target: str,
    day: int,
    after: int,
    rebalance: bool = True,
) -> bool:
    """Replace a day partition with ``df`` if its latest revision is still ``after``; return whether it was replaced."""
    spark, revision = df.sparkSession, after | 1
    root = Folder(spark, target) / table.name
    staging_dir = root / STAGING_DIR / f"{day}-{revision}-{uuid.uuid4().hex}"
    with staging_dir.made_until_done():
        table.write_whole(df, staging_dir / "rows", rebalance)
        is_unchanged = get_latest_revision(spark, target, table, day) == after
        if is_unchanged:
            staging_dir.mark_complete()
            _overwrite_day(table, root, StagedDay(day, revision, staging_dir))
    return is_unchanged


def recover_staged_days(spark: SparkSession, target: str, table: LiveTable) -> None:
    """Finish interrupted partition replacements. Staged copies are retained and marked as applied."""
    root = Folder(spark, target) / table.name
    for staged in table.staged_days(root):
        if get_latest_revision(spark, target, table, staged.day) <= staged.revision:
            _overwrite_day(table, root, staged)
        else:
            # A job has written newer revisions since staging, so restore the staged copy as an earlier revision.
            table.write_whole(
                table.staged_rows(staged),
                table.folder(root, staged.day, staged.revision),
            )
        (staged.folder / APPLIED_MARKER).create()


def get_latest_revision(
    spark: SparkSession, target: str, table: LiveTable, day: int
) -> int:
    return table.revisions(spark, target, [day]).get(day, [0])[-1]


def _overwrite_day(table: LiveTable, root: Folder, staged: StagedDay) -> None:
    writer = table.staged_rows(staged).write.options(
        partitionOverwriteMode="static", ignoreNullFields=False
    )
    writer.partitionBy("revision").save(
        (root / f"day={staged.day}").path, table.file_format, "overwrite"
    )
    table.folder(root, staged.day, staged.revision).mark_complete()
