"""Merge-on-read tables updated by streaming jobs, stored under ``<name>/day=<day>/revision=<number>``.

Each micro-batch writes only its changed rows to its own partition. A replayed batch overwrites
that partition, so writes are idempotent, and readers take the latest revision of each key.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.frames import union_by_name
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sinks.tables import empty_dataframe, replace_partitions

# The partition values to select: days, or whichever period the table is partitioned by. None selects all.
Periods = Collection[int] | None
Revisions = dict[int, list[int]]

# A job compacts a period into one snapshot when reading it back requires more than this many revisions.
FOLD_AFTER = 12

# While a day is being replaced, its new rows are staged in ``_staged/<day>-<revision>-<token>/rows`` inside the table.
STAGING_DIR = "_staged"
APPLIED_MARKER = "_APPLIED"


def revision_of(batch_id: int) -> int:
    """Return a batch's revision. Batches use even numbers, reserving the odd ones for compacted snapshots."""
    return 2 * batch_id


class StagedDay(NamedTuple):
    day: int
    revision: int
    folder: Folder


@dataclass(frozen=True)
class LiveTable:
    """The layout of one live table. Rows have a numeric period column in addition to the columns in ``schema``.

    :param key: the columns that identify a row within its period. If empty, the table is append-only.
    :param whole_days: each batch fully rewrites the days it touches, so only their latest revisions are read.
    :param documents: the rows are dashboard documents, stored as JSON instead of Parquet.
    :param period: the partition column. Tables that jobs read back are partitioned more finely than by day.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    whole_days: bool = False
    documents: bool = False
    period: str = "day"

    @property
    def file_format(self) -> str:
        return "json" if self.documents else "parquet"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self, spark: SparkSession, target: str) -> bool:
        return (Folder(spark, target) / self.name).exists()

    def write(self, rows: DataFrame, target: str, batch_id: int) -> list[int]:
        """Write a batch's new and changed rows and return their periods. A ``withdrawn`` row is a tombstone for its key."""
        tombstone_cols = [name for name in rows.columns if name == "withdrawn"]
        observation = Observation()
        versioned_df = rows.select(
            *self.columns,
            *tombstone_cols,
            self.period,
            F.lit(revision_of(batch_id)).alias("revision"),
        )
        observe_args = observation, F.collect_set(self.period).alias("periods")
        path = f"{target}/{self.name}"
        replace_partitions(
            versioned_df,
            path,
            self.period,
            "revision",
            file_format=self.file_format,
            observing=observe_args,
        )
        return observation.get["periods"]

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, target: str, batch_id: int
    ) -> None:
        """Write the diff from ``old_df`` to ``new_df`` as upserts, with tombstones for deleted keys."""
        key_struct = F.struct(self.period, *self.key).alias("identity")
        value_struct = F.struct(
            *(name for name in self.columns if name not in self.key)
        )
        changes = (
            old_df.select(key_struct, value_struct.alias("old"))
            .join(
                new_df.select(key_struct, value_struct.alias("new")), "identity", "full"
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
        )
        self.write(
            changes.select("identity.*", "new.*", F.isnull("new").alias("withdrawn")),
            target,
            batch_id,
        )

    def read(
        self,
        spark: SparkSession,
        target: str,
        periods: Periods = None,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Read the current rows of the selected periods, or their state before the given batch."""
        root = Folder(spark, target) / self.name
        revisions = self.revisions(spark, target, periods, before_batch)
        return self._current(root, revisions, periods)

    def recall(
        self, spark: SparkSession, target: str, periods: Periods, batch_id: int
    ) -> DataFrame:
        """Read the state before a batch, first compacting periods with too many revisions to keep reads cheap.

        Readers switch to a compacted snapshot only once it is marked complete, so an interruption loses no data.
        """
        root = Folder(spark, target) / self.name
        revisions = self.revisions(spark, target, periods, batch_id)
        for period, revs in revisions.items():
            if len(revs) > FOLD_AFTER:
                snapshot_dir = self.folder(root, period, revs[-1] + 1)
                self.write_whole(
                    self._current(root, {period: revs}, [period]), snapshot_dir
                )
                revisions[period] = [revs[-1] + 1]
        return self._current(root, revisions, periods)

    def read_stored(self, spark: SparkSession, target: str) -> DataFrame:
        """Return every row that a reader must scan, including superseded ones, with its revision."""
        root = Folder(spark, target) / self.name
        return self._with_staged(
            self._load(root, self.revisions(spark, target)), self.staged_days(root)
        )

    def read_batch(
        self, spark: SparkSession, target: str, batch_id: int, periods: Collection[int]
    ) -> DataFrame:
        """Read the rows that one batch wrote to the periods returned by :meth:`write`."""
        rows = self._load(
            Folder(spark, target) / self.name,
            {period: [revision_of(batch_id)] for period in periods},
        )
        return rows.select(*self.columns, self.period, "revision")

    def mirror(self, versioned_df: DataFrame, index: SearchIndex) -> None:
        """Upsert rows into the search index by key, if the table holds documents. Rows must include their revision."""
        if self.documents:
            index.put(
                versioned_df,
                f"{self.name}-{{day}}",
                ["day", *(self.key or ["revision"])],
            )

    def write_whole(
        self, rows: DataFrame, snapshot_dir: Folder, rebalance: bool = True
    ) -> None:
        """Write a full snapshot of one period to a directory, and only then mark it complete.

        Rows read from a single revision were balanced when it was written and need no ``rebalance``.
        """
        output_df = rows.select(self.columns)
        writer = (output_df.hint("rebalance") if rebalance else output_df).write.option(
            "ignoreNullFields", False
        )
        writer.save(snapshot_dir.path, self.file_format, "overwrite")
        snapshot_dir.mark_complete()

    def staged_days(self, root: Folder, days: Periods = None) -> list[StagedDay]:
        """List the staged day snapshots that are complete but not yet applied. Readers use them in the meantime."""
        folders = {
            name: root / STAGING_DIR / name for name in (root / STAGING_DIR).names()
        }
        snapshots = (
            StagedDay(*map(int, name.split("-")[:2]), folder)
            for name, folder in folders.items()
        )
        selected = (
            staged for staged in snapshots if days is None or staged.day in days
        )
        return [
            staged
            for staged in selected
            if staged.folder.is_complete()
            and not (staged.folder / APPLIED_MARKER).exists()
        ]

    def staged_rows(self, staged: StagedDay) -> DataFrame:
        rows = staged.folder.spark.read.load(
            (staged.folder / "rows").path,
            self.file_format,
            self.schema,
            mode="FAILFAST",
        )
        return rows.withColumn("revision", F.lit(staged.revision))

    def folder(self, root: Folder, period: int, revision: int) -> Folder:
        return root / f"{self.period}={period}" / f"revision={revision}"

    def revisions(
        self,
        spark: SparkSession,
        target: str,
        periods: Periods = None,
        before_batch: int | None = None,
    ) -> Revisions:
        """Return each selected period's revisions from its latest complete snapshot onwards, ascending."""
        root = Folder(spark, target) / self.name
        selected = (
            root.numbers(self.period)
            if periods is None
            else periods if root.exists() else ()
        )
        return {
            period: revs
            for period in selected
            if (revs := self._needed(root, period, before_batch))
        }

    def _needed(self, root: Folder, period: int, before_batch: int | None) -> list[int]:
        required_revs = []
        for rev in self._newest_first(root, period, before_batch):
            is_snapshot = rev % 2 == 1
            if not is_snapshot or self.folder(root, period, rev).is_complete():
                required_revs.append(rev)
                if is_snapshot or self.whole_days:
                    break
        return required_revs[::-1]

    def _newest_first(
        self, root: Folder, period: int, before_batch: int | None
    ) -> Iterator[int]:
        """Yield candidate revisions, latest first. Probe recent ones by number to avoid listing a frequently updated period."""
        limit = float("inf") if before_batch is None else revision_of(before_batch)
        while (
            before_batch is not None and self.folder(root, period, limit - 2).exists()
        ):
            yield from (limit - 1, limit - 2)
            limit -= 2
        stored_revs = (root / f"{self.period}={period}").numbers("revision")
        yield from (rev for rev in reversed(stored_revs) if rev < limit)

    def _load(self, root: Folder, revisions: Revisions) -> DataFrame:
        schema = (
            f"{self.schema}, withdrawn boolean, {self.period} bigint, revision bigint"
        )
        paths = [
            self.folder(root, period, rev).path
            for period, revs in revisions.items()
            for rev in revs
        ]
        if not paths:
            return empty_dataframe(root.spark, schema)
        return root.spark.read.load(
            paths, self.file_format, schema, basePath=root.path, mode="FAILFAST"
        )

    def _with_staged(self, rows: DataFrame, staged_days: list[StagedDay]) -> DataFrame:
        for staged in staged_days:
            retained_df = rows.filter(
                (F.col("day") != staged.day) | (F.col("revision") > staged.revision)
            )
            rows = union_by_name(
                retained_df,
                self.staged_rows(staged).withColumn("day", F.lit(staged.day)),
            )
        return rows

    def _current(
        self, root: Folder, revisions: Revisions, periods: Periods
    ) -> DataFrame:
        staged_days = self.staged_days(root, periods)
        rows = self._with_staged(self._load(root, revisions), staged_days)
        if self.key and (
            staged_days or any(len(revs) > 1 for revs in revisions.values())
        ):
            dedup_window = Window.partitionBy(self.period, *self.key).orderBy(
                F.desc("revision")
            )
            rows = rows.withColumn("age", F.row_number().over(dedup_window)).filter(
                F.col("age") == 1
            )
        return rows.filter(~F.col("withdrawn").eqNullSafe(True)).select(
            *self.columns, self.period
        )
