"""Versioned copy-on-write tables that batch jobs merge into.

A merge reads the table it modifies, so overwriting in place would not be crash-safe. Instead, it writes
the affected partitions to a new directory, then commits by writing a manifest that lists the directory
of each partition. Readers see the previous version until the manifest is complete.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sinks.folders import Folder
from tillwatch.sinks.tables import empty_dataframe, replace_partitions


@dataclass(frozen=True)
class VersionedTable:
    """A table partitioned by a numeric ``part`` column. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        return self._newest_version() is not None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally restricted to ``partitions``."""
        paths = [
            f"{self.path}/{entry}"
            for entry in self._contents()
            if partitions is None or _parse_partition_value(entry) in partitions
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(self, df: DataFrame, replacing: Collection[int] | None = None) -> None:
        """Replace the partitions in ``replacing`` (default: all) with ``df``, which must have a ``part`` column."""
        data_dir = f"rows/{uuid.uuid4().hex}"
        folder = Folder(self.spark, self.path) / data_dir
        replace_partitions(
            df.select(*StructType.fromDDL(self.schema).names, "part"),
            folder.path,
            "part",
        )

        retained_entries = (
            []
            if replacing is None
            else [
                entry
                for entry in self._contents()
                if _parse_partition_value(entry) not in replacing
            ]
        )
        entries = retained_entries + [f"{data_dir}/{name}" for name in folder.names()]
        version = max(self._versions.numbers("version"), default=0) + 1
        manifest = self.spark.range(1, numPartitions=1).select(
            F.lit("\n".join(entries))
        )
        manifest.write.text((self._versions / f"version={version}").path)

    @property
    def _versions(self) -> Folder:
        return Folder(self.spark, self.path) / "versions"

    def _newest_version(self) -> Folder | None:
        versions_desc = (
            self._versions / f"version={n}"
            for n in reversed(self._versions.numbers("version"))
        )
        return next(
            (version for version in versions_desc if version.is_complete()), None
        )

    def _contents(self) -> list[str]:
        """Return the partition directories in the latest manifest, relative to the table root."""
        version = self._newest_version()
        return (
            self.spark.read.text(version.path, wholetext=True).first().value.split()
            if version
            else []
        )


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
