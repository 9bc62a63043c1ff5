"""Small snapshot tables that a streaming job rewrites every batch, under ``<name>/slot=<n>/batch=<id>``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sinks.folders import Folder
from tillwatch.sinks.tables import empty_dataframe

# Slots are reused round-robin to bound storage. Readers have this many batches before a snapshot is overwritten.
SLOTS = 16


@dataclass(frozen=True)
class SnapshotTable:
    """A table that scales with host or day count, not message volume. Assumed to stay non-empty once populated."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def write(self, rows: DataFrame, target: str, batch_id: int) -> DataFrame:
        """Write the snapshot for a batch and read it back."""
        slot = (
            Folder(rows.sparkSession, target) / self.name / f"slot={batch_id % SLOTS}"
        )
        snapshot = rows.select(*self.columns, F.lit(batch_id).alias("batch"))
        snapshot.write.partitionBy("batch").option(
            "partitionOverwriteMode", "static"
        ).parquet(slot.path, "overwrite")
        slot.mark_complete()
        return self.read(rows.sparkSession, target, before_batch=batch_id + 1)

    def read(
        self, spark: SparkSession, target: str, before_batch: int | None = None
    ) -> DataFrame:
        """Read the latest complete snapshot, or the one immediately preceding ``before_batch`` if given."""
        root = Folder(spark, target) / self.name
        if before_batch is None:
            slots = (root / f"slot={slot_id}" for slot_id in range(SLOTS))
            committed_batch_ids = (
                batch
                for slot in slots
                if slot.is_complete()
                for batch in slot.numbers("batch")
            )
            batch_id = max(committed_batch_ids, default=-1)
        else:
            batch_id = before_batch - 1
        folder = root / f"slot={batch_id % SLOTS}" / f"batch={batch_id}"
        return (
            spark.read.schema(self.schema).parquet(folder.path)
            if folder.exists()
            else empty_dataframe(spark, self.schema)
        )
