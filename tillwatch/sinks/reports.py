"""Nightly report storage: one JSON document per day and report, under ``day=<day>/report=<name>``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sinks.folders import Folder
from tillwatch.sinks.scratch import materialize
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sinks.tables import empty_dataframe, replace_partitions


@dataclass(frozen=True)
class DailyReport:
    """A nightly report definition. ``day_column`` is the field that holds its day key."""

    name: str
    schema: str
    day_column: str

    def publish(
        self, df: DataFrame, target: str, index: SearchIndex | None = None
    ) -> None:
        """Write each row as its day's document, overwriting only the matching day and report partitions."""
        documents = df.select(
            *StructType.fromDDL(self.schema).names, F.col(self.day_column).alias("day")
        )
        if index:
            documents = materialize(documents)
            index.put(documents, f"{{day}}-{self.name}", ["day"])
        output_df = documents.withColumn("report", F.lit(self.name))
        replace_partitions(output_df, target, "day", "report", file_format="json")

    def read(
        self, spark: SparkSession, target: str, day: int | None = None
    ) -> DataFrame:
        """Read the published documents for one day, or for all days."""
        root = Folder(spark, target)
        days = [day] if day else root.numbers("day")
        folders = (root / f"day={day_key}" / f"report={self.name}" for day_key in days)
        paths = [folder.path for folder in folders if folder.exists()]
        return (
            spark.read.json(paths, self.schema, mode="FAILFAST")
            if paths
            else empty_dataframe(spark, self.schema)
        )
