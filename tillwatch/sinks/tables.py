"""Partitioned table I/O. Writes use dynamic partition overwrite, so reruns are idempotent."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sinks.folders import Folder


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect this and eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def replace_partitions(
    df: DataFrame,
    path: str,
    *partition_columns: str,
    file_format: str = "parquet",
    observing: tuple[Observation, Column] | None = None,
    rebalance: bool = True,
) -> None:
    """Write ``df`` partitioned by ``partition_columns``, overwriting only the partitions present in the data.

    Rebalancing writes one file per small partition and splits large partitions across tasks. Disable
    ``rebalance`` if the data is already distributed this way.
    ``observing`` is an (observation, metric) pair to collect during the write.
    """
    balanced_df = df.hint("rebalance", *partition_columns) if rebalance else df
    (
        (balanced_df.observe(*observing) if observing else balanced_df)
        .write.partitionBy(*partition_columns)
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
        .save(path, file_format, "overwrite")
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a partitioned Parquet table, or return an empty DataFrame if the path does not exist."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)
