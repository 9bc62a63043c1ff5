"""Corpus table access, and helpers for DataFrames that may have arbitrary extra columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.running import with_range_blocks, running_sums
from tillwatch.sources.warehouse import CATALOG_PREFIX, table_path


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read all columns of a table from a Parquet directory or from ``catalog://<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return spark.read.parquet(table_path(source, table))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the text operators expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group. ``order_by`` must have no ties. Large groups span multiple tasks."""
    blocks_df = with_range_blocks(df, [*keys, *order_by]).withColumn(
        output_col, F.lit(1)
    )
    cumulative_df = running_sums(blocks_df, keys, order_by, output_col)
    return cumulative_df.withColumn(output_col, F.col(f"{output_col}_so_far") - 1).drop(
        f"{output_col}_so_far", f"{output_col}_overall"
    )
