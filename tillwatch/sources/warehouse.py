"""Batch readers for warehouse tables.

A *source* is either a directory containing one ``<table>.parquet`` file or directory per table, or
``catalog://<database>`` for tables in the session's catalog, such as a Hive metastore.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import text_of
from tillwatch.sources.schemas import DAY_COLUMNS, SCHEMAS, require_columns

CATALOG_PREFIX = "catalog://"


def table_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, source: str, table: str, extra_columns: bool = False
) -> DataFrame:
    """Read a table and cast it to its declared schema, raising ``SchemaError`` if a column is missing.

    Columns outside the schema are dropped unless ``extra_columns`` is true.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    else:
        df = spark.read.parquet(table_path(source, table))
    require_columns(table, df.columns)
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in SCHEMAS[table]
        if df.schema[field.name].dataType != field.dataType
    }
    typed_df = df.withColumns(casts) if casts else df
    return typed_df if extra_columns else typed_df.select(SCHEMAS[table].names)


def read_feed(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read a feed's archived messages as a static DataFrame."""
    return read_table(spark, source, f"{feed}_messages")


def read_sales_tables(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ``(order_lines, order_headers, products)`` tables."""
    return (
        read_table(spark, source, "order_lines"),
        read_table(spark, source, "order_headers"),
        read_table(spark, source, "products"),
    )


def scan_days(
    spark: SparkSession,
    source: str,
    table: str,
    start_date: dt.date | None,
    end_date: dt.date | None,
    extra_columns: bool = False,
) -> DataFrame:
    """Read the rows whose date string is in an inclusive range; ``None`` leaves that end unbounded.

    The date column is compared without casting, so the filter can prune day partitions and Parquet row groups.
    """
    df = read_table(spark, source, table, extra_columns)
    date_col = F.col(DAY_COLUMNS[table])
    if start_date is not None:
        df = df.filter(date_col >= text_of(start_date))
    if end_date is not None:
        df = df.filter(date_col <= text_of(end_date))
    return df


def scan_day(
    spark: SparkSession,
    source: str,
    table: str,
    day: dt.date,
    extra_columns: bool = False,
) -> DataFrame:
    """Read the rows whose date string exactly matches ``day``."""
    return read_table(spark, source, table, extra_columns).filter(
        F.col(DAY_COLUMNS[table]) == text_of(day)
    )
