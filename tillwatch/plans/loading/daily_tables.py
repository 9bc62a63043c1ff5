"""Jobs that load warehouse extracts into tables partitioned by day."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import day_key
from tillwatch.functions.shop import platform
from tillwatch.operators.day_parts import day_sizes
from tillwatch.operators.frames import filter_valid_days, union_by_name
from tillwatch.operators.joins import repartition_by_keys
from tillwatch.operators.orders import lines_with_client, priced_lines
from tillwatch.session import run_concurrently
from tillwatch.sinks.scratch import new_scratch_path
from tillwatch.sinks.tables import read_partitions, replace_partitions
from tillwatch.sources.schemas import DAY_COLUMNS
from tillwatch.sources.warehouse import read_sales_tables, read_table, table_path


def load_daily_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extract_name: str | None = None,
) -> DataFrame:
    """Validate the four dated extracts, write them partitioned by day, and return the written row counts.

    The target has the layout of a warehouse source, so a nightly job reads only its own day's partition.
    Rows without a valid day go to ``quarantine/<table>/extract=<name>``, where the name defaults to a hash of
    the source path. All four schemas are validated before anything is written. A rerun overwrites the partitions
    it covers and its own quarantine, even if the extract has changed since.
    """
    target = target or new_scratch_path(spark, "warehouse")
    extracts = {
        table: read_table(spark, source, table, extra_columns=True)
        for table in DAY_COLUMNS
    }
    name = (
        extract_name
        or f"source-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
    )
    return union_by_name(
        *run_concurrently(
            spark, lambda table: _load(extracts[table], name, table, target), extracts
        )
    )


def _load(extract: DataFrame, name: str, table: str, target: str) -> DataFrame:
    spark = extract.sparkSession
    day_column = DAY_COLUMNS[table]
    raw_date = F.col(day_column)
    valid_days = filter_valid_days(
        extract.select(day_column).distinct(), day_column
    ).select(day_column)
    days = sorted(row[day_column] for row in valid_days.collect())
    is_valid = raw_date.isin(days)

    path = table_path(target, table)
    replace_partitions(extract.filter(is_valid), path, day_column)
    loaded = read_partitions(spark, path, extract.schema).filter(is_valid)

    quarantine_path = f"{target}/quarantine/{table}/extract={name}"
    status = F.when(raw_date.isNull(), "null_day").otherwise("bad_day")
    rejected = extract.filter(raw_date.isNull() | ~is_valid).withColumn(
        "load_status", status
    )
    rejected.hint("rebalance").write.parquet(quarantine_path, "overwrite")

    written = union_by_name(
        loaded.withColumn("load_status", F.lit("loaded")),
        read_partitions(spark, quarantine_path, rejected.schema),
    )
    date = F.when(F.col("load_status") == "loaded", raw_date.try_cast("long"))
    return (
        repartition_by_keys(written, written.columns, extract.count())
        .groupBy(written.columns)
        .agg(F.count("*").alias("row_copies"))
        .groupBy(
            F.lit(table).alias("table_name"),
            F.col("load_status").alias("status"),
            date.alias("date"),
        )
        .agg(
            F.sum("row_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
    )


def priced_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the sales fact table: every order line with its buyer, platform and price.

    It has a row for every combination of a line, a same-day header and a price row, so its prices sum
    to the nightly report's revenue. A rerun overwrites the partitions it covers. Returns the stored table.
    """
    lines, headers, products = read_sales_tables(spark, source)
    sizes_by_day = day_sizes(lines, headers)
    # Join the headers last, in the write stage, so the full rows are never shuffled.
    sales = lines_with_client(
        priced_lines(lines, products), headers, "category", "price", days=sizes_by_day
    )
    # Cluster rows by order so that their repeated values compress well.
    sorted_sales = sales.withColumn("order_date", day_key("day")).sortWithinPartitions(
        "order_date", "order_id"
    )
    facts = sorted_sales.select(
        "order_date",
        "order_id",
        "product_id",
        "cart_position",
        "user_name",
        "client",
        platform().alias("platform"),
        "category",
        F.col("price").cast("double"),
    )
    path = table_path(
        target or new_scratch_path(spark, "warehouse"), "priced_order_lines"
    )
    replace_partitions(facts, path, "order_date", rebalance=False)
    return read_partitions(spark, path, facts.schema).select(facts.columns)
