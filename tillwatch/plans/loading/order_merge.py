"""Upserts from the order feed into the warehouse's order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import (
    day_key,
    day_text,
    parse_day,
    utc_date,
    utc_day_key,
)
from tillwatch.functions.shop import coalesce_zero
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.messages import is_ok, parse_orders, filter_well_formed
from tillwatch.sinks.scratch import materialize, new_scratch_path
from tillwatch.sinks.tables import replace_partitions
from tillwatch.sinks.versions import VersionedTable
from tillwatch.sources.schemas import MESSAGE_SCHEMA, MESSAGE_ID
from tillwatch.sources.warehouse import read_table

MERGED_LINES_SCHEMA = "order_id string, product_id string, cart_position int, order_date string, origin string"
LINE_KEY = ["order_id", "cart_position"]


def merge_order_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the order feed into a stored copy of the order lines, and return the stored table.

    This inserts today's lines and those missing from the warehouse, and replaces duplicates. ``origin`` records
    whether a row was ``kept``, ``inserted`` or ``replaced``. Messages that don't identify a line go to
    ``quarantine/order_feed``. The copy is created on the first run; later runs merge into it.
    """
    target = target or new_scratch_path(spark, "warehouse")
    table = VersionedTable(spark, f"{target}/merged_order_lines", MERGED_LINES_SCHEMA)
    if not table.exists():
        table.commit(
            _with_day_partition(
                read_table(spark, source, "order_lines").withColumn(
                    "origin", F.lit("kept")
                )
            )
        )

    validated = validate_order_messages(read_table(spark, source, "order_messages"))
    rejected = validated.filter(~is_ok()).select(
        *MESSAGE_SCHEMA.names, "status", utc_day_key("ts").alias("day")
    )
    replace_partitions(rejected, f"{target}/quarantine/order_feed", "day")

    upsert_lines(table, get_latest_lines(filter_well_formed(validated)))
    return table.read()


def validate_order_messages(messages: DataFrame) -> DataFrame:
    """Parse order messages, also marking as invalid those with an empty id or without a numeric position."""
    status = (
        F.when((F.col("order_id") == "") | (F.col("product_id") == ""), "empty_id")
        .when(is_ok() & F.isnull("cart_position"), "bad_position")
        .otherwise(F.col("status"))
    )
    return parse_orders(messages).withColumn("status", status)


def get_latest_lines(valid_messages: DataFrame) -> DataFrame:
    """Return the line from the latest message for each order and cart position."""
    latest = valid_messages.groupBy(LINE_KEY).agg(
        F.max(F.struct("ts", *MESSAGE_ID, "product_id")).alias("newest")
    )
    return latest.select(
        *LINE_KEY,
        "newest.product_id",
        day_text(utc_date("newest.ts")).alias("order_date"),
    )


def upsert_lines(table: VersionedTable, lines: DataFrame) -> None:
    """Upsert each line, replacing all stored rows with the same key in any day partition.

    The full-table scan reads only the key columns, and only the partitions that gain or lose a row are
    rewritten.
    """
    lines = materialize(_with_day_partition(lines))
    matched = materialize(
        _with_day_partition(table.read().join(lines, LINE_KEY, "semi")).select(
            *LINE_KEY, "part"
        )
    )
    affected_days = {
        row.part
        for row in union_by_name(lines, matched).select("part").distinct().collect()
    }

    replaced_keys = matched.select(
        *LINE_KEY, F.lit("replaced").alias("origin")
    ).distinct()
    upserts = lines.join(replaced_keys, LINE_KEY, "left").fillna({"origin": "inserted"})
    unchanged = _with_day_partition(
        table.read(affected_days).join(lines, LINE_KEY, "anti")
    )
    table.commit(union_by_name(unchanged, upserts), replacing=affected_days)


def _with_day_partition(lines: DataFrame) -> DataFrame:
    """Add the partition column ``part``: the day key, or 0 for an invalid day."""
    return lines.withColumn(
        "part", coalesce_zero(day_key(parse_day(F.col("order_date"))))
    )
