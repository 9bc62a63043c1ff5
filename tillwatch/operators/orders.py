"""Join order lines to their headers and prices.

Revenue is defined over every combination of a line, a same-day header and a price row, so duplicate rows
multiply it. Unless those combinations are themselves the output, each side is pre-aggregated and the row
counts are multiplied instead, which prevents a heavily duplicated order or product from causing a join explosion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwatch.functions.shop import ANDROID, IOS, PC, platform, total
from tillwatch.operators.day_parts import join_by_day
from tillwatch.operators.frames import filter_valid_days
from tillwatch.operators.joins import hash_lookup_join, repartition_by_keys, lookup_join

# Composite order key: lines and headers match only if their date strings are also identical.
ORDER = ["order_id", "order_date"]


def filter_valid_order_keys(rows: DataFrame) -> DataFrame:
    """Drop lines or headers with a null order ID or date, which can never match in a join."""
    return rows.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())


def _select_order_products(lines: DataFrame) -> DataFrame:
    return filter_valid_order_keys(lines).select(*ORDER, "product_id")


def lines_with_client(
    lines: DataFrame,
    headers: DataFrame,
    *extra_cols: str,
    days: Sequence[Row] | None = None
) -> DataFrame:
    """Join each line to every header of its order on the same valid ``day``; ``extra_cols`` keeps more line columns.

    If ``days`` gives per-day sizes, the output is split into balanced partitions by day (see :func:`join_by_day`).
    """
    valid_headers = filter_valid_days(
        headers.select(*ORDER, "user_name", "client"), "order_date"
    )
    order_lines = lines.select(*ORDER, "product_id", "cart_position", *extra_cols)
    return (
        order_lines.join(valid_headers, ORDER)
        if days is None
        else join_by_day(order_lines, valid_headers, ORDER, days)
    )


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join each line to every price row of its product. Lines for unlisted products are dropped."""
    listings = products.select(
        F.col("productid").alias("product_id"), "category", "price"
    )
    return hash_lookup_join(lines, listings, ["product_id"])


def filter_by_clients(rows: DataFrame, *clients: str) -> DataFrame:
    """Filter to rows whose client exactly matches one of ``clients``."""
    return rows.filter(F.col("client").isin(*clients))


def price_list(products: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate by product and ``group_cols`` to the ``listings`` count, summed ``price`` and ``lowest_price``."""
    return (
        products.filter(F.col("productid").isNotNull())
        .groupBy(F.col("productid").alias("product_id"), *group_cols)
        .agg(
            F.count("*").alias("listings"),
            total("price").alias("price"),
            F.min("price").alias("lowest_price"),
        )
    )


def line_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``units`` (matching price rows) and ``money`` (their sum) per ``category`` for each listed product's lines."""
    priced = hash_lookup_join(
        _select_order_products(lines), price_list(products, "category"), ["product_id"]
    )
    return priced.select(
        *ORDER,
        "product_id",
        "category",
        F.col("listings").alias("units"),
        F.col("price").alias("money")
    )


def order_partitioning_row_count(lines: DataFrame, headers: DataFrame) -> int:
    """Return the ``count`` that co-partitions lines and headers into bounded partitions that join without a reshuffle."""
    return max(lines.count(), headers.count())


def order_values(
    lines: DataFrame, products: DataFrame, count: int | None = None
) -> DataFrame:
    """Aggregate each order to its ``line_rows``, ``units`` (pairs of a line and a price row) and total ``money``."""
    priced = hash_lookup_join(
        _select_order_products(lines), price_list(products), ["product_id"], "left"
    )
    # Partial aggregation before the shuffle would hold an entry for every order of a hot product in that product's task.
    return (
        repartition_by_keys(priced, ORDER, count or lines.count())
        .groupBy(ORDER)
        .agg(
            F.count("*").alias("line_rows"),
            total("listings").alias("units"),
            total("price").alias("money"),
        )
    )


def _is_min_client(client: str) -> Column:
    return F.bool_or(F.col("client") == client) & F.bool_and(F.col("client") >= client)


def aggregate_order_headers(headers: DataFrame, count: int | None = None) -> DataFrame:
    """Aggregate each order on a valid ``day`` to its minimum ``client``, that client's ``platform`` and header counts.

    Spark uses a sort aggregate for a string minimum, so selecting ``client`` buffers all of an order's headers in one
    task (see :func:`order_clients`). The other columns need one entry per order, regardless of duplicates.
    """
    aggregated = (
        repartition_by_keys(
            filter_valid_order_keys(headers), ORDER, count or headers.count()
        )
        .groupBy(ORDER)
        .agg(
            F.min("client").alias("client"),
            F.when(_is_min_client(PC), PC)
            .when(_is_min_client(IOS), IOS)
            .otherwise(ANDROID)
            .alias("platform"),
            F.count("*").alias("header_rows"),
            F.count_if(F.col("client") == PC).alias("pc_rows"),
            F.count_if(F.col("client") == IOS).alias("ios_rows"),
        )
    )
    return filter_valid_days(aggregated, "order_date")


def order_clients(headers: DataFrame) -> DataFrame:
    """Deduplicate headers by order and ``client``, for jobs that need an order's client but not its header count."""
    return repartition_by_keys(
        filter_valid_order_keys(headers).select(*ORDER, "client"),
        ORDER,
        headers.count(),
    ).distinct()


def matched_orders(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join :func:`order_values` to :func:`aggregate_order_headers`: one row per order with both a line and a header."""
    count = order_partitioning_row_count(lines, headers)
    # Aggregated headers are bounded per partition, so a hash join is safe. A sort-merge join would buffer both sides.
    return order_values(lines, products, count).join(
        aggregate_order_headers(headers, count).hint("shuffle_hash"), ORDER
    )


def order_counts() -> list[Column]:
    """Return aggregate expressions over :func:`matched_orders` for the order count, in total and per platform."""
    orders = F.count("*")
    pc = F.count_if(F.col("platform") == PC)
    ios = F.count_if(F.col("platform") == IOS)
    return [
        orders.alias("total_orders"),
        pc.alias("pc_count"),
        ios.alias("ios_count"),
        (orders - pc - ios).alias("android_count"),
    ]


def revenues() -> list[Column]:
    """Return aggregate expressions over :func:`matched_orders` for revenue, in total and by each header's platform."""
    revenue, pc, ios = (
        total(F.col("money") * F.col(count_col))
        for count_col in ("header_rows", "pc_rows", "ios_rows")
    )
    sums = {
        "money_sum": revenue,
        "pc_money": pc,
        "ios_money": ios,
        "android_money": revenue - pc - ios,
    }
    return [amount.cast("double").alias(name) for name, amount in sums.items()]


def attribute_values(
    values: DataFrame, headers: DataFrame, *group_cols: str, count: int | None = None
) -> DataFrame:
    """Attribute line or order values to their headers' ``user_name``, ``platform`` or both.

    Adds the valid ``day``. Orders with no priced line are dropped, and duplicate headers multiply the values. Each task
    holds one header partition, sized by ``count`` (see :func:`order_partitioning_row_count`), and streams the values.
    """
    count = count or headers.count()
    valid_headers = repartition_by_keys(
        filter_valid_order_keys(headers).withColumn("platform", platform()),
        ORDER,
        count,
    )
    valid_headers = filter_valid_days(
        valid_headers.groupBy(*ORDER, *group_cols).count(), "order_date"
    )
    matched = repartition_by_keys(values.filter(F.col("units") > 0), ORDER, count).join(
        valid_headers.hint("shuffle_hash"), ORDER
    )
    return matched.withColumns(
        {name: F.col(name) * F.col("count") for name in ("units", "money")}
    ).drop("count")


def attribute_order_values(
    lines: DataFrame, headers: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute :func:`order_values` and apply :func:`attribute_values` without a shuffle in between."""
    count = order_partitioning_row_count(lines, headers)
    return attribute_values(
        order_values(lines, products, count), headers, *group_cols, count=count
    )


def fulfilled_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return headers with a non-null user whose order has a line on the same valid ``day``."""
    user_headers = filter_valid_days(
        headers.filter(F.col("user_name").isNotNull()), "order_date"
    )
    return lookup_join(
        user_headers, filter_valid_order_keys(lines).select(ORDER).distinct(), ORDER
    )


def purchases(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return distinct purchases as ``user_name``, ``product_id`` and valid ``day``."""
    count = lines.count()
    buyers = (
        filter_valid_order_keys(headers)
        .filter(F.col("user_name").isNotNull())
        .select(*ORDER, "user_name")
    )
    order_products = _select_order_products(lines).filter(
        F.col("product_id").isNotNull()
    )
    # A single shuffle per side serves both the deduplication and the join.
    buyers, order_products = (
        repartition_by_keys(side, ORDER, count).distinct()
        for side in (buyers, order_products)
    )
    matched = order_products.join(
        filter_valid_days(buyers, "order_date"), ORDER
    ).select("user_name", "product_id", "day")
    return repartition_by_keys(matched, ["user_name", "product_id"], count).distinct()


def basket_contents(lines: DataFrame) -> DataFrame:
    """Return distinct ``order_id`` and ``product_id`` pairs, regardless of date.

    The output is partitioned by basket, so a later count by basket shuffles one row per basket, not one per product.
    """
    return repartition_by_keys(
        lines.select("order_id", "product_id").dropna(), ["order_id"], lines.count()
    ).distinct()


def numbered_baskets(lines: DataFrame) -> DataFrame:
    """Return :func:`basket_contents` as a numeric ``basket`` ID, a ``product_id`` and the basket's ``size``.

    Closely spaced numeric IDs take fewer shuffle bytes than order IDs. They are non-deterministic, so materialize
    the result before reading it twice.
    """
    rows = (
        basket_contents(lines)
        .sortWithinPartitions("order_id")
        .withColumn("row", F.monotonically_increasing_id())
    )
    window = Window.partitionBy("order_id")
    return rows.select(
        F.min("row").over(window).alias("basket"),
        "product_id",
        F.count("*").over(window).alias("size"),
    )
