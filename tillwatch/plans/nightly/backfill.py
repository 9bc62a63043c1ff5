"""Backfill the nightly reports over a date range."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.accounts import daily_active_users, daily_registrations
from tillwatch.operators.frames import (
    date_range,
    date_spine,
    filter_valid_days,
    union_by_name,
)
from tillwatch.operators.ranking import top_three_to_maps
from tillwatch.plans.nightly import reports
from tillwatch.sinks.scratch import materialize, new_scratch_path
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sources.schemas import DAY_COLUMNS
from tillwatch.sources.warehouse import read_table, scan_days


def daily_reports_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Publish all four nightly reports for every day in a range, and return them joined on date.

    An omitted bound defaults to the earliest or latest valid day in the dated tables. All days are
    aggregated in a single pass by grouping on the day. The job is idempotent: rerunning it, even after an
    interruption, leaves one document per day and report.
    """
    if first and last and first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    target = target or new_scratch_path(spark, "reports")
    tables = {
        table: scan_days(
            spark, source, table, first, last, extra_columns=table == "logins"
        )
        for table in DAY_COLUMNS
    }

    date_strings = union_by_name(
        *(
            df.select(F.col(DAY_COLUMNS[table]).alias("text"))
            for table, df in tables.items()
        )
    )
    explicit_bounds = (
        date_range(spark, bound, bound) for bound in (first, last) if bound
    )
    days = materialize(
        date_spine(
            union_by_name(
                filter_valid_days(date_strings.distinct(), "text"), *explicit_bounds
            )
        )
    )

    lines = tables["order_lines"]
    products = read_table(spark, source, "products")
    summary = materialize(
        reports.daily_sales(lines, tables["order_headers"], products, days)
        .join(
            reports.fill_missing_days(
                days, daily_active_users(tables["logins"]).select("day", "dau")
            ),
            "date",
        )
        .join(
            reports.fill_missing_days(
                days, daily_registrations(tables["registrations"])
            ),
            "date",
        )
        .join(reports.daily_top_three(lines, days), "date")
    )

    reports.SALES.publish(
        summary.withColumnRenamed("date", "order_date"), target, index
    )
    reports.TOP_PRODUCTS.publish(
        summary.select("date", *top_three_to_maps(reports.TOP_THREE_ID_KEY)),
        target,
        index,
    )
    reports.ACTIVE_USERS.publish(summary, target, index)
    reports.REGISTRATIONS.publish(summary, target, index)
    return summary
