"""Tests for physical plan properties that matter at scale."""

import datetime as dt
import re

import pytest

from tillwatch.catalog import BATCH_JOBS
from tillwatch.operators.frames import date_range
from tillwatch.plans.nightly.reports import daily_top_three, daily_sales
from tillwatch.plans.views.events import feed_logins
from tillwatch.plans.views.hosts import cpu_means
from tillwatch.session import configured
from tillwatch.sources.warehouse import read_table, scan_day

DAY = dt.date(2024, 3, 13)


def get_physical_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_sales_report_scans_once_with_date_pushdown_and_column_pruning(
    spark, small_shop
):
    lines_df, headers_df = (
        scan_day(spark, small_shop, table, DAY)
        for table in ("order_lines", "order_headers")
    )
    plan = get_physical_plan(
        daily_sales(
            lines_df,
            headers_df,
            read_table(spark, small_shop, "products"),
            date_range(spark, DAY, DAY),
        )
    )
    assert plan.count("EqualTo(order_date,20240313)") == 2
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,client:string,order_date:string",
        "order_id:string,product_id:string,order_date:string",
        "productid:string,price:decimal(18,2)",
    ]


def test_rankings_apply_group_limit_before_shuffle(spark, small_shop):
    plan = get_physical_plan(
        daily_top_three(
            read_table(spark, small_shop, "order_lines"), date_range(spark, DAY, DAY)
        )
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


@pytest.mark.parametrize(
    ("view", "step"),
    [(feed_logins, "flatten(transform(flatten("), (cpu_means, "array_remove(split(")],
)
def test_messages_are_tokenised_once(spark, small_shop, view, step):
    assert get_physical_plan(view(spark, small_shop)).count(step) == 1


@pytest.mark.parametrize(
    "name",
    [
        "sales_cube",
        "login_streaks",
        "signup_funnel",
        "intraday_podium_history",
        "cohort_retention",
    ],
)
def test_analyses_avoid_cross_joins_and_python_udfs(spark, small_shop, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        get_physical_plan(BATCH_JOBS[name](spark, small_shop)),
    )
