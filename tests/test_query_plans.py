"""Test that query plans read only the required data and process orders inside the JVM."""

import re
from datetime import datetime

import pytest

from orderloom.operators import clock_hours, messages
from orderloom.queries import analysis, audits, catalog, reports
from tests.helpers import get_physical_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_time_range_filter_is_pushed_down(awkward):
    time_range = (datetime(2024, 7, 15, 9), datetime(2024, 7, 15, 10))
    plan = get_physical_plan(
        clock_hours.filter_sales_between(awkward.order_items(), *time_range)
    )
    assert "GreaterThanOrEqual(timestamp,2024-07-15-09-00-00)" in plan
    assert "LessThan(timestamp,2024-07-15-10-00-00)" in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (audits.sales_outages, ["timestamp"]),
        (audits.topic_offset_gaps, ["partition_id", "msg_offset", "arrived_at"]),
    ],
)
def test_scan_prunes_unused_columns(spark, awkward, query, columns):
    plan = get_physical_plan(query(spark, awkward.folder))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns


def test_small_catalog_is_broadcast_and_only_aggregates_are_shuffled(spark, awkward):
    plan = get_physical_plan(reports.category_revenue(spark, awkward.folder))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys) for keys in re.findall("hashpartitioning(.*)", plan)
    ]
    assert shuffle_keys == [
        ["product_id", "category"],
        ["category", "day_of_month", "hour_of_day"],
    ]
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 1
    assert "partial_sum" in plan


@pytest.mark.parametrize("operator", [messages.message_sales, messages.judge_messages])
def test_message_json_is_parsed_once(awkward, operator):
    assert (
        get_physical_plan(operator(awkward.order_messages())).count("from_json(") == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.hourly_sales_pivot,
        reports.hourly_report_errors,
        reports.order_items_with_products,
        catalog.category_revenue_as_sold,
        audits.order_items_quality_checks,
        analysis.product_abc_classes,
        analysis.product_peak_demand,
    ],
    ids=lambda query: query.__name__,
)
def test_large_joins_avoid_nested_loops_and_python_udfs(
    spark, awkward, without_broadcasts, query
):
    plan = get_physical_plan(query(spark, awkward.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward):
    plan = get_physical_plan(analysis.top_products_by_category(spark, awkward.folder))
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_hourly_sales_report_stays_within_spark_job_limit(spark, awkward):
    sc = spark.sparkContext
    sc.setJobGroup("hourly-job", "counted")
    reports.hourly_sales_report(spark, awkward.folder)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("hourly-job")) <= 14
