"""Physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopstream.plans import activity, cdc, collector, dau_table, sales


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_scan_reads_one_partition(spark, sf0001, scratch_dir):
    plan = _plan(dau_table.dau_date_scan(spark, sf0001, "2026-03-02", table_path=None))
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2026-03-02" in plan


def test_topic_filter_reaches_the_scan_and_json_is_parsed_after_it(spark, sf0001):
    plan = _plan(activity.parse_startup(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_startup)]" in plan
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string>" in plan
    assert plan.count("parseJson") == 1


def test_first_per_device_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(activity.first_per_device(spark, sf0001))
    assert "partial_min" in plan


def test_hourly_reports_use_hash_aggregation(spark, sf0001):
    plan = _plan(activity.dashboard_hour_series(spark, sf0001))
    assert "SortAggregate" not in plan


def test_day_search_pushes_the_day_into_the_order_scan(spark, sf0001):
    plan = _plan(sales.sale_search(spark, sf0001, "2026-02-14", "shirt"))
    assert "GreaterThanOrEqual(create_time,2026-02-14" in plan and "LessThan(create_time,2026-02-15" in plan


def test_paging_is_a_bounded_top_k(spark, sf0001):
    page = sales.sale_page(spark, sf0001, offset=20, size=10)
    assert "TakeOrderedAndProject(limit=30, offset=20" in page._jdf.queryExecution().sparkPlan().toString()


def test_item_ranking_limits_each_group_before_its_exchange(spark, sf0001):
    plan = _plan(activity.item_action_ranking(spark, sf0001))
    assert "WindowGroupLimit" in plan and ", Partial" in plan
    assert "partial_count" in plan


def test_province_counts_are_aggregated_per_area_before_the_join(spark, sf0001):
    plan = _plan(activity.province_dau(spark, sf0001))
    assert "partial_count" in plan and "FullOuter" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


JOBS = [
    activity.parse_event, activity.dau_total, activity.new_devices, activity.cumulative_dau, collector.stamp_ingest_time,
    cdc.cdc_orders_typed, sales.sale_detail, sales.sale_share_stats, sales.user_sku_daily,
    activity.province_dau, activity.item_action_ranking,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_batch_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
