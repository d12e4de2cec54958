"""Retention, visits, baskets, the live dashboard and the archive rebuild against other ways to the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.functions.json import json_string, parse_object
from shopstream.operators import collector
from shopstream.plans import activity, dau_table, journeys, sales
from shopstream.plans.collector import write_archive
from shopstream.sources.tables import read_raw
from shopstream.streaming import dau as dau_stream
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    (journeys.device_retention, journeys.DEVICE_RETENTION_SQL),
    (journeys.visit_sessions, journeys.VISIT_SESSIONS_SQL),
    (sales.bought_together, sales.BOUGHT_TOGETHER_SQL),
    (dau_stream.live_dashboard, dau_stream.LIVE_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_archive_holds_all_that_the_table_needs(spark, tables_dir):
    keys = ["log_date", "mid", "log_hour", "ts"]
    rebuilt = dau_table.archive_dau_rebuild(spark, tables_dir).select(*keys)
    direct = dau_table.archive_dau_backfill(spark, tables_dir).select(*keys)
    assert spark_rows(rebuilt) == spark_rows(direct)


def test_rebuilding_one_day_leaves_the_others(spark, sf0001, scratch_dir):
    write_archive(collector.ingest(read_raw(spark, sf0001, "log_requests")), f"{scratch_dir}/archive")
    dau_table.rebuild_from_archive(spark, f"{scratch_dir}/archive", f"{scratch_dir}/dau", ("2026-03-03", "2026-03-03"))
    assert {str(r.log_date) for r in dau_table.read_dau_table(spark, f"{scratch_dir}/dau").collect()} == {"2026-03-03"}
    dau_table.rebuild_from_archive(spark, f"{scratch_dir}/archive", f"{scratch_dir}/dau")
    before = spark_rows(dau_table.read_dau_table(spark, f"{scratch_dir}/dau"))
    dau_table.rebuild_from_archive(spark, f"{scratch_dir}/archive", f"{scratch_dir}/dau", ("2026-03-04", "2026-03-05"))
    assert spark_rows(dau_table.read_dau_table(spark, f"{scratch_dir}/dau")) == before


def test_reports_read_the_live_summary(spark, sf0001, scratch_dir):
    dau_table.dau_backfill(spark, sf0001, f"{scratch_dir}/dau")
    dau_stream.refresh_summary(spark, f"{scratch_dir}/dau", f"{scratch_dir}/summary", ("2026-01-01", "2026-12-31"))
    for report in (
        activity.dau_total, activity.dau_by_hour, activity.hour_count_map,
        activity.today_vs_yesterday, activity.dashboard_hour_series,
    ):
        polled = report(spark, sf0001, summary_path=f"{scratch_dir}/summary")
        assert spark_rows(polled) == spark_rows(report(spark, sf0001)), report.__name__


def test_rebuilding_a_day_without_orders_empties_it(spark, sf0001, scratch_dir):
    tables, index = f"{scratch_dir}/tables", f"{scratch_dir}/index"
    for name in ("order_info", "order_detail", "user_info", "sku_info", "base_province"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "order_info":
            rows = rows.where(F.to_date("create_time") != "2026-02-14")
        rows.write.parquet(f"{tables}/{name}.parquet")
    whole = sales.sale_detail_index(spark, sf0001, index).count()
    stale = sales.read_index(spark, index).where("dt = '2026-02-14'").count()
    assert stale > 0
    day = ("2026-02-14", "2026-02-14")
    assert sales.sale_detail_index(spark, tables, index, day).count() == 0
    assert sales.read_index(spark, index).count() == whole - stale


def test_last_value_of_a_repeated_key_counts(spark, sf0001):
    read_raw(spark, sf0001, "log_requests")  # readers accept repeated keys
    body = "logString=%7B%22mid%22%3A%22a%22%2C%22mid%22%3A%22b%22%7D"
    requests = spark.createDataFrame([(1, 5, None, body)], "request_id long, arrival_ms long, client_time long, body string")
    value = collector.ingest(requests).select(json_string(parse_object(F.col("value")), "mid").alias("mid"), "value").first()
    assert value["mid"] == "b" and value["value"].count("mid") == 1
