"""The dashboard reports read from a stored DAU table give the same answers."""

from __future__ import annotations

import pytest

from shopstream.plans import activity as A
from shopstream.plans import dau_table
from tests.oracle import assert_same, duck

CASES = [
    (A.dau_total, A.DAU_TOTAL_SQL),
    (A.dau_by_hour, A.DAU_BY_HOUR_SQL),
    (A.hour_count_map, A.HOUR_COUNT_MAP_SQL),
    (A.today_vs_yesterday, A.TODAY_VS_YESTERDAY_SQL),
    (A.dashboard_hour_series, A.DASHBOARD_HOUR_SERIES_SQL),
    (A.realtime_total_report, A.REALTIME_TOTAL_REPORT_SQL),
    (A.realtime_hours_report, A.REALTIME_HOURS_REPORT_SQL),
    (A.province_dau, A.PROVINCE_DAU_SQL),
]


@pytest.fixture(scope="module")
def table(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("dau") / "dau")
    dau_table.dau_backfill(spark, sf001, table_path=path)
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_over_the_table(spark, sf001, table, job, sql):
    assert_same(job(spark, sf001, table_path=table), duck(sf001), sql)


def test_chart_over_the_table_reads_two_day_partitions(spark, sf001, table):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        A.dashboard_hour_series(spark, sf001, "2026-03-02", table_path=table).explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [log_date#" in plan.replace("PartitionFilters: [isnotnull(log_date", "PartitionFilters: [log_date#")
    assert "2026-03-01" in plan and "2026-03-02" in plan
