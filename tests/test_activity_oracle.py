"""Log-topic jobs against their reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from shopstream.plans import activity as A
from tests.oracle import assert_same, duck

CASES = [
    (A.log_topic_read, A.LOG_TOPIC_READ_SQL),
    (A.parse_startup, A.PARSE_STARTUP_SQL),
    (A.parse_event, A.PARSE_EVENT_SQL),
    (A.startup_rejects, A.STARTUP_REJECTS_SQL),
    (A.derive_date_hour, A.DERIVE_DATE_HOUR_SQL),
    (A.first_per_device, A.FIRST_PER_DEVICE_SQL),
    (A.seen_devices, A.SEEN_DEVICES_SQL),
    (A.drop_seen_devices, A.DROP_SEEN_DEVICES_SQL),
    (A.dau_incremental_merge, A.DAU_INCREMENTAL_MERGE_SQL),
    (A.launch_count, A.LAUNCH_COUNT_SQL),
    (A.hourly_active, A.HOURLY_ACTIVE_SQL),
    (A.new_devices, A.NEW_DEVICES_SQL),
    (A.new_users, A.NEW_USERS_SQL),
    (A.dau_total, A.DAU_TOTAL_SQL),
    (A.dau_by_hour, A.DAU_BY_HOUR_SQL),
    (A.hour_count_map, A.HOUR_COUNT_MAP_SQL),
    (A.today_vs_yesterday, A.TODAY_VS_YESTERDAY_SQL),
    (A.dashboard_hour_series, A.DASHBOARD_HOUR_SERIES_SQL),
    (A.realtime_total_report, A.REALTIME_TOTAL_REPORT_SQL),
    (A.realtime_hours_report, A.REALTIME_HOURS_REPORT_SQL),
    (A.cumulative_dau, A.CUMULATIVE_DAU_SQL),
    (A.day_over_day, A.DAY_OVER_DAY_SQL),
    (A.dau_by_dimension, A.DAU_BY_DIMENSION_SQL),
    (A.province_dau, A.PROVINCE_DAU_SQL),
    (A.item_action_ranking, A.ITEM_ACTION_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
