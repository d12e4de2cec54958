"""Results do not depend on the session time zone: every date and hour is UTC."""

from __future__ import annotations

import pytest

from shopstream.plans import activity, cdc, sales
from tests.oracle import spark_rows

JOBS = [
    activity.dau_by_hour,
    activity.today_vs_yesterday,
    activity.first_per_device,
    activity.drop_seen_devices,
    cdc.cdc_orders_typed,
    cdc.cdc_order_totals_hourly,
    sales.sale_search,
    sales.user_sku_daily,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_session_zone(spark, sf0001, job):
    before = spark_rows(job(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        after = spark_rows(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
