"""Collector and DAU-table jobs against their reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from shopstream.plans import activity as A
from shopstream.plans import collector as C
from shopstream.plans import dau_table as D
from tests.oracle import assert_same, duck

CASES = [
    (C.request_log_decode, C.REQUEST_LOG_DECODE_SQL, ()),
    (C.stamp_ingest_time, C.STAMP_INGEST_TIME_SQL, ("value",)),
    (C.route_by_type, C.ROUTE_BY_TYPE_SQL, ()),
    (C.raw_log_archive, C.RAW_LOG_ARCHIVE_SQL, ("line",)),
    (D.archive_dau_backfill, D.ARCHIVE_DAU_BACKFILL_SQL, ()),
    (D.dau_backfill, A.FIRST_PER_DEVICE_SQL, ()),
    (D.dau_date_scan, A.DAU_DATE_SCAN_SQL, ()),
    (D.dau_compact_day, A.DAU_DATE_SCAN_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql, json_cols):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, json_cols)
