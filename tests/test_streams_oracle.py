"""Streaming jobs run to completion over the sf0.01 tables, against reference SQL.

Over a single landed file each stream runs one micro-batch, where its final
table equals the batch result; multi-batch behaviour is covered in
``test_stream_semantics``.
"""

from __future__ import annotations

import pytest

from shopstream.plans import activity as A
from shopstream.plans import cdc as C
from shopstream.plans import collector as K
from shopstream.streaming import cdc as scdc
from shopstream.streaming import dau as sdau
from shopstream.streaming import events, ingest, new_devices, watermarked
from tests.oracle import assert_same, duck

CASES = [
    (sdau.dau_stream, A.FIRST_PER_DEVICE_SQL, ()),
    (sdau.live_dau_counts, sdau.LIVE_DAU_COUNTS_SQL, ()),
    (watermarked.dau_stream_watermarked, A.FIRST_PER_DEVICE_SQL, ()),
    (events.event_hourly_action_counts, events.EVENT_HOURLY_ACTION_COUNTS_SQL, ()),
    (new_devices.new_devices_stream, A.NEW_DEVICES_SQL, ()),
    (scdc.order_cdc_stream, C.ORDER_CDC_SQL, ("value",)),
    (ingest.log_ingest_stream, K.LOG_INGEST_SQL, ("value",)),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, sf001, job, sql, json_cols):
    assert_same(job(spark, sf001), duck(sf001), sql, json_cols)


def test_stream_preview_prints_at_most_ten_rows_per_batch(spark, sf001):
    preview = sdau.stream_preview(spark, sf001)
    per_batch = {r["batch_id"]: r["count"] for r in preview.groupBy("batch_id").count().collect()}
    assert per_batch and all(0 < n <= 10 for n in per_batch.values())
