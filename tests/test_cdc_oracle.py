"""Change-feed jobs against their reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from shopstream.plans import cdc as C
from tests.oracle import assert_same, duck

CASES = [
    (C.cdc_envelope_read, C.CDC_ENVELOPE_READ_SQL),
    (C.cdc_rowdata_entries, C.CDC_ROWDATA_ENTRIES_SQL),
    (C.cdc_order_inserts, C.CDC_ORDER_INSERTS_SQL),
    (C.cdc_row_images, C.CDC_ROW_IMAGES_SQL),
    (C.cdc_after_image, C.CDC_AFTER_IMAGE_SQL),
    (C.cdc_orders_typed, C.CDC_ORDERS_TYPED_SQL),
    (C.cdc_order_totals_hourly, C.CDC_ORDER_TOTALS_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
