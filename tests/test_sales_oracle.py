"""Sales jobs against their reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from shopstream.plans import sales as S
from tests.oracle import assert_same, duck

CASES = [
    (S.sale_detail, S.SALE_DETAIL_SQL),
    (S.sale_detail_index, S.SALE_DETAIL_SQL),
    (S.sale_search, S.SALE_SEARCH_SQL),
    (S.sale_page, S.SALE_PAGE_SQL),
    (S.sale_age_share, S.SALE_AGE_SHARE_SQL),
    (S.sale_gender_share, S.SALE_GENDER_SHARE_SQL),
    (S.sale_share_stats, S.SALE_SHARE_STATS_SQL),
    (S.sales_by_region, S.SALES_BY_REGION_SQL),
    (S.region_sales_bands, S.REGION_SALES_BANDS_SQL),
    (S.sales_by_sku_name, S.SALES_BY_SKU_NAME_SQL),
    (S.user_sku_daily, S.USER_SKU_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_search_page_bundles_total_shares_and_page(spark, sf001):
    row = S.sale_search_page(spark, sf001, keyword="").collect()[0]
    hits = S.sale_search(spark, sf001).count()
    assert row["total"] == hits
    assert sum(s["value"] for s in row["stat"] if s["stat"] == "age") == hits
    assert [d["position"] for d in row["detail"]] == list(range(1, min(hits, 20) + 1))


def test_search_reads_the_index_the_same_way(spark, sf001, scratch_dir):
    index = f"{scratch_dir}/index"
    S.sale_detail_index(spark, sf001, index_path=index)
    con = duck(sf001)
    assert_same(S.sale_search(spark, sf001, index_path=index), con, S.SALE_SEARCH_SQL)
    assert_same(S.sale_page(spark, sf001, index_path=index), con, S.SALE_PAGE_SQL)
    assert_same(S.sale_share_stats(spark, sf001, index_path=index), con, S.SALE_SHARE_STATS_SQL)
    plan = S.sale_search(spark, sf001, index_path=index)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-02-14" in plan


def test_rebuilding_one_day_of_the_index_leaves_other_days(spark, sf001, scratch_dir):
    index = f"{scratch_dir}/index"
    full = S.sale_detail_index(spark, sf001, index_path=index).count()
    day = S.sale_detail_index(spark, sf001, index_path=index, dates=("2026-02-14", "2026-02-14")).count()
    assert 0 < day < full
    assert S.read_index(spark, index).count() == full
