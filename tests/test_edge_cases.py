"""Operator behaviour on small rows built here, odd ones included.

All values (devices, bodies, users, ages) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream import schemas
from shopstream.operators import cdc, collector, dau, logs, reports, sales


def _records(spark, values, topic="app_startup"):
    rows = [(topic, 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LOG_RECORDS)


def _requests(spark, bodies, arrival=99):
    return spark.createDataFrame([(i, arrival, None, b) for i, b in enumerate(bodies)], schemas.LOG_REQUESTS)


def test_form_decoding_and_reasons(spark):
    bodies = [
        "logString=%7B%22a%22%3A1%7D",
        "logString=%zz",
        "v=2&other=1",
        "",
        "v=2&logString=x+y%2B&sdk=web",
        "logString=%C3",
        "logString=%EF%BF%BD",
        "logString=",
        "xlogString=1&logString=second",
    ]
    got = {r["request_id"]: (r["payload"], r["reject_reason"]) for r in collector.decode_requests(_requests(spark, bodies)).collect()}
    assert got[0] == ('{"a":1}', None)
    assert got[1] == (None, "bad_escape")
    assert got[2] == (None, "no_field")
    assert got[3] == (None, "no_field")
    assert got[4] == ("x y+", None)
    assert got[5] == (None, "bad_escape")
    assert got[6] == ("�", None)
    assert got[7] == ("", None)
    assert got[8] == ("second", None)


def test_stamp_overwrites_ts_and_keeps_everything_else(spark):
    body = "logString=" + "%7B%22a%22%3A1%2C%22b%22%3A%7B%22c%22%3A2%7D%2C%22ts%22%3A1%2C%22n%22%3A%22%C3%A9%22%7D"
    row = collector.stamp(collector.accepted_logs(_requests(spark, [body], arrival=99))).collect()[0]
    assert json.loads(row["value"]) == {"a": 1, "b": {"c": 2}, "ts": 99, "n": "é"}


def test_route_only_exact_startup_string(spark):
    payloads = ['{"type":"startup"}', '{"type":"Startup"}', '{"type":"event"}', '{"type":null}', "{}", '{"type":" startup"}', '{"type":5}']
    bodies = ["logString=" + p.replace("{", "%7B").replace("}", "%7D").replace('"', "%22") for p in payloads]
    accepted = collector.accepted_logs(_requests(spark, bodies))
    topics = {r["request_id"]: r["topic"] for r in accepted.select("request_id", collector.route_topic().alias("topic")).collect()}
    assert topics == {0: "app_startup", 1: "app_event", 2: "app_event", 3: "app_event", 4: "app_event", 5: "app_event", 6: "app_event"}


def test_startup_rejects_have_reasons_and_partition_the_records(spark):
    values = [
        "{bad", "", "null", "[1]", None, '{"ts":1}', '{"mid":null,"ts":1}', '{"mid":"","ts":1}',
        '{"mid":5,"ts":1}', '{"mid":"a"}', '{"mid":"a","ts":"5"}', '{"mid":"a","ts":1.5}', '{"mid":"a","ts":7}',
    ]
    records = _records(spark, values)
    reasons = {r["kafka_offset"]: r["reason"] for r in logs.startup_rejects(records).collect()}
    assert reasons == {
        0: "not_object", 1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object",
        5: "no_mid", 6: "no_mid", 7: "no_mid", 8: "no_mid",
        9: "no_ts", 10: "no_ts", 11: "no_ts",
    }
    assert [r["kafka_offset"] for r in logs.startups(records).collect()] == [12]


def test_date_and_hour_in_utc_and_another_zone(spark):
    rows = logs.startups(_records(spark, ['{"mid":"a","ts":1704124800000}']))
    utc = logs.derive_date_hour(rows, "UTC").collect()[0]
    east = logs.derive_date_hour(rows, "UTC+8").collect()[0]
    assert (utc["log_date"], utc["log_hour"]) == (dt.date(2024, 1, 1), "16")
    assert (east["log_date"], east["log_hour"]) == (dt.date(2024, 1, 2), "00")


def test_first_per_device_ties_go_to_smaller_offset_under_any_partitioning(spark):
    values = ['{"mid":"a","ts":5,"uid":"first"}'] * 2
    records = _records(spark, values).withColumn("kafka_offset", F.when(F.col("kafka_offset") == 0, 2).otherwise(1).cast("long"))
    for parts in (1, 4):
        first = dau.first_per_device(logs.startups(records.repartition(parts), distinct=False)).collect()
        assert len(first) == 1 and first[0]["ts"] == 5


def test_dau_counts_devices_not_users_and_empty_dates_give_zero(spark):
    values = ['{"mid":"a","uid":"1","ts":1704103200000}', '{"mid":"a","uid":"2","ts":1704103300000}',
              '{"mid":"b","uid":"3","ts":1704103200000}', '{"mid":"c","uid":"3","ts":1704103200000}']
    rows = dau.first_per_device(logs.startups(_records(spark, values)))
    assert reports.dau_total(rows, "2024-01-01").collect()[0]["dau"] == 3
    assert reports.dau_total(rows, "2024-02-01").collect()[0]["dau"] == 0
    empty = reports.hour_count_map(rows, "2024-02-01").collect()[0]
    assert empty["hours"] == {}
    series = reports.dashboard_hour_series(rows, "2024-02-01").collect()
    assert len(series) == 24 and all(r["today"] == 0 and r["yesterday"] == 0 for r in series)


def test_report_dates_are_validated_and_yesterday_is_the_calendar_day(spark):
    values = ['{"mid":"a","ts":%d}' % int(dt.datetime(2024, 2, 29, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)]
    rows = dau.first_per_device(logs.startups(_records(spark, values)))
    got = reports.today_vs_yesterday(rows, "2024-03-01").collect()
    assert [(r["log_hour"], r["today"], r["yesterday"]) for r in got] == [("05", None, 1)]
    with pytest.raises(ValueError):
        reports.dau_total(rows, "nope")
    with pytest.raises(ValueError):
        reports.hours_report(rows, "2024-03-01", "gmv")


def test_metric_cards_compute_new_devices(spark):
    day1 = int(dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
    day2 = day1 + 86_400_000
    values = [f'{{"mid":"a","ts":{day1}}}', f'{{"mid":"a","ts":{day2}}}', f'{{"mid":"b","ts":{day2}}}']
    rows = logs.startups(_records(spark, values), distinct=False)
    cards = {r["id"]: r["value"] for r in reports.metric_cards(rows, "2024-01-02").collect()}
    assert cards == {"dau": 2, "new_mid": 1}


def test_after_image_keeps_sql_null_apart_from_empty_string(spark):
    def col(name, value, null):
        return (name, value, null, False, True, "varchar")

    entry = ("f", 1, dt.datetime(2024, 1, 1), "ROWDATA", "shop", "order_info", "INSERT", None,
             [([], [col("id", "7", False), col("order_comment", "", True), col("consignee", "", False)])])
    entries = spark.createDataFrame([entry, entry], schemas.CHANGE_ENTRIES)
    images = cdc.after_images(entries).collect()
    assert len(images) == 1
    assert images[0]["image"] == {"id": "7", "order_comment": None, "consignee": ""}
    typed = cdc.typed_orders(entries).collect()[0]
    assert typed["id"] == 7 and typed["order_comment"] is None and typed["consignee"] == ""


def test_change_feed_keeps_only_subscribed_order_inserts(spark):
    def entry(offset, entry_type="ROWDATA", db="shop", table="order_info", op="INSERT", error=None, rows=1):
        images = None if error else [([], [("id", str(offset * 10 + i), False, True, True, "bigint")]) for i in range(rows)]
        return ("f", offset, dt.datetime(2024, 1, 1), entry_type, db, table, op, error, images)

    feed = [entry(1, rows=3), entry(2, op="UPDATE"), entry(3, op="DELETE"), entry(4, table="user_info"),
            entry(5, entry_type="TRANSACTIONEND", table="", op=None), entry(6, error="truncated"), entry(7, db="crm")]
    entries = spark.createDataFrame(feed, schemas.CHANGE_ENTRIES)
    assert cdc.order_records(entries).count() == 3
    assert [r["log_offset"] for r in cdc.undecodable_entries(entries).collect()] == [6]


def _hits(spark, n=12, ages=None):
    rows = [(i, i, 1, 1, "red shirt", None, 1, "M", 30 if ages is None else ages[i], 1, Decimal("1.00"), 1, dt.date(2024, 1, 1))
            for i in range(n)]
    schema = "order_detail_id long, order_id long, user_id long, sku_id long, sku_name string, province string, sku_num long, user_gender string, user_age int, user_level int, sku_price decimal(10,2), sku_tm_id long, dt date"
    return spark.createDataFrame(rows, schema)


def test_pages_are_disjoint_and_cover_all_hits(spark):
    hits = _hits(spark)
    sizes = []
    seen = []
    for offset in (0, 5, 10, 15):
        page = sales.page(hits, offset, 5).collect()
        sizes.append(len(page))
        seen += [r["order_detail_id"] for r in page]
        assert all(r["total_hits"] == 12 for r in page)
        assert [r["position"] for r in page] == list(range(offset + 1, offset + 1 + len(page)))
    assert sizes == [5, 5, 2, 0]
    assert sorted(seen) == list(range(12))


def test_age_bands_include_bounds_and_unknown(spark):
    hits = _hits(spark, 5, ages=[19, 20, 30, 31, None])
    stats = {(r["stat"], r["name"]): (r["value"], r["share"]) for r in sales.share_stats(hits).collect()}
    assert stats[("age", "20岁以下")] == (1, 20.0)
    assert stats[("age", "20-30岁")] == (2, 40.0)
    assert stats[("age", "30岁以上")] == (1, 20.0)
    assert stats[("age", "未知")] == (1, 20.0)
    assert stats[("gender", "女")] == (0, 0.0)
    assert ("gender", "未知") not in stats


def test_shares_without_hits_are_null(spark):
    stats = sales.share_stats(_hits(spark, 0)).collect()
    assert {r["name"] for r in stats} == {"20岁以下", "20-30岁", "30岁以上", "男", "女"}
    assert all(r["value"] == 0 and r["share"] is None for r in stats)


def test_full_years_and_leap_day_birthdays(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 3, 2), dt.date(2026, 3, 2)), (dt.date(2000, 3, 2), dt.date(2026, 3, 1)),
         (dt.date(2004, 2, 29), dt.date(2025, 2, 28)), (dt.date(2004, 2, 29), dt.date(2025, 3, 1)), (None, dt.date(2025, 3, 1))],
        "b date, on date",
    )
    from shopstream.functions.time import full_years

    assert [r[0] for r in df.select(full_years(F.col("b"), F.col("on"))).collect()] == [26, 25, 20, 21, None]


def test_legend_bands(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 99, 100, 599, 600, 10_000)], "v long")
    bands = [r[0] for r in df.select(sales.legend_band(F.col("v"), 0, 600, 6)).collect()]
    assert bands == [0, 1, 1, 2, 6, 7, 7]


def test_day_over_day_is_null_when_the_previous_day_is_missing_or_zero(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 0), (dt.date(2024, 1, 2), 5), (dt.date(2024, 1, 4), 7), (dt.date(2024, 1, 5), 14)],
        T.StructType([T.StructField("log_date", T.DateType()), T.StructField("dau", T.LongType())]),
    )
    got = {r["log_date"].day: (r["prev_dau"], r["change_pct"]) for r in reports.day_over_day(daily).collect()}
    assert got == {1: (None, None), 2: (0, None), 4: (None, None), 5: (7, 100.0)}


def test_keyword_words_must_all_match_case_insensitively(spark):
    from shopstream.functions.text import contains_all_words

    df = spark.createDataFrame([("Red Cotton SHIRT",), ("red hat",), ("Café shirt",), (None,)], "name string")

    def match(keyword):
        return [r[0] for r in df.where(contains_all_words(F.col("name"), keyword)).collect()]

    assert match("shirt red") == ["Red Cotton SHIRT"]
    assert match("  ") == ["Red Cotton SHIRT", "red hat", "Café shirt", None]
    assert match("CAFÉ") == ["Café shirt"]
    assert match("cafe") == []


def test_one_parse_classification_agrees_with_the_separate_outputs(spark):
    values = ["{bad", '{"mid":"a","ts":7,"os":"iOS"}', '{"mid":"","ts":1}', '{"mid":"b","ts":"5"}', '{"mid":" c","ts":9}']
    records = _records(spark, values)
    classified = logs.classify_startups(records)
    assert sorted(map(tuple, logs.usable_startups(classified).collect())) == sorted(map(tuple, logs.startups(records).collect()))
    assert sorted(map(tuple, logs.rejected_startups(classified).collect())) == sorted(map(tuple, logs.startup_rejects(records).collect()))
