"""Strict input checks, and streams whose entries come late, twice or under a new checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.config import parse_date
from shopstream.functions.json import parse_object
from shopstream.operators import cdc, logs
from shopstream.plans import dau_table
from shopstream.plans.collector import read_archive
from shopstream.sources.tables import stream_folder
from shopstream.streaming import cdc as cdc_stream
from shopstream.streaming import dau as dau_stream
from shopstream.streaming import ingest, new_devices
from shopstream.streaming.common import run_until_drained


def entry(offset: int, day: int, error: str | None = None):
    column = ("id", str(offset), False, True, False, "bigint")
    changes = None if error else [(None, [column])]
    return ("binlog.1", offset, dt.datetime(2026, 3, day), "ROWDATA", "shop", "order_info", "INSERT", error, changes)


def test_orders_are_published_once_however_they_arrive(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    schema = schemas.TABLES["change_entries"]

    def run(checkpoint: str) -> None:
        stream = stream_folder(spark, landing, "change_entries", max_files_per_trigger=1)
        run_until_drained(cdc_stream.start_order_stream(stream, f"{scratch_dir}/orders", f"{scratch_dir}/rejects", f"{scratch_dir}/{checkpoint}"))

    def land(*rows) -> None:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(landing)

    land(entry(1, 10), entry(1, 10))
    land(entry(2, 11))
    run("first")
    land(entry(3, 2), entry(4, 2, "made-up decode error"))  # days late
    land(entry(2, 11), entry(5, 12))  # delivered again
    run("first")
    run("second")
    orders = cdc_stream.read_orders(spark, f"{scratch_dir}/orders")
    assert sorted(r.log_offset for r in orders.collect()) == [1, 2, 3, 5]
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 1


def test_summary_equals_the_table_after_a_new_checkpoint(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"

    def land(mid: str, offset: int) -> None:
        value = f'{{"type":"startup","mid":"{mid}","ts":1772323200000}}'
        row = {"topic": "app_startup", "kafka_partition": 0, "kafka_offset": offset, "broker_ts": dt.datetime(2026, 3, 1), "value": value}
        fields = schemas.TABLES["log_records"]
        spark.createDataFrame([tuple(row[f] for f in fields.fieldNames())], fields).write.mode("append").parquet(landing)

    for i, checkpoint in enumerate(["first", "first", "second"]):
        land(f"device-{i}", i)
        stream = stream_folder(spark, landing, "log_records")
        paths = {name: f"{scratch_dir}/{name}" for name in ("rejects", "summary")}
        run_until_drained(dau_stream.start_dau_stream(stream, f"{scratch_dir}/dau", f"{scratch_dir}/{checkpoint}", paths["rejects"], paths["summary"]))
        assert [r.day_total for r in dau_stream.read_summary(spark, paths["summary"]).collect()] == [i + 1]


def test_only_one_whole_object_is_accepted(spark):
    texts = ['{"a":1}', ' {"a":[1,{}]} ', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "[1]", "null", "", '{"a":1', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    kept = rows.where(parse_object(F.col("t")).isNotNull()).select("i").collect()
    assert sorted(r.i for r in kept) == [0, 1]


def test_stamps_in_other_units_are_set_apart(spark):
    value = '{"mid":"a","ts":1772323200000000000}'
    rows = spark.createDataFrame([("app_startup", 0, 1, value)], "topic string, kafka_partition int, kafka_offset bigint, value string")
    assert logs.startups(rows).count() == 0
    assert [r.reason for r in logs.startup_rejects(rows).collect()] == ["no_ts"]


def test_report_dates_are_strict():
    assert parse_date("2026-03-02") == dt.date(2026, 3, 2)
    for text in ("2026-W10-1", "20260302", "2026-3-2", "٢٠٢٦-03-02"):
        with pytest.raises(ValueError):
            parse_date(text)


def test_a_repeated_column_keeps_its_last_value(spark):
    row = spark.sql("select array(named_struct('name','a','value','1','is_null',false), named_struct('name','a','value','2','is_null',false)) as c")
    assert row.select(cdc.after_image(F.col("c")).alias("m")).first().m == {"a": "2"}


def test_requests_and_new_devices_count_once_under_a_new_checkpoint(spark, scratch_dir):
    # Made-up requests and startups.
    requests = [(i, 1772323200000 + i, None, "logString=" + '{"type":"startup","mid":"m%d"}' % (i % 2)) for i in range(4)]
    spark.createDataFrame(requests, schemas.TABLES["log_requests"]).write.parquet(f"{scratch_dir}/requests")
    records = [("app_startup", 0, i, dt.datetime(2026, 3, 1), '{"mid":"m%d","ts":1772323200000}' % (i % 2)) for i in range(4)]
    spark.createDataFrame(records, schemas.TABLES["log_records"]).write.parquet(f"{scratch_dir}/records")
    for checkpoint in ("first", "second"):
        stream = stream_folder(spark, f"{scratch_dir}/requests", "log_requests")
        run_until_drained(ingest.start_ingest_stream(stream, f"{scratch_dir}/archive", f"{scratch_dir}/topics", f"{scratch_dir}/rejects", f"{scratch_dir}/{checkpoint}"))
        stream = stream_folder(spark, f"{scratch_dir}/records", "log_records")
        run_until_drained(new_devices.start_new_devices(stream, f"{scratch_dir}/changes", f"{scratch_dir}/{checkpoint}-devices"))
    assert sorted(r.request_id for r in ingest.read_topics(spark, f"{scratch_dir}/topics").collect()) == [0, 1, 2, 3]
    assert read_archive(spark, f"{scratch_dir}/archive").count() == 4
    assert [tuple(r) for r in new_devices.read_new_devices(spark, f"{scratch_dir}/changes").collect()] == [(dt.date(2026, 3, 1), 2)]


def test_a_rebuilt_table_keeps_no_day_that_became_empty(spark, scratch_dir):
    def startup(day: int):
        return spark.createDataFrame([("app_startup", 0, day, dt.datetime(2026, 3, day), '{"mid":"m","ts":%d}' % (1772323200000 + (day - 1) * 86_400_000))], schemas.TABLES["log_records"])

    path = f"{scratch_dir}/dau"
    for day in (1, 7, 7):
        dau_table.build_dau_table(spark, startup(day), path)
        assert [r.log_date.day for r in dau_table.read_dau_table(spark, path).collect()] == [day]
