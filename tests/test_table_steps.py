"""Write-side steps: reruns, compaction, archive round trips and estimates."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from shopstream.operators import logs
from shopstream.plans import activity, collector, dau_table
from shopstream.sources.tables import read_table, stream_table
from shopstream.streaming import ingest
from shopstream.streaming.common import run_until_drained


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_backfill_rerun_leaves_the_table_unchanged(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/dau"
    first = _rows(dau_table.dau_backfill(spark, sf001, table_path=path))
    second = _rows(dau_table.dau_backfill(spark, sf001, table_path=path))
    assert first == second and sum(first.values()) > 0


def test_compaction_keeps_rows_and_touches_one_day(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/dau"
    rows = dau_table.dau.first_per_device(logs.startups(read_table(spark, sf001, "log_records"), distinct=False))
    tagged = rows.withColumn("batch_id", F.lit(None).cast("bigint"))
    tagged.repartition(8, "mid").write.partitionBy("log_date").parquet(path)
    before = _rows(dau_table.read_dau_table(spark, path))
    other_day = sorted(glob.glob(f"{path}/log_date=2026-03-03/*.parquet"))
    compacted = dau_table.compact_day(spark, path, "2026-03-02")
    assert len(glob.glob(f"{path}/log_date=2026-03-02/*.parquet")) == 1
    assert sorted(glob.glob(f"{path}/log_date=2026-03-03/*.parquet")) == other_day
    assert _rows(dau_table.read_dau_table(spark, path)) == before
    assert _rows(compacted) == _rows(dau_table.read_dau_table(spark, path, "2026-03-02"))


def test_archive_reads_back_exactly_the_archived_lines(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/archive"
    archived = collector.raw_log_archive(spark, sf001, archive_root=root)
    written = collector.read_archive(spark, root)
    assert _rows(archived.select("log_date", "line")) == _rows(written.select("log_date", "line"))
    assert all(os.path.basename(d).startswith("log_date=") for d in glob.glob(f"{root}/*") if os.path.isdir(d))


def test_ingest_archive_and_topic_copies_carry_the_same_ts(spark, sf001, scratch_dir):
    run = scratch_dir
    stream = stream_table(spark, sf001, "log_requests")
    query = ingest.start_ingest_stream(stream, f"{run}/archive", f"{run}/topics", f"{run}/rejects", f"{run}/checkpoint")
    run_until_drained(query)
    topics = ingest.read_topics(spark, f"{run}/topics").collect()
    lines = spark.read.text(f"{run}/archive").collect()
    topic_values = Counter(r["value"] for r in topics)
    assert topic_values == Counter(r["value"] for r in lines)
    rejects = spark.read.parquet(f"{run}/rejects").count()
    assert len(topics) + rejects == read_table(spark, sf001, "log_requests").count()
    stamped = {r["request_id"]: json.loads(r["value"])["ts"] for r in topics}
    arrival = {r["request_id"]: r["arrival_ms"] for r in read_table(spark, sf001, "log_requests").collect()}
    assert all(stamped[k] == arrival[k] for k in stamped)


def test_estimates_lie_within_five_percent(spark, sf001):
    exact = {r["log_date"]: r["dau"] for r in activity.day_over_day(spark, sf001).collect()}
    estimate = {r["log_date"]: r["approx_dau"] for r in activity.approx_dau(spark, sf001).collect()}
    assert exact.keys() == estimate.keys()
    assert all(abs(estimate[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    hourly = {(r["log_date"], r["log_hour"]): r["active_devices"] for r in activity.hourly_active(spark, sf001).collect()}
    approx = {(r["log_date"], r["log_hour"]): r["approx_active"] for r in activity.approx_hourly_active(spark, sf001).collect()}
    assert hourly.keys() == approx.keys()
    assert all(abs(approx[k] - hourly[k]) <= 0.05 * hourly[k] for k in hourly)


def test_merging_the_same_batch_twice_changes_nothing(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/dau"
    merged = _rows(activity.dau_incremental_merge(spark, sf001, table_path=path))
    again = _rows(activity.dau_incremental_merge(spark, sf001, table_path=path))
    assert merged == again and sum(merged.values()) > 0
