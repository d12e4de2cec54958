"""The DAU table: build, merge, scan and compact.

The table holds one row per ``(log_date, mid)``, partitioned by ``log_date``
so that every report reads only the days it needs. It is written by the
streaming job (:mod:`shopstream.streaming.dau`) or rebuilt in batch here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.config import DEFAULT_REPORT_DATE, STARTUP_TOPIC, new_run_dir, parse_date
from shopstream.operators import collector, dau, logs
from shopstream.plans.collector import read_archive, write_archive
from shopstream.schemas import DAU_COLUMNS, DAU_LEDGER, STARTUP_FIELDS
from shopstream.sinks.tables import (
    append_new_keys,
    compact_partition,
    overwrite_partitions,
    read_partitioned,
)
from shopstream.sources.tables import read_raw

# Reference SQL for the backfill from the collector requests: accepted startup
# logs (type exactly "startup", non-empty string mid), ts = arrival time, the
# earliest per (log_date, mid) with ties to the smallest request id.
ARCHIVE_DAU_BACKFILL_SQL = r"""
WITH f AS (
    SELECT request_id, arrival_ms,
           regexp_matches(body, '(^|&)logString(=|&|$)') AS present,
           regexp_extract(body, '(?:^|&)logString(?:=([^&]*))?(?:&|$)', 1) AS raw
    FROM log_requests
), d AS (
    SELECT request_id, arrival_ms,
           CASE WHEN present
                 AND NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                 AND regexp_full_match(raw, '(?:[^%]|%[0-7][0-9A-Fa-f]|%[cCdD][0-9A-Fa-f]%[89abAB][0-9A-Fa-f]|%[eE][0-9A-Fa-f](?:%[89abAB][0-9A-Fa-f]){2}|%[fF][0-4](?:%[89abAB][0-9A-Fa-f]){3})*')
                THEN url_decode(replace(raw, '+', ' ')) END AS payload
    FROM f
), o AS (
    SELECT request_id, arrival_ms,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
    FROM d
), s AS (
    SELECT request_id, j->>'$.mid' AS mid,
           CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j->>'$.uid' END AS uid,
           CASE WHEN json_type(j, '$.appid') = 'VARCHAR' THEN j->>'$.appid' END AS appid,
           CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN j->>'$.area' END AS area,
           CASE WHEN json_type(j, '$.os') = 'VARCHAR' THEN j->>'$.os' END AS os,
           CASE WHEN json_type(j, '$.ch') = 'VARCHAR' THEN j->>'$.ch' END AS ch,
           j->>'$.type' AS type,
           CASE WHEN json_type(j, '$.vs') = 'VARCHAR' THEN j->>'$.vs' END AS vs,
           arrival_ms AS ts,
           DATE '1970-01-01' + CAST(arrival_ms // 86400000 AS INTEGER) AS log_date,
           lpad(CAST((arrival_ms // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour
    FROM o
    WHERE json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup'
      AND json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> ''
)
SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM s
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, request_id) = 1"""


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("log_hour", T.StringType()),
        T.StructField("dau", T.LongType()),
        T.StructField("day_total", T.LongType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The live summary: ``(log_date, log_hour, dau, day_total)``."""
    table = read_partitioned(spark, summary_path, SUMMARY_SCHEMA)
    return table.select("log_date", "log_hour", "dau", "day_total")


def read_dau_table(spark: SparkSession, path: str, date: str | None = None) -> DataFrame:
    """Scan the DAU table; with ``date`` only that day's partition is listed and read."""
    table = read_partitioned(spark, path, DAU_LEDGER).where(F.col("mid").isNotNull())
    if date is not None:
        table = table.where(F.col("log_date") == F.lit(parse_date(date)))
    return table.select(*DAU_COLUMNS)


def write_dau_rows(rows: DataFrame, path: str, dates: tuple[str, str] | None = None) -> None:
    """Replace every day of the table, or of ``dates`` (first, last), by ``rows`` (a rerun changes nothing).

    A day that has no rows any more is left with one without a device, which readers skip.
    """
    spark = rows.sparkSession
    stored = read_partitioned(spark, path, DAU_LEDGER).select("log_date").distinct()
    if dates:
        stored = stored.where(F.col("log_date").between(*[F.lit(parse_date(d)) for d in dates]))
    emptied = spark.createDataFrame([tuple(row) for row in stored.collect()], stored.schema)  # a row per stored day
    overwrite_partitions(rows.select(*DAU_COLUMNS).unionByName(emptied, allowMissingColumns=True), path, ["log_date"])


def build_dau_table(spark: SparkSession, records: DataFrame, path: str, rejects_path: str | None = None) -> None:
    """Batch rebuild of the DAU table from landed records; unparsable ones kept apart."""
    write_dau_rows(dau.first_per_device(logs.startups(records, distinct=False)), path)
    if rejects_path:
        logs.startup_rejects(records).write.mode("overwrite").parquet(rejects_path)


def merge_batch(spark: SparkSession, batch_first: DataFrame, path: str, batch_id: int | None = None) -> int:
    """Upsert one batch of first startups keyed by ``(log_date, mid)``; present keys stay.

    Rows are tagged with ``batch_id`` (null when not given). A repeated batch
    id appends nothing, since its keys are already present.
    """
    rows = batch_first.select(*DAU_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    return append_new_keys(spark, rows, path, DAU_LEDGER, dau.DAU_KEY, "log_date")


def rebuild_from_archive(
    spark: SparkSession, archive_root: str, path: str, dates: tuple[str, str] | None = None
) -> None:
    """Rebuild the DAU table from the archive folder alone, every day or ``dates`` (first, last).

    Only the folders of those days are read and only their partitions replaced. Lines do
    not carry a message position; ties of one millisecond go to the smaller column values.
    """
    lines = read_archive(spark, archive_root)
    if dates:
        lines = lines.where(F.col("log_date").between(*[F.lit(parse_date(d)) for d in dates]))
    records = lines.select(
        F.lit(STARTUP_TOPIC).alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("bigint").alias("kafka_offset"),
        F.col("line").alias("value"),
    )
    startups = logs.startups(records, distinct=False).where(F.col("type") == "startup")
    write_dau_rows(dau.first_per_device(startups), path, dates)


def compact_day(spark: SparkSession, path: str, date: str) -> DataFrame:
    """Rewrite a closed day of the DAU table into few files with the same rows."""
    day = compact_partition(spark, path, DAU_LEDGER, "log_date", parse_date(date))
    return day.select(*DAU_COLUMNS)


# --- jobs -------------------------------------------------------------------


def dau_backfill(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the whole DAU table from the landed startup topic and return its rows."""
    run = new_run_dir(spark, "dau_backfill")
    path = table_path or f"{run}/dau"
    build_dau_table(spark, read_raw(spark, tables_dir, "log_records"), path, f"{run}/rejects")
    return read_dau_table(spark, path)


def dau_date_scan(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_REPORT_DATE, table_path: str | None = None
) -> DataFrame:
    """One date of the DAU table, reading only that date's partition.

    Without ``table_path`` the table is first rebuilt from the landed topic.
    """
    path = table_path
    if path is None:
        path = f"{new_run_dir(spark, 'dau_table')}/dau"
        build_dau_table(spark, read_raw(spark, tables_dir, "log_records"), path)
    return read_dau_table(spark, path, date)


def dau_compact_day(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    table_path: str | None = None,
    batches: int = 16,
) -> DataFrame:
    """Compact a closed day of the DAU table, written as many small batch files.

    Without ``table_path`` the table is first built the way a stream leaves
    it: each day's rows spread over ``batches`` small files, one per writer
    task, as separate micro-batches would add them.
    """
    path = table_path
    if path is None:
        path = f"{new_run_dir(spark, 'dau_compact')}/dau"
        rows = dau.first_per_device(logs.startups(read_raw(spark, tables_dir, "log_records"), distinct=False))
        tagged = rows.select(*DAU_COLUMNS, F.lit(None).cast("bigint").alias("batch_id"))
        scattered = tagged.repartition(batches, "mid")
        scattered.write.mode("append").partitionBy("log_date").parquet(path)
    return compact_day(spark, path, date)


def archive_dau_backfill(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the DAU table from the collector's requests (the archive's source).

    Ties between startups of one millisecond go to the smaller request id;
    retried requests are separate startups.
    """
    path = table_path or f"{new_run_dir(spark, 'archive_dau')}/dau"
    startups = collector.archived_startups(read_raw(spark, tables_dir, "log_requests"))
    first = dau.first_per_key(startups, dau.DAU_KEY, ["ts", "request_id"], [*STARTUP_FIELDS, "log_hour"])
    write_dau_rows(first, path)
    return read_dau_table(spark, path)


def archive_dau_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all collector traffic, then rebuild the DAU table from nothing but that archive."""
    run = new_run_dir(spark, "archive_dau_rebuild")
    write_archive(collector.ingest(read_raw(spark, tables_dir, "log_requests")), f"{run}/archive")
    rebuild_from_archive(spark, f"{run}/archive", f"{run}/dau")
    return read_dau_table(spark, f"{run}/dau")
