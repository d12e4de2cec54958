"""Jobs over the collector's raw requests: decode, stamp, route and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_run_dir
from shopstream.operators import collector
from shopstream.sinks.tables import append_partitions
from shopstream.sources.tables import read_raw

# Reference SQL: the logString field is found with a regular expression, its
# escapes and UTF-8 validity checked by a byte grammar, then decoded ('+' is a
# space); accepted payloads are JSON objects.
DECODED_REQUESTS_SQL = r"""
WITH f AS (
    SELECT request_id, arrival_ms,
           COALESCE(regexp_matches(body, '(^|&)logString(=|&|$)'), FALSE) AS present,
           regexp_extract(body, '(?:^|&)logString(?:=([^&]*))?(?:&|$)', 1) AS raw
    FROM log_requests
), d AS (
    SELECT request_id, arrival_ms, present,
           present AND NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                   AND regexp_full_match(raw, '(?:[^%]|%[0-7][0-9A-Fa-f]|%[cCdD][0-9A-Fa-f]%[89abAB][0-9A-Fa-f]|%[eE][0-9A-Fa-f](?:%[89abAB][0-9A-Fa-f]){2}|%[fF][0-4](?:%[89abAB][0-9A-Fa-f]){3})*') AS ok,
           raw
    FROM f
), decoded AS (
    SELECT request_id, arrival_ms,
           CASE WHEN ok THEN url_decode(replace(raw, '+', ' ')) END AS payload,
           CASE WHEN NOT present THEN 'no_field' WHEN NOT ok THEN 'bad_escape' END AS reject_reason
    FROM d
), accepted AS (
    SELECT request_id, arrival_ms, payload::JSON AS j FROM decoded
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)"""

REQUEST_LOG_DECODE_SQL = DECODED_REQUESTS_SQL + "\nSELECT request_id, arrival_ms, payload, reject_reason FROM decoded"

STAMP_INGEST_TIME_SQL = (
    DECODED_REQUESTS_SQL
    + "\nSELECT request_id, arrival_ms AS ts, json_merge_patch(j, json_object('ts', arrival_ms)) AS value FROM accepted"
)

ROUTE_BY_TYPE_SQL = (
    DECODED_REQUESTS_SQL
    + """
SELECT request_id,
       CASE WHEN json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup'
            THEN 'app_startup' ELSE 'app_event' END AS topic
FROM accepted"""
)

RAW_LOG_ARCHIVE_SQL = (
    DECODED_REQUESTS_SQL
    + """
SELECT request_id, DATE '1970-01-01' + CAST(arrival_ms // 86400000 AS INTEGER) AS log_date,
       json_merge_patch(j, json_object('ts', arrival_ms)) AS line
FROM accepted"""
)

LOG_INGEST_SQL = (
    DECODED_REQUESTS_SQL
    + """
SELECT request_id,
       CASE WHEN json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup'
            THEN 'app_startup' ELSE 'app_event' END AS topic,
       DATE '1970-01-01' + CAST(arrival_ms // 86400000 AS INTEGER) AS log_date,
       json_merge_patch(j, json_object('ts', arrival_ms)) AS value
FROM accepted"""
)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "log_requests")


def request_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's decoded ``logString`` payload, or why it could not be decoded."""
    return collector.decode_requests(_requests(spark, tables_dir))


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted logs with ``ts`` overwritten by the arrival time."""
    stamped = collector.stamp(collector.accepted_logs(_requests(spark, tables_dir)))
    return stamped.select("request_id", F.col("arrival_ms").alias("ts"), "value")


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The destination topic of each accepted log."""
    accepted = collector.accepted_logs(_requests(spark, tables_dir))
    return accepted.select("request_id", collector.route_topic().alias("topic"))


def write_archive(logs: DataFrame, root: str) -> None:
    """Append stamped logs as JSON lines under ``root/log_date=<day>/``.

    Appends only add files, so earlier days are never rewritten; reading the
    folder back with ``spark.read.text`` returns every line with its day.
    """
    append_partitions(logs.select("log_date", F.col("value").alias("line")), root, ["log_date"], fmt="text")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived lines and their days, as written by :func:`write_archive`."""
    lines = spark.read.schema("value STRING, log_date DATE").option("basePath", root).text(root)
    return lines.select(F.col("value").alias("line"), "log_date")


def raw_log_archive(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive every stamped log as one JSON line in a folder per UTC day.

    Returns ``(request_id, log_date, line)`` for the archived logs.
    """
    root = archive_root or f"{new_run_dir(spark, 'raw_log_archive')}/archive"
    logs = collector.ingest(_requests(spark, tables_dir))
    write_archive(logs, root)
    return logs.select("request_id", "log_date", F.col("value").alias("line"))
