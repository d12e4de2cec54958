"""Jobs on what devices do over time, read from both log topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import journeys, logs
from shopstream.plans.activity import STARTUPS_SQL
from shopstream.sources.tables import read_raw

DEVICE_RETENTION_SQL = (
    STARTUPS_SQL
    + """, days AS (
    SELECT DISTINCT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS cohort_date FROM typed
), sizes AS (
    SELECT cohort_date, count(DISTINCT mid) AS cohort_devices FROM days GROUP BY cohort_date
)
SELECT cohort_date, log_date, CAST(log_date - cohort_date AS INTEGER) AS day_number,
       cohort_devices, count(*) AS active_devices, count(*) / cohort_devices AS retention
FROM days JOIN sizes USING (cohort_date)
GROUP BY cohort_date, log_date, cohort_devices"""
)

VISIT_SESSIONS_SQL = """
WITH recs AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM log_records
), objs AS (
    SELECT topic, kafka_partition, kafka_offset,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM recs
), logs AS (
    SELECT topic, kafka_partition, kafka_offset, j->>'$.mid' AS mid, CAST(j->>'$.ts' AS BIGINT) AS ts,
           CASE WHEN topic = 'app_event' AND json_type(j, '$.itemid') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.itemid' AS BIGINT) END AS itemid
    FROM objs
    WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> '' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
), gaps AS (
    SELECT *, ts - lag(ts) OVER line AS gap FROM logs
    WINDOW line AS (PARTITION BY mid ORDER BY ts, topic, kafka_partition, kafka_offset)
), visits AS (
    SELECT *, sum(CASE WHEN gap <= 1800000 THEN 0 ELSE 1 END) OVER line AS visit FROM gaps
    WINDOW line AS (PARTITION BY mid ORDER BY ts, topic, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING)
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (topic = 'app_startup') AS startups,
       count(*) FILTER (topic = 'app_event') AS events, count(DISTINCT itemid) AS items
FROM visits GROUP BY mid, visit"""


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new devices come back on every later day."""
    return journeys.device_retention(logs.startups(read_raw(spark, tables_dir, "log_records"), distinct=False))


def visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of the app: a device's startups and events without a pause of over 30 minutes."""
    return journeys.visit_sessions(logs.device_logs(read_raw(spark, tables_dir, "log_records")))
