"""Jobs over the landed log topics: parsing, DAU rows and dashboard reports.

Each job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the raw tables
(written for DuckDB); the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import DEFAULT_CUT, DEFAULT_REPORT_DATE, DEFAULT_ZONE, STARTUP_TOPIC, new_run_dir, parse_instant
from shopstream.operators import activity, dau, items, logs, reports
from shopstream.plans.dau_table import merge_batch, read_dau_table, read_summary
from shopstream.sources.tables import read_raw, read_table

# ---------------------------------------------------------------------------
# Reference SQL. STARTUPS_SQL types the startup topic: one row per distinct
# record whose value is a JSON object with a non-empty string mid and an
# integer ts; DAU_ROWS_SQL keeps each device's earliest startup per day.
# ---------------------------------------------------------------------------

STARTUPS_SQL = """
WITH recs AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
    FROM log_records WHERE topic = 'app_startup'
), objs AS (
    SELECT kafka_partition, kafka_offset, broker_ts,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM recs
), startups AS (
    SELECT kafka_partition, kafka_offset, broker_ts,
           j->>'$.mid' AS mid,
           CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j->>'$.uid' END AS uid,
           CASE WHEN json_type(j, '$.appid') = 'VARCHAR' THEN j->>'$.appid' END AS appid,
           CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN j->>'$.area' END AS area,
           CASE WHEN json_type(j, '$.os') = 'VARCHAR' THEN j->>'$.os' END AS os,
           CASE WHEN json_type(j, '$.ch') = 'VARCHAR' THEN j->>'$.ch' END AS ch,
           CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j->>'$.type' END AS type,
           CASE WHEN json_type(j, '$.vs') = 'VARCHAR' THEN j->>'$.vs' END AS vs,
           CAST(j->>'$.ts' AS BIGINT) AS ts
    FROM objs
    WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> ''
      AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
), typed AS (
    SELECT *, DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS log_date,
           lpad(CAST((ts // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour
    FROM startups
)"""

DAU_ROWS_SQL = (
    STARTUPS_SQL
    + """, dau AS (
    SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, kafka_partition, kafka_offset) = 1
)"""
)

FIRST_PER_DEVICE_SQL = DAU_ROWS_SQL + "\nSELECT * FROM dau"

PARSE_STARTUP_SQL = (
    STARTUPS_SQL
    + """
SELECT kafka_partition, kafka_offset, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour
FROM typed"""
)

STARTUP_REJECTS_SQL = """
WITH recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM log_records WHERE topic = 'app_startup'
), objs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM recs
), why AS (
    SELECT kafka_partition, kafka_offset, value,
           CASE WHEN j IS NULL THEN 'not_object'
                WHEN json_type(j, '$.mid') IS DISTINCT FROM 'VARCHAR' OR j->>'$.mid' = '' THEN 'no_mid'
                WHEN json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.ts') IS NULL THEN 'no_ts'
           END AS reason
    FROM objs
)
SELECT * FROM why WHERE reason IS NOT NULL"""

PARSE_EVENT_SQL = """
WITH recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM log_records WHERE topic = 'app_event'
), objs AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM recs
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j->>'$.type' END AS type,
       j->>'$.mid' AS mid,
       CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j->>'$.uid' END AS uid,
       CASE WHEN json_type(j, '$.os') = 'VARCHAR' THEN j->>'$.os' END AS os,
       CASE WHEN json_type(j, '$.appid') = 'VARCHAR' THEN j->>'$.appid' END AS appid,
       CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN j->>'$.area' END AS area,
       CASE WHEN json_type(j, '$.evid') = 'VARCHAR' THEN j->>'$.evid' END AS evid,
       CASE WHEN json_type(j, '$.pgid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.pgid' AS INTEGER) END AS pgid,
       CASE WHEN json_type(j, '$.npgid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.npgid' AS INTEGER) END AS npgid,
       CASE WHEN json_type(j, '$.itemid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.itemid' AS BIGINT) END AS itemid,
       CAST(j->>'$.ts' AS BIGINT) AS ts
FROM objs
WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> ''
  AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')"""

LOG_TOPIC_READ_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value
FROM log_records WHERE topic IN ('app_startup')"""

DERIVE_DATE_HOUR_SQL = STARTUPS_SQL + "\nSELECT kafka_partition, kafka_offset, ts, log_date, log_hour FROM typed"

SEEN_DEVICES_SQL = STARTUPS_SQL + "\nSELECT DISTINCT log_date, mid FROM typed"

LAUNCH_COUNT_SQL = STARTUPS_SQL + "\nSELECT log_date, count(*) AS launches FROM typed GROUP BY log_date"

HOURLY_ACTIVE_SQL = (
    STARTUPS_SQL
    + "\nSELECT log_date, log_hour, count(DISTINCT mid) AS active_devices FROM typed GROUP BY log_date, log_hour"
)

NEW_DEVICES_SQL = (
    STARTUPS_SQL
    + """
SELECT first_date AS log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS first_date FROM typed GROUP BY mid) GROUP BY first_date"""
)

NEW_USERS_SQL = (
    STARTUPS_SQL
    + """
SELECT first_date AS log_date, count(*) AS new_users
FROM (SELECT uid, min(log_date) AS first_date FROM typed WHERE uid <> '' GROUP BY uid) GROUP BY first_date"""
)

DAU_TOTAL_SQL = (
    STARTUPS_SQL
    + """
SELECT DATE '2026-03-02' AS log_date, count(DISTINCT mid) AS dau FROM typed WHERE log_date = DATE '2026-03-02'"""
)

DAU_BY_HOUR_SQL = (
    DAU_ROWS_SQL
    + """
SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = DATE '2026-03-02' GROUP BY log_hour"""
)

HOUR_COUNT_MAP_SQL = (
    DAU_ROWS_SQL
    + """, hourly AS (
    SELECT log_hour, count(*) AS n FROM dau WHERE log_date = DATE '2026-03-02' GROUP BY log_hour
)
SELECT DATE '2026-03-02' AS log_date,
       COALESCE(map_from_entries(list(struct_pack(k := log_hour, v := n) ORDER BY log_hour)), MAP {}) AS hours
FROM hourly"""
)

TODAY_VS_YESTERDAY_SQL = (
    DAU_ROWS_SQL
    + """
SELECT log_hour,
       CAST(sum(CASE WHEN log_date = DATE '2026-03-02' THEN 1 END) AS BIGINT) AS today,
       CAST(sum(CASE WHEN log_date = DATE '2026-03-01' THEN 1 END) AS BIGINT) AS yesterday
FROM dau WHERE log_date IN (DATE '2026-03-02', DATE '2026-03-01') GROUP BY log_hour"""
)

DASHBOARD_HOUR_SERIES_SQL = (
    DAU_ROWS_SQL
    + """, hours AS (
    SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)
)
SELECT h.log_hour,
       CAST(count(CASE WHEN d.log_date = DATE '2026-03-02' THEN 1 END) AS BIGINT) AS today,
       CAST(count(CASE WHEN d.log_date = DATE '2026-03-01' THEN 1 END) AS BIGINT) AS yesterday
FROM hours h LEFT JOIN dau d
  ON d.log_hour = h.log_hour AND d.log_date IN (DATE '2026-03-02', DATE '2026-03-01')
GROUP BY h.log_hour"""
)

REALTIME_TOTAL_REPORT_SQL = (
    STARTUPS_SQL
    + """, firsts AS (SELECT mid, min(log_date) AS first_date FROM typed GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       (SELECT count(DISTINCT mid) FROM typed WHERE log_date = DATE '2026-03-02') AS value
UNION ALL
SELECT 'new_mid', '新增设备', (SELECT count(*) FROM firsts WHERE first_date = DATE '2026-03-02')"""
)

REALTIME_HOURS_REPORT_SQL = (
    DAU_ROWS_SQL
    + """, hourly AS (
    SELECT log_date, log_hour, count(*) AS n FROM dau
    WHERE log_date IN (DATE '2026-03-02', DATE '2026-03-01') GROUP BY log_date, log_hour
)
SELECT 'dau' AS id,
       COALESCE((SELECT map_from_entries(list(struct_pack(k := log_hour, v := n) ORDER BY log_hour))
                 FROM hourly WHERE log_date = DATE '2026-03-02'), MAP {}) AS today,
       COALESCE((SELECT map_from_entries(list(struct_pack(k := log_hour, v := n) ORDER BY log_hour))
                 FROM hourly WHERE log_date = DATE '2026-03-01'), MAP {}) AS yesterday"""
)

CUMULATIVE_DAU_SQL = (
    DAU_ROWS_SQL
    + """, days AS (SELECT DISTINCT log_date FROM dau),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)),
counts AS (SELECT log_date, log_hour, count(*) AS n FROM dau GROUP BY log_date, log_hour),
grid AS (
    SELECT d.log_date, h.log_hour, CAST(COALESCE(c.n, 0) AS BIGINT) AS dau
    FROM days d JOIN hours h ON TRUE
    LEFT JOIN counts c ON c.log_date = d.log_date AND c.log_hour = h.log_hour
)
SELECT log_date, log_hour, dau,
       CAST(sum(dau) OVER (PARTITION BY log_date ORDER BY log_hour) AS BIGINT) AS cumulative_dau
FROM grid"""
)

DAY_OVER_DAY_SQL = (
    STARTUPS_SQL
    + """, daily AS (SELECT log_date, count(DISTINCT mid) AS dau FROM typed GROUP BY log_date)
SELECT d.log_date, d.dau, p.dau AS prev_dau,
       CASE WHEN p.dau IS NULL OR p.dau = 0 THEN NULL
            ELSE 100.0 * (d.dau - p.dau) / p.dau END AS change_pct
FROM daily d LEFT JOIN daily p ON p.log_date = d.log_date - INTERVAL 1 DAY"""
)

DAU_BY_DIMENSION_SQL = (
    DAU_ROWS_SQL
    + """
SELECT log_date, dimension, value, count(*) AS devices FROM (
    SELECT log_date, 'area' AS dimension, area AS value FROM dau
    UNION ALL SELECT log_date, 'os', os FROM dau
    UNION ALL SELECT log_date, 'ch', ch FROM dau
    UNION ALL SELECT log_date, 'vs', vs FROM dau
) GROUP BY log_date, dimension, value"""
)

DROP_SEEN_DEVICES_SQL = (
    STARTUPS_SQL
    + """, seen AS (
    SELECT DISTINCT log_date, mid FROM typed WHERE broker_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'
)
SELECT t.kafka_partition, t.kafka_offset, t.mid, t.log_date, t.ts
FROM typed t
WHERE t.broker_ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = t.log_date AND s.mid = t.mid)"""
)

DAU_INCREMENTAL_MERGE_SQL = (
    STARTUPS_SQL
    + """, old AS (
    SELECT * FROM typed WHERE broker_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, kafka_partition, kafka_offset) = 1
), new AS (
    SELECT * FROM typed WHERE broker_ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, kafka_partition, kafka_offset) = 1
)
SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM old
UNION ALL
SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM new n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.log_date = n.log_date AND o.mid = n.mid)"""
)

DAU_DATE_SCAN_SQL = DAU_ROWS_SQL + "\nSELECT * FROM dau WHERE log_date = DATE '2026-03-02'"

PROVINCE_DAU_SQL = (
    DAU_ROWS_SQL
    + """, per_area AS (
    SELECT area, count(*) AS devices FROM dau WHERE log_date = DATE '2026-03-02' GROUP BY area
)
SELECT DATE '2026-03-02' AS log_date, p.id AS province_id, p.name AS province_name,
       COALESCE(a.area, lower(p.name)) AS area, COALESCE(a.devices, 0) AS devices
FROM base_province p FULL OUTER JOIN per_area a ON a.area = lower(p.name)"""
)

ITEM_ACTION_RANKING_SQL = f"""
WITH counted AS (
    SELECT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS log_date, evid AS action, itemid,
           count(*) AS events
    FROM ({PARSE_EVENT_SQL}) ev
    WHERE evid IN ('clickItem', 'addCart', 'addFavor') AND itemid IS NOT NULL
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_date, action ORDER BY events DESC, itemid) AS rank
    FROM counted
)
SELECT r.log_date, r.action, r.rank, r.itemid, s.sku_name, r.events
FROM ranked r LEFT JOIN sku_info s ON s.id = r.itemid
WHERE r.rank <= 10"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "log_records")


def log_topic_read(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = (STARTUP_TOPIC,)) -> DataFrame:
    """The landed records of ``topics``, each record once despite at-least-once landing."""
    return logs.read_topics(_records(spark, tables_dir), topics)


def parse_startup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed startup rows, one per distinct startup record; unparsable records left out."""
    rows = logs.startups(_records(spark, tables_dir))
    return rows.select(
        "kafka_partition", "kafka_offset", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
        "ts", "log_date", "log_hour",
    )


def parse_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour events with action, page, next page and item."""
    return logs.events(_records(spark, tables_dir))


def startup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Startup records that cannot be parsed, with the reason (quarantine)."""
    return logs.startup_rejects(_records(spark, tables_dir))


def derive_date_hour(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each startup's date and two-digit hour in ``zone``."""
    rows = logs.startups(_records(spark, tables_dir), zone=zone, distinct=False)
    return logs.derive_date_hour(rows, zone).distinct()


def dau_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU rows computed from the landed startup topic (no record dedup needed for a minimum)."""
    return dau.first_per_device(logs.startups(_records(spark, tables_dir), distinct=False))


def first_seen_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(log_date, mid, ts, log_hour)`` of each device's first startup per day, for hourly reports."""
    return dau.first_seen(logs.startups(_records(spark, tables_dir), distinct=False))


def first_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first startup row per date."""
    return dau_rows(spark, tables_dir)


def seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(log_date, mid)`` of all startups."""
    return dau.seen_devices(logs.startups(_records(spark, tables_dir), distinct=False))


def _split_at(spark: SparkSession, tables_dir: str, cut: str, distinct: bool) -> tuple[DataFrame, DataFrame]:
    """Startups landed before ``cut`` (earlier batches) and from ``cut`` on (the new batch).

    The cut is a raw-column predicate, applied before parsing: it reaches the
    Parquet scan and each side parses only its own records.
    """
    before = F.col("broker_ts") < F.lit(parse_instant(cut))
    records = _records(spark, tables_dir)
    earlier = logs.startups(records.where(before), distinct=distinct)
    batch = logs.startups(records.where(~before), distinct=distinct)
    return earlier, batch


def drop_seen_devices(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """New-batch startups (``broker_ts >= cut``) of devices not seen earlier on the row's own date."""
    earlier, batch = _split_at(spark, tables_dir, cut, distinct=False)
    records = batch.select("kafka_partition", "kafka_offset", "mid", "log_date", "ts").distinct()
    return dau.drop_seen(records, dau.seen_devices(earlier))


def dau_incremental_merge(
    spark: SparkSession,
    tables_dir: str,
    cut: str = DEFAULT_CUT,
    table_path: str | None = None,
    batch_id: int = 1,
) -> DataFrame:
    """Upsert one new batch of first startups into a DAU table holding the earlier batches.

    Startups landed before ``cut`` build the table (batch 0); the rest form
    batch ``batch_id``, whose keys not yet in the table are appended. Present
    keys keep their row, and merging the same batch again appends nothing.
    Returns the merged table.
    """
    path = table_path or f"{new_run_dir(spark, 'dau_merge')}/dau"
    earlier, batch = _split_at(spark, tables_dir, cut, distinct=False)
    merge_batch(spark, dau.first_per_device(earlier), path, 0)
    merge_batch(spark, dau.first_per_device(batch), path, batch_id)
    return read_dau_table(spark, path)


def launch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App launches per day, repeat launches included, landing repeats once."""
    rows = logs.startups(_records(spark, tables_dir), distinct=False)
    records = rows.select("kafka_partition", "kafka_offset", "log_date").distinct()
    return activity.launch_count(records)


def hourly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices active in each hour."""
    return activity.hourly_active(logs.startups(_records(spark, tables_dir), distinct=False))


def new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices counted by the date of their first startup ever."""
    return activity.new_entities(logs.startups(_records(spark, tables_dir), distinct=False), "mid", "new_devices")


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users (non-empty ``uid``) counted by the date of their first startup ever, on any device."""
    rows = logs.startups(_records(spark, tables_dir), distinct=False).where(F.col("uid") != "")
    return activity.new_entities(rows, "uid", "new_users")


def approx_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per day (HLL sketch, about 0.8% standard error)."""
    return activity.approx_daily_active(logs.startups(_records(spark, tables_dir), distinct=False))


def approx_hourly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per hour (HLL sketch, about 0.8% standard error)."""
    return activity.approx_hourly_active(logs.startups(_records(spark, tables_dir), distinct=False))


def _day_rows(
    spark: SparkSession, tables_dir: str, table_path: str | None, summary_path: str | None = None
) -> DataFrame:
    """Rows for the reports: the stream's live summary or the DAU table when given, else from the topic.

    Reports filter on ``log_date``, which over the table is a partition filter:
    a report then reads one or two day partitions instead of every raw log.
    """
    if summary_path:
        return read_summary(spark, summary_path)
    if table_path:
        return read_dau_table(spark, table_path)
    return first_seen_hours(spark, tables_dir)


def dau_total(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    table_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """The headline number: distinct devices with a startup on ``date``."""
    if table_path or summary_path:
        return reports.dau_total(_day_rows(spark, tables_dir, table_path, summary_path), date)
    rows = logs.startups(_records(spark, tables_dir), distinct=False)
    return reports.dau_total(dau.seen_devices(rows), date)


def dau_by_hour(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    table_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """Devices of ``date`` by the hour each was first seen."""
    return reports.dau_by_hour(_day_rows(spark, tables_dir, table_path, summary_path), date)


def hour_count_map(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    table_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """``date``'s first-seen hourly counts as one hour-to-count map."""
    return reports.hour_count_map(_day_rows(spark, tables_dir, table_path, summary_path), date)


def today_vs_yesterday(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    table_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """First-seen hourly counts of ``date`` beside the previous day's."""
    return reports.today_vs_yesterday(_day_rows(spark, tables_dir, table_path, summary_path), date)


def dashboard_hour_series(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    table_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """The dashboard's 24-hour chart for ``date`` and the day before."""
    return reports.dashboard_hour_series(_day_rows(spark, tables_dir, table_path, summary_path), date)


def realtime_total_report(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_REPORT_DATE, table_path: str | None = None
) -> DataFrame:
    """The metric cards: daily active devices and new devices on ``date``.

    New devices need every device's first date; over the DAU table that reads
    just its ``mid`` column and partition values.
    """
    rows = read_dau_table(spark, table_path) if table_path else logs.startups(_records(spark, tables_dir), distinct=False)
    return reports.metric_cards(rows, date)


def realtime_hours_report(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_REPORT_DATE,
    id: str = "dau",
    table_path: str | None = None,
) -> DataFrame:
    """The hourly tab for metric ``id`` (``dau`` or ``new_mid``) as two sparse maps."""
    if id not in reports.METRIC_NAMES:
        raise ValueError(f"unknown metric id: {id!r}")
    rows = read_dau_table(spark, table_path) if table_path else logs.startups(_records(spark, tables_dir), distinct=False)
    counted = dau.first_seen(rows) if id == "dau" else dau.first_seen(rows, ["mid"])
    return reports.hours_report(counted, date, id)


def cumulative_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running first-seen device count through each hour of every day."""
    return reports.cumulative_dau(first_seen_hours(spark, tables_dir))


def day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices and their percentage change from the previous calendar day."""
    rows = logs.startups(_records(spark, tables_dir), distinct=False)
    return reports.day_over_day(activity.daily_active(rows))


def dau_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices broken down by area, os, channel and version."""
    return reports.dau_by_dimension(dau_rows(spark, tables_dir))


def province_dau(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_REPORT_DATE, table_path: str | None = None
) -> DataFrame:
    """Daily active devices per province on ``date`` for the map; unmatched areas kept apart.

    From the topic, each device's first startup carries only its area through
    the whole-row minimum; over the DAU table the date reads one partition.
    """
    if table_path:
        rows = read_dau_table(spark, table_path)
    else:
        startups = logs.startups(_records(spark, tables_dir), distinct=False)
        rows = dau.first_per_key(startups, dau.DAU_KEY, dau.ORDER_FIELDS, ["area"])
    return reports.province_devices(rows, read_table(spark, tables_dir, "base_province"), date)


def item_action_ranking(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most clicked, carted and favourited items per day, with catalog names.

    Landing repeats are dropped on the narrow projection the ranking reads, so
    the dedup shuffle carries five columns instead of the whole event.
    """
    rows = logs.events(_records(spark, tables_dir), distinct=False)
    records = rows.select("kafka_partition", "kafka_offset", "ts", "evid", "itemid").distinct()
    return items.item_action_ranking(records, read_table(spark, tables_dir, "sku_info"), top=top)
