"""Alerts on devices where several accounts claim coupons within an hour, as events stream in.

Claims are kept in a ledger split by hour. A batch counts anew only the windows that its
own claims fall into, from the hours around them, so a claim may come days late, twice or
under a new checkpoint: it still counts once, in every window it belongs to. A window's
counts only ever grow, hence the largest ones are the current ones. An alert is published
when its window first qualifies, and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import new_run_dir
from shopstream.functions.time import MS_PER_HOUR, utc_date
from shopstream.operators import coupons
from shopstream.schemas import columns
from shopstream.sinks.latest import changes_path, merge_changes, read_latest
from shopstream.sinks.tables import append_new_keys, read_partitioned
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch

MIN_USERS = 3
MERGE_EVERY = 1000
KEY, ORDER = ["window_start", "mid"], ["claims", "users"]

CLAIMS = columns(kafka_partition="int", kafka_offset="bigint", mid="string", uid="string", ts="bigint", hour="bigint")
ALERTS = columns(window_start="timestamp", mid="string", users="bigint", claims="bigint")
PUBLISHED = columns(window_start="timestamp", mid="string", users="bigint", claims="bigint", alert_date="date")

# Reference SQL: distinct claims joined to every window that holds them.
COUPON_ABUSE_ALERTS_SQL = """
WITH recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM log_records WHERE topic = 'app_event'
), objs AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM recs
), claims AS (
    SELECT j->>'$.mid' AS mid, j->>'$.uid' AS uid, CAST(j->>'$.ts' AS BIGINT) AS ts FROM objs
    WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> '' AND json_type(j, '$.uid') = 'VARCHAR' AND j->>'$.uid' <> ''
      AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.evid') = 'VARCHAR' AND j->>'$.evid' = 'coupon'
)
SELECT make_timestamp((ts // 300000 - back) * 300000000) AS window_start, mid, count(DISTINCT uid) AS users, count(*) AS claims
FROM claims, range(12) AS r(back)
GROUP BY 1, 2 HAVING count(DISTINCT uid) >= 3"""


def alert_batch_handler(ledger_path: str, alerts_path: str, published_path: str, min_users: int = MIN_USERS, merge_every: int = MERGE_EVERY):
    """The ``foreachBatch`` function: remember the batch's claims, count their windows, publish new alerts."""

    def handle(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        claims = coupons.claims(records).withColumn("hour", F.floor(F.col("ts") / MS_PER_HOUR)).distinct().persist()
        try:
            hours = {row["hour"] for row in claims.select("hour").distinct().collect()}  # as many as the batch spans
            if not hours:
                return
            append_new_keys(spark, claims, ledger_path, CLAIMS, ["kafka_partition", "kafka_offset"], "hour")
            around = sorted({hour + step for hour in hours for step in (-1, 0, 1)})
            known = read_partitioned(spark, ledger_path, CLAIMS).where(F.col("hour").isin(around))
            touched = coupons.with_windows(claims.select("mid", "ts")).select(KEY).distinct()
            alerts = coupons.shared_devices(coupons.with_windows(known).join(touched, KEY, "left_semi"), min_users).select(ALERTS.names).persist()
            try:
                write_batch(alerts, changes_path(alerts_path), batch_id)
                append_new_keys(spark, alerts.withColumn("alert_date", utc_date(F.col("window_start"))), published_path, PUBLISHED, KEY, "alert_date")
            finally:
                alerts.unpersist()
        finally:
            claims.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merge_changes(spark, alerts_path, ALERTS, KEY, ORDER)

    return handle


def start_coupon_alerts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, min_users: int = MIN_USERS) -> StreamingQuery:
    """Watch a streaming DataFrame of landed topic records; ledger, alerts and published alerts lie under ``path``."""
    handler = alert_batch_handler(f"{path}/claims", f"{path}/alerts", f"{path}/published", min_users)
    return start_batches(records, handler, checkpoint, trigger or AVAILABLE_NOW)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every alert with the current counts of its window."""
    return read_latest(spark, f"{path}/alerts", ALERTS, KEY, ORDER)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The alerts as they were published, with the counts of that moment."""
    return read_partitioned(spark, f"{path}/published", PUBLISHED).drop("alert_date")


def coupon_abuse_alerts(spark: SparkSession, tables_dir: str, min_users: int = MIN_USERS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the landed event topic until drained; return the alerts."""
    run = new_run_dir(spark, "coupon_abuse_alerts")
    records = stream_table(spark, tables_dir, "log_records", max_files_per_trigger)
    run_until_drained(start_coupon_alerts(records, run, f"{run}/checkpoint", min_users=min_users))
    return read_alerts(spark, run)
