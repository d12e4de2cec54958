"""Jobs that follow users from the app to their orders, and one that checks what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import landing, logs, sales, shopping
from shopstream.sources.tables import read_raw, read_table

_EVENTS_SQL = """
WITH recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM log_records WHERE topic = 'app_event'
), objs AS (
    SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM recs
), events AS (
    SELECT kafka_partition, kafka_offset, j->>'$.uid' AS uid, CAST(j->>'$.ts' AS BIGINT) AS ts,
           CASE WHEN json_type(j, '$.evid') = 'VARCHAR' THEN j->>'$.evid' END AS evid,
           CASE WHEN json_type(j, '$.itemid') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.itemid' AS BIGINT) END AS itemid,
           CASE WHEN json_type(j, '$.pgid') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.pgid' AS INTEGER) END AS pgid
    FROM objs
    WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> '' AND json_type(j, '$.uid') = 'VARCHAR'
      AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
)"""

PURCHASE_ATTRIBUTION_SQL = (
    _EVENTS_SQL
    + """, lines AS (
    SELECT d.id, d.sku_id, CAST(o.user_id AS VARCHAR) AS uid, epoch_ms(o.create_time) AS ordered,
           CAST(d.order_price * d.sku_num AS DECIMAL(18,2)) AS order_amount
    FROM order_detail d JOIN order_info o ON o.id = d.order_id
)
SELECT l.id AS order_detail_id, order_amount, e.evid, e.ts AS action_ts, e.kafka_partition, e.kafka_offset
FROM lines l LEFT JOIN events e ON e.itemid = l.sku_id AND e.uid = l.uid AND e.ts <= l.ordered
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY e.ts DESC NULLS LAST, e.kafka_partition DESC, e.kafka_offset DESC) = 1"""
)

PURCHASE_FUNNEL_SQL = (
    _EVENTS_SQL
    + """, steps AS (
    SELECT uid, DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS d, evid, pgid, ts * 1000 AS us FROM events WHERE uid <> ''
), clicks AS (
    SELECT DISTINCT uid, d, pgid, us FROM steps WHERE evid = 'clickItem' AND pgid IS NOT NULL
), carts AS (
    SELECT DISTINCT uid, d, us FROM steps WHERE evid = 'addCart'
), orders AS (
    SELECT CAST(user_id AS VARCHAR) AS uid, CAST(timezone('UTC', create_time) AS DATE) AS d, epoch_us(create_time) AS us
    FROM order_info WHERE user_id IS NOT NULL
)
SELECT c.d AS log_date, c.pgid, count(DISTINCT c.uid) AS clicked, count(DISTINCT a.uid) AS carted, count(DISTINCT o.uid) AS ordered
FROM clicks c
LEFT JOIN carts a ON a.uid = c.uid AND a.d = c.d AND a.us > c.us
LEFT JOIN orders o ON o.uid = a.uid AND o.d = a.d AND o.us > a.us
GROUP BY c.d, c.pgid"""
)

LANDING_GAPS_SQL = """
WITH places AS (
    SELECT topic, kafka_partition, kafka_offset AS o, count(*) AS copies, min(broker_ts) AS ts FROM log_records GROUP BY ALL
), neighbours AS (
    SELECT *, lag(o) OVER line AS before, lag(ts) OVER line AS before_ts, o - row_number() OVER line AS run
    FROM places WINDOW line AS (PARTITION BY topic, kafka_partition ORDER BY o)
)
SELECT topic, kafka_partition, min(o) AS first_offset, max(o) AS last_offset, true AS landed, CAST(sum(copies) AS BIGINT) AS copies,
       arg_min(ts, o) AS from_ts, arg_max(ts, o) AS to_ts
FROM neighbours GROUP BY topic, kafka_partition, run
UNION ALL
SELECT topic, kafka_partition, before + 1, o - 1, false, 0, before_ts, ts FROM neighbours WHERE o > before + 1"""


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with the buyer's last action on that item in the app before ordering."""
    lines = sales.sale_lines(read_table(spark, tables_dir, "order_detail"), read_table(spark, tables_dir, "order_info"))
    lines = lines.select("order_detail_id", "sku_id", "user_id", "order_time", sales.line_amount().alias("order_amount"))
    found = shopping.last_actions(lines, logs.item_actions(read_raw(spark, tables_dir, "log_records")))
    return found.select("order_detail_id", "order_amount", "action.evid", F.col("action.ts").alias("action_ts"), "action.kafka_partition", "action.kafka_offset")


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users who click an item on a page go on to fill the cart and order that day."""
    events = logs.events(read_raw(spark, tables_dir, "log_records"), distinct=False)
    return shopping.purchase_funnel(events, read_table(spark, tables_dir, "order_info"))


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stretches of the log topics landed, which are missing, and when they were written."""
    return landing.landing_runs(read_raw(spark, tables_dir, "log_records"))
