"""Jobs about the shop's customers: whom to reward or win back, and who abuses coupons together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import coupons, customers
from shopstream.sources.tables import read_raw, read_table

CUSTOMER_SEGMENTS_SQL = """
WITH customers AS (
    SELECT user_id, max(create_time) AS last_order, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount
    FROM order_info WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM customers"""

# Every pair of accounts that claim on a device within an hour, then all that can be reached over such pairs.
COUPON_RINGS_SQL = """
WITH RECURSIVE recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM log_records WHERE topic = 'app_event'
), objs AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM recs
), claims AS MATERIALIZED (
    SELECT j->>'$.mid' AS mid, j->>'$.uid' AS uid, CAST(j->>'$.ts' AS BIGINT) AS ts FROM objs
    WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> '' AND json_type(j, '$.uid') = 'VARCHAR' AND j->>'$.uid' <> ''
      AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.evid') = 'VARCHAR' AND j->>'$.evid' = 'coupon'
), pairs AS MATERIALIZED (
    SELECT DISTINCT x.uid AS a, y.uid AS b FROM claims x JOIN claims y ON x.mid = y.mid AND x.uid <> y.uid AND abs(x.ts - y.ts) < 3600000
), reached AS (
    SELECT a AS uid, a AS other FROM pairs
    UNION
    SELECT r.uid, p.b FROM reached r JOIN pairs p ON p.a = r.other
), rings AS (
    SELECT uid, min(other) AS ring, count(DISTINCT other) AS accounts FROM reached GROUP BY uid
)
SELECT r.uid, ring, accounts, claims FROM rings r JOIN (SELECT uid, count(*) AS claims FROM claims GROUP BY uid) USING (uid)"""


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they order."""
    return customers.customer_segments(read_table(spark, tables_dir, "order_info"))


def coupon_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts that claim coupons on shared devices, grouped by who is connected to whom."""
    return coupons.coupon_rings(coupons.claims(read_raw(spark, tables_dir, "log_records")).distinct())
