"""Jobs over the database change feed: envelopes, row-data entries and new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.config import new_run_dir
from shopstream.operators import cdc
from shopstream.sources.tables import read_table

# Reference SQL. SUBSCRIBED_SQL keeps entries of database 'shop', each
# (log_file, log_offset) once; ORDER_ROWS_SQL explodes order_info inserts into
# one row per inserted row with its after image.
SUBSCRIBED_SQL = """
WITH sub AS (
    SELECT DISTINCT * FROM change_entries WHERE schema_name = 'shop'
)"""

ORDER_ROWS_SQL = (
    SUBSCRIBED_SQL
    + """, ins AS (
    SELECT * FROM sub
    WHERE entry_type = 'ROWDATA' AND decode_error IS NULL AND table_name = 'order_info' AND event_type = 'INSERT'
), rows_ AS (
    SELECT log_file, log_offset, execute_time,
           CAST(generate_subscripts(row_changes, 1) - 1 AS INTEGER) AS row_index,
           unnest(row_changes) AS rc
    FROM ins
), images AS (
    SELECT log_file, log_offset, row_index, rc.after_columns AS cols,
           map_from_entries(list_transform(rc.after_columns,
               lambda c: struct_pack(k := c.name, v := CASE WHEN c.is_null THEN NULL ELSE c.value END))) AS image
    FROM rows_
)"""
)

CDC_ENVELOPE_READ_SQL = (
    SUBSCRIBED_SQL
    + """
SELECT log_file, log_offset, execute_time, entry_type, table_name, event_type,
       CAST(len(row_changes) AS INTEGER) AS row_count
FROM sub"""
)

CDC_ROWDATA_ENTRIES_SQL = (
    SUBSCRIBED_SQL
    + """
SELECT log_file, log_offset, table_name, event_type, CAST(len(row_changes) AS INTEGER) AS row_count
FROM sub WHERE entry_type = 'ROWDATA' AND decode_error IS NULL"""
)

CDC_ORDER_INSERTS_SQL = (
    SUBSCRIBED_SQL
    + """
SELECT log_file, log_offset, execute_time, CAST(len(row_changes) AS INTEGER) AS row_count
FROM sub
WHERE entry_type = 'ROWDATA' AND decode_error IS NULL AND table_name = 'order_info' AND event_type = 'INSERT'"""
)

CDC_ROW_IMAGES_SQL = ORDER_ROWS_SQL + "\nSELECT log_file, log_offset, row_index, CAST(len(cols) AS INTEGER) AS column_count FROM images"

CDC_AFTER_IMAGE_SQL = ORDER_ROWS_SQL + "\nSELECT log_file, log_offset, row_index, image FROM images"

CDC_ORDERS_TYPED_SQL = (
    ORDER_ROWS_SQL
    + """
SELECT log_file, log_offset, row_index,
       TRY_CAST(image['id'] AS BIGINT) AS id,
       TRY_CAST(image['user_id'] AS BIGINT) AS user_id,
       TRY_CAST(image['province_id'] AS INTEGER) AS province_id,
       image['order_status'] AS order_status,
       image['payment_way'] AS payment_way,
       TRY_CAST(image['total_amount'] AS DECIMAL(16,2)) AS total_amount,
       image['consignee'] AS consignee,
       image['delivery_address'] AS delivery_address,
       image['order_comment'] AS order_comment,
       try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       try_strptime(image['operate_time'], '%Y-%m-%d %H:%M:%S') AS operate_time
FROM images"""
)

CDC_ORDER_TOTALS_HOURLY_SQL = (
    ORDER_ROWS_SQL
    + """, typed AS (
    SELECT try_strptime(image['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
           TRY_CAST(image['total_amount'] AS DECIMAL(16,2)) AS total_amount
    FROM images
)
SELECT date_trunc('hour', create_time) AS hour_start, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount
FROM typed WHERE create_time IS NOT NULL GROUP BY 1"""
)

ORDER_CDC_SQL = (
    ORDER_ROWS_SQL
    + """
SELECT log_file, log_offset, row_index, CAST(CAST(image AS JSON) AS VARCHAR) AS value FROM images"""
)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_entries")


def cdc_envelope_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the subscribed database, each once, with their row counts."""
    return cdc.envelopes(_entries(spark, tables_dir))


def cdc_rowdata_entries(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Decoded row-data entries; undecodable ones are written to a reject folder."""
    entries = _entries(spark, tables_dir)
    path = rejects_path or f"{new_run_dir(spark, 'cdc_rejects')}/rejects"
    cdc.undecodable_entries(entries).write.mode("overwrite").parquet(path)
    return cdc.rowdata_entries(entries)


def cdc_order_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT entries of the order table."""
    return cdc.order_inserts(_entries(spark, tables_dir))


def cdc_row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per row of each order insert, with its column count."""
    return cdc.row_images(_entries(spark, tables_dir))


def cdc_after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inserted order row's after image as a name-to-value map."""
    return cdc.after_images(_entries(spark, tables_dir))


def cdc_orders_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inserted orders, one column per order field."""
    return cdc.typed_orders(_entries(spark, tables_dir))


def cdc_order_totals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count and amount of new orders on the change feed."""
    return cdc.order_totals_hourly(cdc.typed_orders(_entries(spark, tables_dir)))
