"""A current copy of the shop's order table, kept from its change feed.

Every inserted, updated or deleted row says what became of an order, and its place in
the feed says when. Each micro-batch stores the last word on every order it touches,
deletions included; a remembered deletion keeps an older entry that arrives later from
reviving the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import new_run_dir
from shopstream.functions.time import utc_date
from shopstream.operators import cdc
from shopstream.schemas import columns
from shopstream.sinks.latest import changes_path, merge_changes, newest, read_latest
from shopstream.sinks.tables import append_new_keys
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch

# A merge rewrites the whole table, so it is worth it only once many batches have come.
MERGE_EVERY = 1000

KEY = ["id"]
# An entry's row first removes the order it changes, then stores its new state.
ORDER = ["log_file", "log_offset", "row_index", "stored"]
STATES = columns(**dict(cdc.MIRROR_COLUMNS), log_file="string", log_offset="bigint", row_index="int", stored="boolean")

# Reference SQL: every removal and every new state of an order in the feed's order; the last one counts.
ORDER_TABLE_MIRROR_SQL = """
WITH entries AS (
    SELECT log_file, log_offset, any_value(row_changes) AS row_changes FROM change_entries
    WHERE schema_name = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND decode_error IS NULL
    GROUP BY log_file, log_offset
), changes AS (
    SELECT log_file, log_offset, i AS row_index, row_changes[i].before_columns AS b, row_changes[i].after_columns AS a
    FROM (SELECT *, unnest(range(1, len(row_changes) + 1)) AS i FROM entries)
), images AS (
    SELECT log_file, log_offset, row_index, 0 AS step, b AS image FROM changes
    UNION ALL SELECT log_file, log_offset, row_index, 1, a FROM changes
), fields AS (
    SELECT log_file, log_offset, row_index, step, unnest(image) AS c, unnest(range(1, len(image) + 1)) AS n FROM images
), named AS (
    SELECT log_file, log_offset, row_index, step, c.name AS name,
           arg_max({'v': CASE WHEN c.is_null THEN NULL ELSE c.value END}, n).v AS v
    FROM fields GROUP BY ALL
), states AS (
    SELECT log_file, log_offset, row_index, step,
           try_cast(max(v) FILTER (name = 'id') AS BIGINT) AS id,
           try_cast(max(v) FILTER (name = 'user_id') AS BIGINT) AS user_id,
           try_cast(max(v) FILTER (name = 'province_id') AS BIGINT) AS province_id,
           max(v) FILTER (name = 'order_status') AS order_status,
           max(v) FILTER (name = 'payment_way') AS payment_way,
           try_cast(max(v) FILTER (name = 'total_amount') AS DECIMAL(16,2)) AS total_amount,
           max(v) FILTER (name = 'consignee') AS consignee,
           max(v) FILTER (name = 'delivery_address') AS delivery_address,
           max(v) FILTER (name = 'order_comment') AS order_comment,
           try_strptime(max(v) FILTER (name = 'create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
           try_strptime(max(v) FILTER (name = 'operate_time'), '%Y-%m-%d %H:%M:%S') AS operate_time
    FROM named GROUP BY log_file, log_offset, row_index, step
), latest AS (
    SELECT * FROM states WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_file DESC, log_offset DESC, row_index DESC, step DESC) = 1
)
SELECT * EXCLUDE (row_index, step) FROM latest WHERE step = 1"""


def set_apart_undecodable(entries: DataFrame, rejects_path: str) -> None:
    """Keep the batch's entries whose payload failed to decode, each once, by day."""
    rejects = cdc.undecodable_entries(entries).withColumn("commit_date", utc_date(F.col("execute_time")))
    append_new_keys(entries.sparkSession, rejects, rejects_path, rejects.schema, cdc.ENTRY_KEY, "commit_date")


def order_batch_handler(path: str, rejects_path: str, merge_every: int = MERGE_EVERY):
    """The ``foreachBatch`` function: store the last state of each touched order, set undecodable entries apart."""

    def handle(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        entries = cdc.subscribed(entries).persist()
        try:
            write_batch(newest(cdc.order_states(entries), KEY, ORDER), changes_path(path), batch_id)
            set_apart_undecodable(entries, rejects_path)
        finally:
            entries.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merge_changes(spark, path, STATES, KEY, ORDER)

    return handle


def start_order_mirror(entries: DataFrame, path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the order table at ``path`` up to date with a streaming DataFrame of change entries."""
    return start_batches(entries, order_batch_handler(path, rejects_path, merge_every), checkpoint, trigger or AVAILABLE_NOW)


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    """The current orders, each with the feed entry that stored it."""
    return read_latest(spark, path, STATES, KEY, ORDER).where("stored").drop("row_index", "stored")


def order_table_mirror(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the landed change feed to an order table until drained; return the table."""
    run = new_run_dir(spark, "order_table_mirror")
    entries = stream_table(spark, tables_dir, "change_entries", max_files_per_trigger)
    run_until_drained(start_order_mirror(entries, f"{run}/orders", f"{run}/rejects", f"{run}/checkpoint"))
    merge_changes(spark, f"{run}/orders", STATES, KEY, ORDER)
    return read_order_table(spark, f"{run}/orders")
