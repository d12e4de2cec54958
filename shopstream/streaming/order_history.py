"""Every version of each shop order with the time it held, kept from the change feed.

What the feed says about orders is remembered in a ledger split by ranges of order ids;
recent entries mostly concern recent orders, so a batch meets few of them. A batch works
out anew the versions of the orders it touches, and only those. The more of an order's
states are known, the better its versions, hence the best informed ones are the current
ones, and entries may come days late, twice or under a new checkpoint.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import new_run_dir
from shopstream.operators import cdc
from shopstream.schemas import columns
from shopstream.sinks.latest import changes_path, merge_changes, read_latest
from shopstream.sinks.tables import append_new_keys, read_partitioned, touched_partitions
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch
from shopstream.streaming.orders import set_apart_undecodable

MERGE_EVERY = 1000
# Order ids in one part of the ledger.
RANGE_IDS = 1_000_000
KEY, ORDER = cdc.ROW_KEY, ["known"]

_PLACE = {"log_file": "string", "log_offset": "bigint", "row_index": "int"}
_FIELDS = {"id": "bigint", "user_id": "bigint", "province_id": "bigint", "order_status": "string", "payment_way": "string", "total_amount": "decimal(16,2)"}
STATES = columns(**_PLACE, **_FIELDS, stored="boolean", execute_time="timestamp", id_range="bigint")
VERSIONS = columns(**_PLACE, **_FIELDS, valid_from="timestamp", valid_to="timestamp", known="bigint")

# Reference SQL: all removals and new states of an order in the feed's order; each ends the one before.
ORDER_HISTORY_SQL = """
WITH entries AS (
    SELECT log_file, log_offset, any_value(execute_time) AS t, any_value(row_changes) AS row_changes FROM change_entries
    WHERE schema_name = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND decode_error IS NULL
    GROUP BY log_file, log_offset
), changes AS (
    SELECT log_file, log_offset, t, i - 1 AS row_index, row_changes[i].before_columns AS b, row_changes[i].after_columns AS a
    FROM (SELECT *, unnest(range(1, len(row_changes) + 1)) AS i FROM entries)
), images AS (
    SELECT log_file, log_offset, t, row_index, 0 AS step, b AS image FROM changes
    UNION ALL SELECT log_file, log_offset, t, row_index, 1, a FROM changes
), fields AS (
    SELECT log_file, log_offset, t, row_index, step, unnest(image) AS c, unnest(range(1, len(image) + 1)) AS n FROM images
), named AS (
    SELECT log_file, log_offset, t, row_index, step, c.name AS name,
           arg_max({'v': CASE WHEN c.is_null THEN NULL ELSE c.value END}, n).v AS v
    FROM fields GROUP BY ALL
), states AS (
    SELECT log_file, log_offset, t, row_index, step,
           try_cast(max(v) FILTER (name = 'id') AS BIGINT) AS id,
           try_cast(max(v) FILTER (name = 'user_id') AS BIGINT) AS user_id,
           try_cast(max(v) FILTER (name = 'province_id') AS BIGINT) AS province_id,
           max(v) FILTER (name = 'order_status') AS order_status,
           max(v) FILTER (name = 'payment_way') AS payment_way,
           try_cast(max(v) FILTER (name = 'total_amount') AS DECIMAL(16,2)) AS total_amount
    FROM named GROUP BY log_file, log_offset, t, row_index, step
), versions AS (
    SELECT *, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY log_file, log_offset, row_index, step) AS valid_to
    FROM states WHERE id IS NOT NULL
)
SELECT * EXCLUDE (t, step) FROM versions WHERE step = 1"""


def history_batch_handler(path: str, merge_every: int = MERGE_EVERY):
    """The ``foreachBatch`` function: remember what the batch says, then renew the versions of the orders it touches."""

    def handle(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        entries = cdc.subscribed(entries).persist()
        states = cdc.order_states(entries, extra=("execute_time",)).dropDuplicates([*KEY, "stored"])
        states = states.withColumn("id_range", F.floor(F.col("id") / RANGE_IDS)).select(STATES.names).persist()
        try:
            touched = touched_partitions(states, "id_range")
            if touched is not None:
                append_new_keys(spark, states, f"{path}/states", STATES, [*KEY, "stored"], "id_range")
                known = read_partitioned(spark, f"{path}/states", STATES).where(touched)
                versions = cdc.order_versions(known.join(states.select("id").distinct(), "id", "left_semi"))
                write_batch(versions.select(VERSIONS.names), changes_path(f"{path}/versions"), batch_id)
            set_apart_undecodable(entries, f"{path}/rejects")
        finally:
            states.unpersist()
            entries.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merge_changes(spark, f"{path}/versions", VERSIONS, KEY, ORDER)

    return handle


def start_order_history(entries: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the order history under ``path`` up to date with a streaming DataFrame of change entries."""
    return start_batches(entries, history_batch_handler(path, merge_every), checkpoint, trigger or AVAILABLE_NOW)


def read_order_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every order; the current ones have no ``valid_to``."""
    return read_latest(spark, f"{path}/versions", VERSIONS, KEY, ORDER).drop("known")


def orders_at(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """The orders as they stood at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def order_history(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed change feed into an order history until drained; return the history."""
    run = new_run_dir(spark, "order_history")
    entries = stream_table(spark, tables_dir, "change_entries", max_files_per_trigger)
    run_until_drained(start_order_history(entries, run, f"{run}/checkpoint"))
    return read_order_history(spark, run)
