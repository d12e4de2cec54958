"""Continuous extraction of new orders from the change feed.

Each micro-batch publishes every inserted order row as one JSON record and sets
apart entries that failed to decode. Both go to tables split by the day of the
commit, and only rows whose key is not there yet are added. So an entry may come
days late, be delivered again or be replayed under a new checkpoint, and is still
published exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import new_run_dir
from shopstream.functions.time import utc_date
from shopstream.operators import cdc
from shopstream.sinks.tables import append_new_keys, read_partitioned
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches

ORDERS = (
    T.StructType()
    .add("log_file", T.StringType())
    .add("log_offset", T.LongType())
    .add("row_index", T.IntegerType())
    .add("value", T.StringType())
    .add("commit_date", T.DateType())
)

def cdc_batch_handler(orders_path: str | None, rejects_path: str, kafka_servers: str | None = None, topic: str = "order_info"):
    """The ``foreachBatch`` function: publish order inserts, set undecodable entries apart.

    Records sent to Kafka carry their key, by which readers can drop repeats.
    """

    def handle(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        entries = cdc.subscribed(entries).persist()
        commit_date = utc_date(F.col("execute_time")).alias("commit_date")
        try:
            records = cdc.order_records(entries, extra=("execute_time",))
            if kafka_servers:
                (
                    records.select(
                        F.concat_ws(":", "log_file", "log_offset", "row_index").alias("key"), "value"
                    )
                    .write.format("kafka")
                    .option("kafka.bootstrap.servers", kafka_servers)
                    .option("topic", topic)
                    .save()
                )
            else:
                append_new_keys(spark, records.select("*", commit_date), orders_path, ORDERS, cdc.ROW_KEY, "commit_date")
            rejects = cdc.undecodable_entries(entries).select("*", commit_date)
            append_new_keys(spark, rejects, rejects_path, rejects.schema, cdc.ENTRY_KEY, "commit_date")
        finally:
            entries.unpersist()

    return handle


def start_order_stream(
    entries: DataFrame,
    orders_path: str | None,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Start the order extraction over a streaming DataFrame of change entries."""
    handler = cdc_batch_handler(orders_path, rejects_path, kafka_servers)
    return start_batches(entries, handler, checkpoint, trigger or AVAILABLE_NOW)


def read_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """The published order records: ``(log_file, log_offset, row_index, value)``."""
    return read_partitioned(spark, orders_path, ORDERS).select("log_file", "log_offset", "row_index", "value")


def order_cdc_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the order extraction over the landed change feed until drained; return the records."""
    run = new_run_dir(spark, "order_cdc_stream")
    entries = stream_table(spark, tables_dir, "change_entries", max_files_per_trigger)
    query = start_order_stream(entries, f"{run}/orders", f"{run}/rejects", f"{run}/checkpoint")
    run_until_drained(query)
    return read_orders(spark, f"{run}/orders")
