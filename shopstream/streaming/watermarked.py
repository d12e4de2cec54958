"""Streaming DAU in bounded state ("state-store mode"), for very large device counts.

Startups are grouped by a one-day tumbling event-time window and device; the
state keeps each key's earliest startup (``min`` over the ordering struct) and
a two-hour watermark closes a day two hours after it ends, evicting its keys.
In update mode every key a batch touches is re-emitted; the sink appends the
emitted rows under the batch id and readers keep, per key, the smallest
``(ts, kafka_partition, kafka_offset)``. Unlike the ledger mode, an earlier
record arriving later moves a device to the earlier row, and startups of a
day the watermark has closed are dropped as late.

The window is aligned to UTC days, matching ``log_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_run_dir
from shopstream.operators import dau, logs
from shopstream.schemas import DAU_COLUMNS, STARTUP_FIELDS
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch

LATENESS = "2 hours"


def windowed_first_startups(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming earliest startup per (UTC day window, device) with watermark eviction."""
    rows = logs.startups(records, distinct=False).withColumn("event_time", F.timestamp_millis(F.col("ts")))
    packed = F.struct(*[F.col(c) for c in dau.ORDER_FIELDS], *[F.col(c) for c in [*STARTUP_FIELDS, "log_date", "log_hour"]])
    grouped = (
        rows.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "mid")
        .agg(F.min(packed).alias("_first"))
    )
    return grouped.select("mid", *[F.col(f"_first.{c}").alias(c) for c in [*dau.ORDER_FIELDS, *STARTUP_FIELDS, "log_date", "log_hour"]])


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The DAU rows: per ``(log_date, mid)`` the earliest row any batch emitted."""
    emitted = spark.read.parquet(path)
    return dau.first_per_key(emitted, dau.DAU_KEY, dau.ORDER_FIELDS, [*STARTUP_FIELDS, "log_hour"]).select(*DAU_COLUMNS)


def start_watermarked(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, lateness: str = LATENESS):
    """Start the state-store DAU stream; emitted rows land under their batch id."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, path, batch_id, ["log_date"])

    return start_batches(
        windowed_first_startups(records, lateness), handle, checkpoint, trigger or AVAILABLE_NOW, output_mode="update"
    )


def dau_stream_watermarked(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the state-store DAU stream over the landed topic until drained; return the DAU rows."""
    run = new_run_dir(spark, "dau_stream_watermarked")
    records = stream_table(spark, tables_dir, "log_records", max_files_per_trigger)
    query = start_watermarked(records, f"{run}/dau", f"{run}/checkpoint")
    run_until_drained(query)
    return read_latest(spark, f"{run}/dau")
