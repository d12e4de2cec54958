"""Hourly action counts of the behaviour-event topic, kept exact as events stream in.

Distinct devices per hour cannot be kept by a streaming aggregation without
either approximating or dropping late data. Instead each micro-batch

1. types its event records (cached) and tags each with its UTC hour;
2. appends the records not yet in the record ledger (redeliveries of the
   at-least-once landing are recognised by ``(kafka_partition, kafka_offset)``);
3. appends their ``(hour, action, device)`` triples not yet in the triple ledger;
4. counts the hours it touched anew from both ledgers and replaces their counts.

All tables are partitioned by hour, so a batch reads only the hours it touches.
Nothing is dropped as late, and a batch that is replayed, or read again under a
new checkpoint, finds its records in the ledgers and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.config import new_run_dir
from shopstream.functions.time import MS_PER_HOUR, hour_start_utc
from shopstream.operators import logs
from shopstream.sinks.tables import append_new_keys, overwrite_partitions, read_partitioned, touched_partitions
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches

_BATCH = T.StructField("batch_id", T.LongType())
_HOUR = T.StructField("hour", T.LongType())

RECORD_LEDGER = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("evid", T.StringType()),
        T.StructField("mid", T.StringType()),
        _BATCH,
        _HOUR,
    ]
)
TRIPLE_LEDGER = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("evid", T.StringType()),
        T.StructField("mid", T.StringType()),
        _BATCH,
        _HOUR,
    ]
)
HOURLY_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("evid", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("devices", T.LongType()),
        _HOUR,
    ]
)

# Reference SQL: distinct event records per UTC hour and action.
EVENT_HOURLY_ACTION_COUNTS_SQL = """
WITH recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM log_records WHERE topic = 'app_event'
), objs AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM recs
), ev AS (
    SELECT j->>'$.mid' AS mid, CAST(j->>'$.ts' AS BIGINT) AS ts,
           CASE WHEN json_type(j, '$.evid') = 'VARCHAR' THEN j->>'$.evid' END AS evid
    FROM objs
    WHERE json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> '' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
)
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS window_start, evid,
       count(*) AS events, count(DISTINCT mid) AS devices
FROM ev GROUP BY 1, 2"""


def _hour(ms: Column) -> Column:
    """Hours since 1970, the partition of a time in milliseconds."""
    return F.floor(ms / MS_PER_HOUR)


def _counts(records: DataFrame, triples: DataFrame) -> DataFrame:
    events = records.groupBy("window_start", "evid").agg(F.count(F.lit(1)).alias("events"))
    devices = triples.groupBy("window_start", "evid").agg(F.count(F.lit(1)).alias("devices"))
    same = events["window_start"].eqNullSafe(devices["window_start"]) & events["evid"].eqNullSafe(devices["evid"])
    return events.join(devices, same, "full_outer").select(
        F.coalesce(events["window_start"], devices["window_start"]).alias("window_start"),
        F.coalesce(events["evid"], devices["evid"]).alias("evid"),
        F.coalesce(events["events"], F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(devices["devices"], F.lit(0)).cast("bigint").alias("devices"),
    )


def event_batch_handler(records_path: str, triples_path: str, counts_path: str):
    """The ``foreachBatch`` function of the hourly action counts."""

    def handle(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        typed = logs.events(records, distinct=False)
        tagged = (
            typed.select(
                "kafka_partition",
                "kafka_offset",
                hour_start_utc(F.timestamp_millis(F.col("ts"))).alias("window_start"),
                "evid",
                "mid",
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                _hour(F.col("ts")).alias("hour"),
            )
            .distinct()
            .persist()
        )
        try:
            touched = touched_partitions(tagged, "hour")
            if touched is None:
                return
            append_new_keys(spark, tagged, records_path, RECORD_LEDGER, ["kafka_partition", "kafka_offset"], "hour")
            triples = tagged.select("window_start", "evid", "mid", "batch_id", "hour").distinct()
            append_new_keys(spark, triples, triples_path, TRIPLE_LEDGER, ["window_start", "evid", "mid"], "hour")
            # Touched hours are counted anew from what the ledgers hold, so neither a
            # replay nor a new checkpoint counts anything twice or loses it.
            counts = _counts(*(read_partitioned(spark, path, schema).where(touched) for path, schema in ((records_path, RECORD_LEDGER), (triples_path, TRIPLE_LEDGER))))
            overwrite_partitions(counts.withColumn("hour", _hour(F.unix_millis("window_start"))), counts_path, ["hour"])
        finally:
            tagged.unpersist()

    return handle


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts ``(window_start, evid, events, devices)``."""
    return read_partitioned(spark, counts_path, HOURLY_COUNTS).drop("hour")


def start_event_counts(
    records: DataFrame, ledger_path: str, counts_path: str, checkpoint: str, trigger: dict | None = None
):
    """Start the hourly action counts over a streaming DataFrame of landed topic records."""
    handler = event_batch_handler(f"{ledger_path}/records", f"{ledger_path}/triples", counts_path)
    return start_batches(records, handler, checkpoint, trigger or AVAILABLE_NOW)


def event_hourly_action_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly action counts over the landed topics until drained; return the counts."""
    run = new_run_dir(spark, "event_hourly_action_counts")
    records = stream_table(spark, tables_dir, "log_records", max_files_per_trigger)
    query = start_event_counts(records, f"{run}/ledger", f"{run}/counts", f"{run}/checkpoint")
    run_until_drained(query)
    return read_hourly_counts(spark, f"{run}/counts")
