"""Collector ingest as a stream: decode, stamp, archive and route each request.

Each micro-batch is decoded and stamped once (cached), then written three
ways: every accepted log as a JSON line in the day's archive folder, every log
to its topic, and every rejected request to a quarantine with its reason. All
three outputs come out once: a replay after a failure rewrites what its earlier attempt
wrote, and a request that the topics hold already, as under a new checkpoint, is
neither archived nor published again.
The archive copy and the topic copy share one stamped value, so they carry the
same ``ts``.

Topics are written as one Parquet table partitioned by day; with
``kafka_servers`` they go to Kafka instead (that path needs the Kafka
connector on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.config import new_run_dir
from shopstream.operators import collector
from shopstream.schemas import columns
from shopstream.sinks.tables import append_partitions, read_partitioned, unseen_rows
from shopstream.sources.tables import stream_table
from shopstream.streaming.common import AVAILABLE_NOW, run_until_drained, start_batches, write_batch


TOPICS = columns(request_id="bigint", topic="string", value="string", log_date="date")


def ingest_batch_handler(archive_path: str, topics_path: str | None, rejects_path: str, kafka_servers: str | None = None):
    """The ``foreachBatch`` function of the ingest stream.

    Records sent to Kafka carry their request's id as key, by which readers can drop repeats.
    """

    def handle(requests: DataFrame, batch_id: int) -> None:
        spark = requests.sparkSession
        logs = collector.ingest(requests).persist()
        # What the topics hold already was archived before it was published there.
        fresh = logs if kafka_servers else unseen_rows(spark, logs, topics_path, TOPICS, ["request_id"], "log_date").persist()
        try:
            archive = fresh.select("log_date", F.col("value").alias("line"))
            write_batch(archive, archive_path, batch_id, ["log_date"], fmt="text")
            if kafka_servers:
                records = logs.select("topic", F.col("request_id").cast("string").alias("key"), "value")
                records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
            else:
                append_partitions(fresh, topics_path, ["log_date"])
            write_batch(collector.rejected_requests(requests), rejects_path, batch_id)
        finally:
            fresh.unpersist()
            logs.unpersist()

    return handle


def start_ingest_stream(
    requests: DataFrame,
    archive_path: str,
    topics_path: str | None,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of collector requests."""
    handler = ingest_batch_handler(archive_path, topics_path, rejects_path, kafka_servers)
    return start_batches(requests, handler, checkpoint, trigger or AVAILABLE_NOW)


def read_topics(spark: SparkSession, topics_path: str) -> DataFrame:
    """The published topic records: ``(request_id, topic, log_date, value)``."""
    return read_partitioned(spark, topics_path, TOPICS).select("request_id", "topic", "log_date", "value")


def log_ingest_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the collector ingest over the landed requests until drained; return the topic records."""
    run = new_run_dir(spark, "log_ingest_stream")
    requests = stream_table(spark, tables_dir, "log_requests", max_files_per_trigger)
    query = start_ingest_stream(
        requests, f"{run}/archive", f"{run}/topics", f"{run}/rejects", f"{run}/checkpoint"
    )
    run_until_drained(query)
    return read_topics(spark, f"{run}/topics")
