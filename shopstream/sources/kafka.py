"""Kafka sources in the shape of the landed tables.

The jobs read landed Parquet by default; these adapters give the same columns
straight from the brokers, so a stream can run on the live topics. They need
the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas


def _reader(spark: SparkSession, servers: str, topics: list[str], stream: bool, starting: str, max_offsets: int | None):
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    reader = reader.option("startingOffsets", starting)
    if stream and max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def log_records(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    stream: bool = True,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as ``(topic, kafka_partition, kafka_offset, broker_ts, value)``."""
    raw = _reader(spark, servers, topics, stream, starting, max_offsets_per_trigger)
    return raw.select(
        "topic",
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def change_entries(
    spark: SparkSession,
    servers: str,
    topic: str,
    stream: bool = True,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Decoded change entries published as JSON envelopes, in the landed table's schema."""
    raw = _reader(spark, servers, [topic], stream, starting, max_offsets_per_trigger)
    parsed = raw.select(F.from_json(F.col("value").cast("string"), schemas.CHANGE_ENTRIES).alias("e"))
    return parsed.select("e.*")
