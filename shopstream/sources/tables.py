"""Readers for the landed Parquet tables, in batch and as streams.

A table lives at ``<tables_dir>/<name>.parquet``: a single file for small
extracts, a folder of part files at scale. Both are read with the fixed schema
of :mod:`shopstream.schemas`, so Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def accept_repeated_keys(spark: SparkSession) -> None:
    """JSON objects may repeat a key (the last value counts); Spark's parser refuses them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table with its fixed schema."""
    accept_repeated_keys(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a raw landed table (logs, requests, change feed)."""
    return read_table(spark, tables_dir, name)


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a landed table with its fixed schema.

    New part files landing in the table's folder become new micro-batches, in
    modification-time order; ``max_files_per_trigger`` bounds a batch. A stream
    source given by name must be a folder; one given by a pattern may also be a
    single file, in any store that Spark reads.
    """
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


def stream_folder(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landing folder of Parquet files that share the schema of table ``name``."""
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
