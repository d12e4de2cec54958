"""Partitioned Parquet tables written idempotently.

* ``overwrite_partitions`` rewrites exactly the partitions present in the
  output (dynamic partition overwrite), so re-running a day, a batch or a
  backfill leaves the table as it was.
* ``append_new_keys`` is the upsert used by the DAU table: a batch adds only
  keys the table does not hold yet, so a repeated or half-finished batch never
  duplicates or changes a row.
* ``compact_partition`` rewrites one closed partition into a few files.

Writes ask adaptive execution to ``rebalance`` by the partition columns, which
splits a hot partition value over several tasks and merges tiny ones, so one
busy day neither lands on one task nor becomes thousands of small files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.config import work_root


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains."""
    balanced = df.hint("rebalance", *partition_by)
    (
        balanced.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def append_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Append ``df`` as new files; existing partitions and files are never rewritten."""
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).format(fmt).save(path)


def _open(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with a fixed schema; a missing table reads as empty."""
    table = _open(spark, path, schema)
    return table if table is not None else spark.createDataFrame([], schema)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared work root when the session has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def touched_partitions(batch: DataFrame, column: str):
    """A filter on ``column`` selecting the table partitions a batch touches (None if empty).

    The values are days or hours, so even a backfill of years lists a few thousand.
    """
    values = [r[0] for r in batch.select(column).distinct().collect()]
    return F.col(column).isin(values) if values else None


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(right[k])
        cond = eq if cond is None else cond & eq
    return cond


def append_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    keys: list[str],
    partition_by: str,
) -> int:
    """Upsert that keeps present keys: append the batch rows whose key is not in the table.

    Only the table partitions the batch touches are read (partition pruning),
    and only their key columns, so the cost follows the days or hours a batch
    touches, not the table's size. Keys match null-safely (a null key is a
    value of its own). Re-running the same batch appends nothing. Returns the
    number of rows appended.
    """
    batch = batch.persist()  # read for its partitions, its keys and its rows
    try:
        return _append_unseen(spark, batch, path, schema, keys, partition_by)
    finally:
        batch.unpersist()


def _append_unseen(
    spark: SparkSession, batch: DataFrame, path: str, schema: StructType, keys: list[str], partition_by: str
) -> int:
    fresh = unseen_rows(spark, batch, path, schema, keys, partition_by).persist()
    try:
        count = fresh.count()
        if count:
            append_partitions(fresh, path, [partition_by])
        return count
    finally:
        fresh.unpersist()


def unseen_rows(
    spark: SparkSession, batch: DataFrame, path: str, schema: StructType, keys: list[str], partition_by: str
) -> DataFrame:
    """The batch rows whose key is not in the table, with the table's columns."""
    names = [f.name for f in schema.fields]
    touched = touched_partitions(batch, partition_by)
    table = _open(spark, path, schema) if touched is not None else None
    if table is None:
        return batch.select(*names)
    present = table.where(touched).select(*keys)
    incoming = batch.select(*keys)
    # Narrow the table's keys to those in the batch first: with a small
    # batch adaptive execution broadcasts the batch's keys, so the table's
    # keys are scanned and probed but never shuffled; a large batch falls
    # back to a sort-merge join with the same result.
    clashing = present.join(incoming, _same_keys(present, incoming, keys), "left_semi")
    return batch.join(clashing, _same_keys(batch, clashing, keys), "left_anti").select(*names)


def compact_partition(
    spark: SparkSession, path: str, schema: StructType, partition_col: str, value: object
) -> DataFrame:
    """Rewrite one partition of a table as few files holding the same rows.

    Adaptive execution chooses the number of files by the size of the data.
    The partition's rows are first checkpointed to the shared checkpoint
    folder, which cuts the read from the write, then swapped in by a dynamic
    partition overwrite: Spark stages the new files and replaces the partition
    at commit, leaving every other partition untouched.
    """
    ensure_checkpoint_dir(spark)
    if isinstance(value, str) and partition_col.endswith("date"):
        value = _dt.date.fromisoformat(value)
    rows = read_partitioned(spark, path, schema).where(F.col(partition_col) == F.lit(value))
    frozen = rows.hint("rebalance").checkpoint(eager=True)
    (
        frozen.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return read_partitioned(spark, path, schema).where(F.col(partition_col) == F.lit(value))
