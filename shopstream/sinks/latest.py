"""Tables of the latest row per key, kept by batches that never read the table.

A batch appends the newest row of each key it saw. Which of two rows is newer is
decided by columns of the rows themselves, never by when they arrived, so batches
may come late, twice or under a new checkpoint, and always leave the same table.

    changes/stream_id=../batch_id=..   one folder per batch; a replay replaces its own
    merged/version=..                  all rows of the batches that a merge covers
    merges                             one row per merge, written last

Now and then the changes are merged into a new version. Readers see it once its row
in ``merges`` is there, and until then the one before it, so never a part of a table.
Versions and batches that a later merge covers are not read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.sinks.tables import read_partitioned

MERGES = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("covers", T.MapType(T.StringType(), T.LongType())),
    ]
)
_BATCH = [T.StructField("stream_id", T.StringType()), T.StructField("batch_id", T.LongType())]


def changes_path(path: str) -> str:
    return f"{path}/changes"


def newest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row of each key with the largest ``order``; combined before the shuffle, so no key is too busy."""
    best = F.max_by(F.struct("*"), F.struct(*order)).alias("_row")
    return rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key]).agg(best).select("_row.*")


def _last_merge(spark: SparkSession, path: str) -> tuple[int, str | None, dict[str, int]]:
    row = read_partitioned(spark, f"{path}/merges", MERGES).orderBy(F.desc("number")).first()
    return (row["number"], row["version"], dict(row["covers"])) if row else (0, None, {})


def _not_covered(covers: dict[str, int]) -> Column:
    """The batches that came after a merge; a filter on partitions."""
    kept = F.lit(True)
    for stream, batch in covers.items():
        kept = kept & ~((F.col("stream_id") == stream) & (F.col("batch_id") <= batch))
    return kept


def _current(spark: SparkSession, path: str, schema: T.StructType, key: list[str], order: list[str], upto: Column) -> DataFrame:
    _, version, covers = _last_merge(spark, path)
    changes = read_partitioned(spark, changes_path(path), T.StructType([*schema.fields, *_BATCH]))
    changes = newest(changes.where(_not_covered(covers) & upto).select(schema.names), key, order)
    if version is None:
        return changes
    merged = read_partitioned(spark, f"{path}/merged", T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
    merged = merged.where(F.col("version") == version).select(schema.names)
    # Few changes are broadcast, so that the rows they don't touch are only scanned.
    touched = changes.select(key)
    met = merged.join(touched, key, "left_semi").select(schema.names)
    return merged.join(touched, key, "left_anti").select(schema.names).unionByName(newest(met.unionByName(changes), key, order))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: list[str], order: list[str]) -> DataFrame:
    """The newest row of every key. No column of ``key`` may be null."""
    return _current(spark, path, schema, key, order, F.lit(True))


def merge_changes(spark: SparkSession, path: str, schema: T.StructType, key: list[str], order: list[str]) -> None:
    """Write all batches so far into a new version of the table, then switch readers over to it."""
    number, _, covers = _last_merge(spark, path)
    batches = read_partitioned(spark, changes_path(path), T.StructType([*schema.fields, *_BATCH])).where(_not_covered(covers))
    found = {row["stream_id"]: row["last"] for row in batches.groupBy("stream_id").agg(F.max("batch_id").alias("last")).collect()}  # a row per checkpoint
    if not found:
        return
    # Batches that land meanwhile belong to the next merge.
    upto = F.lit(False)
    for stream, batch in found.items():
        upto = upto | ((F.col("stream_id") == stream) & (F.col("batch_id") <= batch))
    version = uuid.uuid4().hex
    _current(spark, path, schema, key, order, upto).hint("rebalance").write.parquet(f"{path}/merged/version={version}")
    spark.createDataFrame([(number + 1, version, covers | found)], MERGES).coalesce(1).write.mode("append").parquet(f"{path}/merges")
