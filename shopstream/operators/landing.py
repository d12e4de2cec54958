"""What has landed of a topic, and what has not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_OFFSETS = 1 << 16


def landing_runs(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Runs of offsets that all landed or are all missing, for each partition of each topic.

    Offsets are cut into blocks of ``block``. A task merges the offsets of one block into
    pieces; only pieces at the edges of blocks, two per block at most, then meet their
    neighbours to become runs. So even one partition that holds most records is spread out.
    """
    partition = ["topic", "kafka_partition"]
    places = records.select(*partition, "kafka_offset", "broker_ts", F.floor(F.col("kafka_offset") / F.lit(block)).alias("block"))
    # Copies are alike in all but number; partitions by block serve all steps within a block.
    places = places.repartition(*partition, "block").groupBy(*partition, "block", "kafka_offset").agg(F.count(F.lit(1)).alias("copies"), F.min("broker_ts").alias("ts"))
    own = Window.partitionBy(*partition, "block").orderBy("kafka_offset")
    pieces = (
        places.withColumn("piece", F.col("kafka_offset") - F.row_number().over(own))
        .groupBy(*partition, "block", "piece")
        .agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"), F.sum("copies").alias("copies"), F.min_by("ts", "kafka_offset").alias("from_ts"), F.max_by("ts", "kafka_offset").alias("to_ts"))
    )
    within = Window.partitionBy(*partition, "block").orderBy("first")
    pieces = pieces.select(
        *partition,
        "first",
        "last",
        "copies",
        "from_ts",
        "to_ts",
        F.lag("last").over(within).alias("before"),
        F.lag("to_ts").over(within).alias("before_ts"),
        F.lead("first").over(within).isNull().alias("ends_block"),
    )
    # The first and last piece of each block see their neighbours in other blocks.
    line = Window.partitionBy(*partition).orderBy("first")
    edges = pieces.where("before is null or ends_block").select(
        *partition,
        "first",
        "last",
        "copies",
        "from_ts",
        "to_ts",
        F.coalesce("before", F.lag("last").over(line)).alias("before"),
        F.coalesce("before_ts", F.lag("to_ts").over(line)).alias("before_ts"),
    )
    edges = edges.withColumn("run", F.sum(F.coalesce((F.col("first") != F.col("before") + 1).cast("int"), F.lit(1))).over(line))
    joined = edges.groupBy(*partition, "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("copies").alias("copies"),
        F.min_by("from_ts", "first").alias("from_ts"),
        F.max_by("to_ts", "first").alias("to_ts"),
        F.min_by("before", "first").alias("before"),
        F.min_by("before_ts", "first").alias("before_ts"),
    )
    runs = joined.drop("run").unionByName(pieces.where("before is not null and not ends_block").drop("ends_block"))
    landed = F.struct(F.col("first").alias("first_offset"), F.col("last").alias("last_offset"), F.lit(True).alias("landed"), "copies", "from_ts", "to_ts")
    missing = F.struct(
        (F.col("before") + 1).alias("first_offset"),
        (F.col("first") - 1).alias("last_offset"),
        F.lit(False).alias("landed"),
        F.lit(0).cast("bigint").alias("copies"),
        F.col("before_ts").alias("from_ts"),
        F.col("from_ts").alias("to_ts"),
    )
    return runs.select(*partition, F.inline(F.when(F.col("before").isNull(), F.array(landed)).otherwise(F.array(landed, missing))))
