"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.sinks.tables import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node in a link.

    ``links`` has columns ``a`` and ``b`` of any one type that has an order; links with a null
    or to oneself say nothing. Each turn ties the larger neighbours of every node to its
    smallest one, then does the same with the smaller neighbours. Both keep groups connected,
    and end with every node tied to its root alone after about as many turns as the logarithm
    of the number of nodes. Smallest neighbours are combined before each shuffle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    tied = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        state = tied.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            break
        before = state
        both = tied.unionByName(tied.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("low"))
        larger = tied.select("node", F.col("root").alias("at")).join(lowest.withColumnRenamed("node", "at"), "at").select("node", F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        moved = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        tied = moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct().checkpoint()
    return tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct())
