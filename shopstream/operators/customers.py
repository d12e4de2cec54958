"""Scores that tell a shop's best customers from those to win back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.sinks.tables import ensure_checkpoint_dir

SCORES = 5
# Wide enough for amounts, numbers of orders and microseconds alike.
_VALUE = "decimal(26,2)"


def score_bounds(rows: DataFrame, measures: dict[str, Column], scores: int = SCORES) -> dict[str, list[tuple[int, object]]]:
    """For each measure the scores that occur, each with the smallest value that earns it.

    A value's score is ``1 + floor(scores * below / n)``, where ``below`` of the ``n`` rows have
    a smaller value. Values are sorted in ranges, one to a task; a task learns how many rows lie
    in the ranges before its own from their sums alone. At most ``scores`` rows a measure come back.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast(_VALUE).alias("value")) for name, value in measures.items()])).alias("m"))
    counted = values.groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that every value stays in the range in which it is counted.
    ranged = counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = lambda line: F.coalesce(F.sum("n").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ranged.groupBy("measure", "part").agg(F.sum("n").alias("n"))
    measure = Window.partitionBy("measure")
    parts = parts.select("measure", "part", earlier(measure.orderBy("part")).alias("before"), F.sum("n").over(measure).alias("total"))
    placed = ranged.withColumn("within", earlier(Window.partitionBy("measure", "part").orderBy("value"))).join(parts, ["measure", "part"])
    score = F.expr(f"1 + ({scores} * (before + within)) div total").cast("int")
    bounds: dict[str, list] = {name: [] for name in measures}
    for row in placed.groupBy("measure", score.alias("score")).agg(F.min("value").alias("least")).orderBy("score").collect():
        bounds[row["measure"]].append((row["score"], row["least"]))
    return bounds


def customer_segments(orders: DataFrame) -> DataFrame:
    """Each customer's last order, number of orders and amount, and a score from 1 to 5 for each of them."""
    ensure_checkpoint_dir(orders.sparkSession)
    customers = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("create_time").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(26,2)").alias("amount")
    )
    customers = customers.checkpoint()  # read for the bounds and for the scores
    measures = {"recency": F.unix_micros("last_order"), "frequency": F.col("orders"), "monetary": F.col("amount")}
    bounds = score_bounds(customers, measures)
    earned = lambda name: F.coalesce(*[F.when(measures[name].cast(_VALUE) >= F.lit(least), score) for score, least in reversed(bounds[name])], F.lit(1))
    return customers.select("*", *[earned(name).alias(name) for name in measures])
