"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import cut_lineage

# Links that a task settles at a time; as many tasks work on a table as it holds times this number.
TASK_LINKS = 1 << 20
# Parts into which the links to one id are split.
SPREAD = 8


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie every id directly to the smallest one that the given links reach."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    root = np.arange(len(ids))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
    tied = np.flatnonzero(root != np.arange(len(ids)))
    return ids[tied], ids[root[tied]]


def _settled(links: DataFrame) -> DataFrame:
    """Settle the links that lie in one partition among themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def settle() -> pa.RecordBatch:
            own = star_links(*(np.concatenate(c) for c in zip(*held, strict=True)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in own], ["a", "b"])

        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            if sum(len(a) for a, _ in held) > 2 * TASK_LINKS:
                yield settle()
        if held:
            yield settle()

    return links.mapInArrow(run, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked to, for every id in a link.

    ``links`` has whole-number ``a`` and ``b``; links with a null are ignored. Each turn
    first settles what lies together, so an id keeps one link per task at most, then brings
    the links of each id together, and at last moves every id from its neighbour to that
    one's neighbour. Links always lead to smaller ids, so the turns, whose number grows with
    the logarithm of the longest path, end with all ids on the smallest of their component.
    The links to one id, however many, are spread over tasks.
    """
    # Stored first: links that Python finds would otherwise take two Python workers for each task.
    links = cut_lineage(links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a is not null and b is not null"))
    links = cut_lineage(_settled(links))
    while True:
        # A table that fits into one task is settled there whole.
        tasks = 1 + links.count() // TASK_LINKS
        links = _settled(links.coalesce(tasks))
        if tasks == 1:
            links = cut_lineage(links)
            break
        links = cut_lineage(_settled(links.repartition(tasks, "a")))
        next_one = links.groupBy("a").agg(F.min("b").alias("next")).withColumnRenamed("a", "b")
        next_one = next_one.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        part = F.pmod(F.xxhash64("a"), F.lit(SPREAD)).cast("int")
        moved = cut_lineage(links.withColumn("part", part).join(next_one, ["b", "part"], "left").select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved")))
        state = moved.agg(F.count("*").alias("links"), F.count_distinct("a").alias("ids"), F.count_if("moved").alias("moved")).first()
        links = moved.select("a", "b")
        if state["moved"] == 0 and state["links"] == state["ids"]:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
