"""Exact top-k inner products with vector-approximation cells.

Stored vectors are held in blocks. Each block also has a coarse copy in which a
component is only known to lie in one of a few cells. Scanning the coarse copy
bounds every score from above and below; exact vectors are then read in the
order of their upper bounds, until no unread one can reach the k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
# The bounds of long vectors add up the widths of many cells; wide cells would leave out few vectors.
CELLS = 64


def _blocks(vectors: DataFrame, scale: float, rows: int) -> DataFrame:
    """Rows of up to ``rows`` vectors each: ``size``, ``ids`` and whole-number ``values``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vector = part.column(1)
                width = np.diff(vector.offsets.to_numpy())
                for size in np.unique(width).tolist():
                    same = np.flatnonzero(width == size)
                    flat = vector.take(pa.array(same)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    values = np.floor(flat * scale).astype("<i8")
                    ids = part.column(0).to_numpy(zero_copy_only=False)[same].astype("<i8")
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())], ["size", "ids", "values"])

    usable = vectors.where("id is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    return usable.select("id", "vector").mapInArrow(run, "size int, ids binary, values binary")


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products of all rows of ``a`` with all rows of ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and scores of the ``k`` best of one block, query by query, own ids left out.

    All cells of a component are equally wide. So both bounds of a score lie at a distance
    from the product with the cells' lower ends that only depends on the query, and one
    matrix product gives the bounds of all scores.
    """
    low = values.min(axis=0)
    width = np.maximum(1, -(-(values.max(axis=0) - low + 1) // CELLS))
    cells = ((values - low) // width).astype(np.uint8)
    products = _exact(queries, low + cells.astype(np.int64) * width)
    below, above = np.minimum(queries, 0) @ (width - 1), np.maximum(queries, 0) @ (width - 1)
    for row, query in enumerate(query_ids.tolist()):
        others = np.flatnonzero(ids != query)
        if not len(others):
            continue
        bound = products[row, others] + above[row]
        if len(others) > k:
            reached = np.partition(bound, len(others) - k)[len(others) - k] - above[row] + below[row]
            keep = bound >= reached
            others, bound = others[keep], bound[keep]
        order = np.argsort(-bound, kind="stable")
        others, bound = others[order], bound[order]
        scores = np.zeros(0, np.int64)
        read = 0
        while read < len(others):
            if read >= k and bound[read] < np.partition(scores, len(scores) - k)[len(scores) - k]:
                break
            # Ever longer steps, as many equal vectors have to be read to the last.
            step = others[read : 2 * max(k, read)]
            scores = np.concatenate([scores, values[step] @ queries[row]])
            read += len(step)
        best = np.lexsort((ids[others[:read]], -scores))[:k]
        yield np.full(len(best), query), ids[others[best]], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the highest whole-number inner product for every query.

    Both inputs have ``id`` (a whole number) and ``vector``; other columns are
    ignored. Components become ``floor(scale * x)``. A vector that is null or holds
    null or non-finite components takes no part; vectors of different sizes are not
    compared; a query is never its own answer; repeated queries are asked once.
    Returns ``query_id, rank, vec_id, score``; equal scores go to the smaller id.
    """
    spread = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    stored = _blocks(vectors, scale, BLOCK_ROWS).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread)))
    asked = _blocks(queries.dropDuplicates(["id"]), scale, QUERY_ROWS).select(
        "size", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(spread - 1).cast("bigint"))).alias("part")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, ids, values, query_ids, query_values = (c[i].as_py() for c in batch.columns)
                ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                values, query_values = np.frombuffer(values, "<i8").reshape(len(ids), size), np.frombuffer(query_values, "<i8").reshape(len(query_ids), size)
                rows = list(zip(*best_in_block(query_values, query_ids, values, ids, k), strict=True))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in rows], ["query_id", "vec_id", "score"])

    pairs = asked.join(stored, ["part", "size"]).select("size", "ids", "values", "query_ids", "query_values")
    found = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
