"""Whitening of embeddings: uncorrelated components of equal variance.

Components become whole numbers, so the covariance over all distinct vectors is summed
up exactly on the executors. Only that matrix, whose size depends on the vectors' length
alone, is solved in one place: its eigenvectors are found fast in 32-bit numbers, then
corrected by matrix products in extended precision. Each round squares the error, except
among eigenvalues too close to be told apart; those are solved again as small problems
of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.shared import stored

COMPONENTS = 16
# Vectors that numpy works on at a time.
CHUNK_ROWS = 4096
# Eigenvalues below this part of the largest one count as no variance at all.
NO_VARIANCE = 1e-12

Wide = np.longdouble


def whole_numbers(vector: str, scale: float) -> str:
    """SQL for ``floor(scale * x)`` of each component; null for a vector with a component that is not a usable number."""
    usable = f"{vector} is not null and size({vector}) > 0 and not exists({vector}, x -> x is null or isnan(x) or abs(x) >= 1e12)"
    return f"case when {usable} then transform({vector}, x -> cast(floor({scale}D * cast(x as double)) as bigint)) end"


def _matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Chunks of vectors of one length, as matrices with the place of their first row."""
    flat, width = column.flatten().to_numpy(), len(column[0]) if len(column) else 1
    rows = flat.reshape(-1, width)
    for at in range(0, len(rows), CHUNK_ROWS):
        yield at, rows[at : at + CHUNK_ROWS]


def _product(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows``, without rounding wherever whole numbers allow it."""
    if not len(rows) or float(np.abs(rows).max()) ** 2 * len(rows) < 2**53:
        return (rows.astype(np.float64).T @ rows.astype(np.float64)).astype(Wide)
    return rows.astype(Wide).T @ rows.astype(Wide)


def moments(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], products: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products, of the prepared rows of ``vector``.

    Tasks add up their own rows; the lines of these matrices are then added line by line, so
    that no task ever holds more than one matrix. Numbers travel as two doubles each.
    """
    schema = "line int, high array<double>, low array<double>"

    def as_rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        high = [line.astype(np.float64) for line in total.values()]
        low = [(line - h).astype(np.float64) for line, h in zip(total.values(), high, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(high, pa.list_(pa.float64())), pa.array(low, pa.list_(pa.float64()))], ["line", "high", "low"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for _, rows in _matrices(batch.column(0)):
                rows = prepare(rows)
                part = np.vstack([rows.sum(axis=0).astype(Wide), *([_product(rows)] if products else [])])
                sums = part if sums is None else sums + part
        if sums is not None:
            yield as_rows(dict(enumerate(sums)))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, high, low in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total[line] = total.get(line, 0) + np.array(high, Wide) + np.array(low, Wide)
        if total:
            yield as_rows(total)

    lines = vectors.select("vector").mapInArrow(own, schema).repartition("line").mapInArrow(added, schema)
    found = sorted(lines.collect(), key=lambda row: row["line"])  # as many lines as a vector has components, and one
    matrix = np.array([np.array(row["high"], Wide) + np.array(row["low"], Wide) for row in found])
    return matrix[0], matrix[1:]


def _sub_solve(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Turn the vectors of each cluster of close eigenvalues into eigenvectors within their common space."""
    order = np.argsort(-values)
    vectors, values = vectors[:, order], values[order]
    for own in np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > gap) + 1):
        if len(own) > 1:
            # Without their common part, the small differences within a cluster keep all their digits.
            basis, middle = vectors[:, own], values[own].mean()
            inner = basis.T @ (matrix @ basis - middle * basis)
            size = np.abs(inner).max()
            if size > 0:
                _, turn = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(np.float64))
                vectors[:, own] = basis @ turn[:, ::-1].astype(Wide)
    return vectors


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and their unit vectors as columns.

    Equal eigenvalues have any orthogonal vectors of their common space.
    """
    scale = np.abs(matrix).max()
    if not scale > 0:
        return np.zeros(len(matrix), Wide), np.eye(len(matrix), dtype=Wide)
    matrix = matrix.astype(Wide) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(Wide)
    unit = np.eye(len(matrix), dtype=Wide)
    smallest = np.inf
    for _ in range(rounds):
        # How far the vectors are from being orthogonal, and the matrix from being diagonal in them.
        skew = unit - vectors.T @ vectors
        turned = vectors.T @ (matrix @ vectors)
        values = np.diag(turned) / (1 - np.diag(skew))
        error = np.sqrt((((turned - np.diag(values)) ** 2).sum()) + (skew**2).sum())
        gap = 2 * error
        apart = values[None, :] - values[:, None]
        close = np.abs(apart) <= gap
        step = np.where(close, skew / 2, (turned + values[None, :] * skew) / np.where(close, 1, apart))
        vectors = vectors + vectors @ step
        if (close & ~unit.astype(bool)).any():
            vectors = _sub_solve(matrix, vectors, values, gap)
        if np.abs(step).max() < np.finfo(Wide).eps * 8 or (error >= smallest / 2 and error < 1e-16):
            break
        smallest = min(smallest, error)
    for _ in range(2):  # the small problems leave their vectors orthogonal to double precision only
        vectors = vectors + vectors @ ((unit - vectors.T @ vectors) / 2)
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What turns whole-number vectors into whitened ones."""

    size: int  # components of a vector
    n: int  # distinct vectors
    sums: tuple[int, ...]  # of each component over them
    middle: np.ndarray  # the whole number next to each component's mean
    rest: np.ndarray  # the mean less that number
    axes: np.ndarray  # unit eigenvectors over the root of their variance, as columns
    explained: np.ndarray  # each one's part of the whole variance

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.middle) - self.rest) @ self.axes

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """The exact squared distance from the mean, times ``n`` squared; null beyond 64 bits."""
        away = rows - self.middle
        shift = [s - self.n * m for s, m in zip(self.sums, self.middle.tolist(), strict=True)]
        largest = self.n * int(np.abs(away).max(initial=0)) + max(map(abs, shift))
        kind = np.int64 if largest**2 * self.size < 2**63 else object
        away = self.n * away.astype(kind) - np.array(shift, kind)
        return [int(x) if x < 2**63 else None for x in (away * away).sum(axis=1)]


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on the distinct whole-number vectors of one ``size`` in the stored table ``vectors``."""
    n = vectors.count()
    sums = [int(x) for x in moments(vectors, lambda rows: rows, products=False)[0]]
    middle = np.array([round(s / n) for s in sums], np.int64)
    _, products = moments(vectors, lambda rows: rows - middle)
    rest = np.array([Wide(s - n * m) / n for s, m in zip(sums, middle.tolist(), strict=True)], Wide)
    covariance = products / n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    kept = np.flatnonzero(values > NO_VARIANCE * max(values[0], 0))[:components]
    axes = (axes[:, kept] / np.sqrt(values[kept])).astype(np.float64)
    return Whitening(size, n, tuple(sums), middle, rest.astype(np.float64), axes, (values[kept] / np.trace(covariance)).astype(np.float64) if len(kept) else np.zeros(0))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at worst."""
    if not len(model.explained):
        return 0.0
    sums, products = moments(vectors, model.whiten)
    mean = sums / model.n
    return float(np.abs(products / model.n - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: float = 64.0) -> DataFrame:
    """Whitened vectors: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id`` and ``vector``; other columns are ignored. Entries become
    ``floor(scale * x)``. Vectors that are null, empty, or hold an entry that is null, not finite
    or beyond 1e12 take no part. The model is fitted on each distinct vector once (``n`` of them);
    every row, repeated ones too, is whitened. Vectors of another length live in another space and
    are whitened by themselves. Components are numbered from 1 by falling variance; those without
    variance are left out, so equal or single vectors, like an empty table, give no rows.
    """
    rows = vectors.select("vec_id", F.expr(whole_numbers("vector", scale)).alias("vector")).where("vector is not null")
    distinct = stored(rows.select("vector").distinct().withColumn("size", F.size("vector")), "whitening-vectors")
    schema = T.StructType([rows.schema["vec_id"], *T._parse_datatype_string("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double").fields])
    found = vectors.sparkSession.createDataFrame([], schema)
    for size in sorted(row["size"] for row in distinct.select("size").distinct().collect()):
        own = distinct.where(F.col("size") == size)
        model = fit_whitening(own, size, components)
        found = found.unionByName(rows.where(F.size("vector") == size).mapInArrow(_whitened(model, identity_error(own, model)), schema))
    return found


def _whitened(model: Whitening, error: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(model.explained)
        for batch in batches:
            for at, rows in _matrices(batch.column(1)):
                ids = np.repeat(np.arange(at, at + len(rows)), many)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(ids)),
                        pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(ids), model.n)),
                        pa.array(model.deviations(rows), pa.int64()).take(pa.array(ids - at)),
                        pa.array(model.whiten(rows).ravel()),
                        pa.array(np.tile(model.explained, len(rows))),
                        pa.array(np.full(len(ids), error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return run
