"""Document quality learnt from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength, a weighted sum of simple
measures of its text; the chance that one is preferred to another is the
logistic function of the difference. Every labelled good document is preferred to
every labelled bad one, and the model is fitted to all of these pairs. They are never
listed: documents are summed up by strength, and the sums are compared. Training
documents are split at the score below which as large a share lies as is labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import cut_lineage, text_chunks

# Documents whose strengths lie in the same step of this width are summed up; in a pair, their mean strength counts.
STEP = 1 / 8
STEPS = 256
# Tasks that add up the sums of all others before the driver does.
ADDERS = 8
ACCEPT = 0.3

# Kinds of bytes that are counted.
_KINDS = {"upper": range(65, 91), "digit": range(48, 58), "stop": b".,;:'\"-()", "shout": b"!?", "bar": b"|\\/_~^", "sign": b"#$%&*+=<>@[]{}`", "space": b" \t\r\n", "wide": range(192, 256)}
_KIND_OF = np.zeros(256, np.int64)
for _at, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[list(_bytes)] = _at + 1
MEASURES = 14


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, offsets, data in text_chunks(batch, 0, 1):
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)) * 16, sizes)
            counts = np.bincount(owner + _KIND_OF[data], minlength=16 * len(sizes)).reshape(-1, 16)[:, : len(_KINDS) + 1]
            shares = counts[:, 1:] / np.maximum(1, sizes)[:, None]
            text = data.tobytes()
            words = np.zeros((len(sizes), 4))
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own = text[a:b].split()
                if own:
                    words[i] = len(own), len(set(own)), sum(map(bytes.__eq__, own, own[1:])), b - a
            n = np.maximum(1, words[:, 0])
            distinct = words[:, 1] / n
            rows = np.column_stack([
                np.minimum(shares, [0.1, 0.05, 0.1, 0.03, 0.03, 0.03, 0.5, 0.3]),
                distinct, np.minimum(distinct, 0.5), np.minimum(words[:, 2] / n, 0.2), np.log1p(words[:, 0]), np.minimum(words[:, 3] / n, 20), words[:, 0] > 0,
            ])
            flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), MEASURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, flat], ["doc_id", "measures"])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array of ``MEASURES`` numbers that describe the whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_measure, f"doc_id {kind}, measures array<double>")


def _sums(training: DataFrame, weights: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """By label and step of strength: the number of documents, and sums of their scaled measures and of the products of these."""
    shape = (2, STEPS, 1 + MEASURES + MEASURES**2)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * STEPS, shape[2]))
        for batch in batches:
            rows = (batch.column(1).flatten().to_numpy().reshape(-1, MEASURES) - mean) / scale
            step = np.clip(np.floor(rows @ weights / STEP) + STEPS // 2, 0, STEPS - 1).astype(np.int64) + STEPS * batch.column(0).to_numpy()
            order = np.argsort(step, kind="stable")
            steps, first = np.unique(step[order], return_index=True)
            rows = rows[order]
            if len(rows):
                products = (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)
                total[steps] += np.add.reduceat(np.column_stack([np.ones(len(rows)), rows, products]), first)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * STEPS * shape[2])
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = training.select(F.col("quality").cast("bigint"), "measures").mapInArrow(summed, "sums binary")
    parts = parts.repartition(ADDERS).mapInArrow(added, "sums binary").collect()  # ADDERS rows
    return sum((np.frombuffer(row.sums) for row in parts), np.zeros(2 * STEPS * shape[2])).reshape(shape)


def _improvement(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One step of Newton's method on the mean logistic loss over all pairs of a good and a bad document."""
    (n_bad, bad, bad_products), (n_good, good, good_products) = ((k[:, 0], k[:, 1 : 1 + MEASURES], k[:, 1 + MEASURES :]) for k in (x[x[:, 0] > 0] for x in sums))
    apart = (good @ weights / n_good)[:, None] - (bad @ weights / n_bad)[None, :]
    chance = 1 / (1 + np.exp(-np.clip(apart, -30, 30)))
    pairs, doubt = n_good.sum() * n_bad.sum(), chance * (1 - chance)
    slope = (((1 - chance) @ n_bad) @ good - (n_good @ (1 - chance)) @ bad) / pairs - 0.001 * weights
    across = good.T @ doubt @ bad
    own = ((doubt @ n_bad) @ good_products + (n_good @ doubt) @ bad_products).reshape(MEASURES, MEASURES)
    return np.linalg.solve((own - across - across.T) / pairs + 0.001 * np.eye(MEASURES), slope)


def _strength(weights: np.ndarray, offset: float) -> Column:
    strength = F.lit(float(offset))
    for i, weight in enumerate(weights.tolist()):
        strength = strength + F.col("measures")[i] * weight
    return strength


def fit(training: DataFrame, accept: float = ACCEPT) -> tuple[np.ndarray, float]:
    """Weights and offset with ``score = logistic(weights * measures + offset)``, ``accept`` at the split.

    ``training`` has ``quality`` (1 or 0) and ``measures``; every row counts, and it is read
    once for each step of the fit. Without labels of both kinds there is nothing to prefer:
    every score is 1/2.
    """
    each = [F.col("measures")[i] for i in range(MEASURES)]
    seen = training.agg(F.avg("quality"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if seen[0] is None or seen[0] in (0, 1):
        return np.zeros(MEASURES), 0.0
    mean, scale = np.array(seen[1 : 1 + MEASURES]), np.maximum(seen[1 + MEASURES :], 1e-6)
    weights = np.zeros(MEASURES)
    for _ in range(25):
        change = _improvement(_sums(training, weights, mean, scale), weights)
        weights = weights + change
        if np.abs(change).max() < 1e-3:
            break
    weights = weights / scale
    # Off by at most one in 100,000 documents.
    split = training.agg(F.percentile_approx(_strength(weights, 0.0), F.lit(1 - seen[0]), 100_000)).first()[0]
    return weights, float(np.log(accept / (1 - accept)) - split)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, accept: float = ACCEPT) -> DataFrame:
    """Score whole texts from 0 to 1; from ``accept`` on a document counts as good.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``
    (1 good, 0 bad; other values are left out). ``learn_from`` is a condition on
    ``doc_id`` for labels that may be used. Returns ``doc_id``, ``score`` and
    ``accepted`` for every row; null and empty texts are scored like any other.
    """
    measured = cut_lineage(measure(docs))
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    strength = _strength(*fit(cut_lineage(measured.join(known, "doc_id").select("quality", "measures")), accept))
    scored = measured.select("doc_id", (1 / (1 + F.exp(-strength))).alias("score"))
    return scored.withColumn("accepted", F.col("score") >= accept)
