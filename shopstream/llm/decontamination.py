"""Benchmark decontamination by winnowed word fingerprints.

Texts become words; every run of ``span`` words contributes its smallest k-gram
hash. Two texts that share a run of ``span`` words therefore share a fingerprint
inside it, so joining fingerprints finds every such run. A hit carries the words
around it, which are compared one by one to find how far the match extends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import PrefixHashes, cut_lineage, hash_filter, may_hold, mixed, text_chunks

SPAN_WORDS = 10
GRAM_WORDS = 5
# Copies of each benchmark fingerprint, so that one popular passage spreads over tasks.
SPREAD = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_SCHEMA = "id {id_type}, n_words bigint, span int, gram string, hash bigint, position int, before array<string>, after array<string>"


def _fingerprints(spans: list[int] | None, wanted: np.ndarray | None, arrow_schema: pa.Schema) -> Callable:
    """Fingerprint rows of ``(id, text)`` batches.

    ``spans`` lists the run lengths to guarantee; without it each text uses its
    own length up to SPAN_WORDS. ``wanted`` keeps only grams that may match.
    One row per text carries its word count and no position.
    """

    def rows_of(ids, offsets, data):
        lower = _LOWER[data]
        inside = _IN_WORD[lower]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
        owner = np.searchsorted(offsets, starts, "right") - 1
        first = np.searchsorted(starts, offsets)
        counts = np.diff(first)
        hashes = PrefixHashes(lower).of(starts, ends)
        text = lower.tobytes()
        word = lambda i: text[starts[i] : ends[i]].decode("utf-8", "replace")
        ids = ids.to_pylist()
        for i, n in zip(ids, counts.tolist(), strict=True):
            yield i, n, None, f"\n{i}", None, None, None, None
        for span in spans or range(1, SPAN_WORDS + 1):
            k = min(GRAM_WORDS, span)
            if len(starts) < span:
                continue
            grams = np.zeros(len(starts) - k + 1, np.uint64)
            for j in range(k):
                grams = grams * np.uint64(0x100000001B3) + hashes[j : j + len(grams)]
            grams = mixed(grams)
            whole = owner[: len(starts) - span + 1] == owner[span - 1 :]
            if spans is None:
                whole &= np.minimum(counts, SPAN_WORDS)[owner[: len(whole)]] == span
            best, at = grams[: len(whole)].copy(), np.arange(len(whole))
            for j in range(1, span - k + 1):
                less = grams[j : j + len(whole)] < best
                best[less] = grams[j : j + len(whole)][less]
                at[less] = np.flatnonzero(less) + j
            at = np.unique(at[whole])
            if wanted is not None:
                at = at[may_hold(wanted, grams[at])]
            for i in at.tolist():
                d = owner[i]
                yield (
                    ids[d],
                    None,
                    span,
                    " ".join(map(word, range(i, i + k))),
                    int(grams[i].astype(np.int64)),
                    i - int(first[d]),
                    [word(j) for j in range(i - 1, max(first[d], i - span + k) - 1, -1)],
                    [word(j) for j in range(i + k, min(first[d + 1], i + span))],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in text_chunks(batch, 0, 1):
                rows = list(zip(*rows_of(ids, offsets, data), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, arrow_schema, strict=True)], schema=arrow_schema)

    return run


def _fingerprint_rows(df: DataFrame, id_column: str, text_column: str, spans: list[int] | None, wanted: np.ndarray | None) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    empty = df.sparkSession.createDataFrame([], _SCHEMA.format(id_type=texts.schema["id"].dataType.simpleString()))
    return texts.mapInArrow(_fingerprints(spans, wanted, to_arrow_schema(empty.schema)), empty.schema)


def _common(left: Column, right: Column) -> Column:
    """How many leading elements two arrays share."""
    return F.aggregate(
        F.arrays_zip(left.alias("l"), right.alias("r")),
        F.struct(F.lit(0).alias("n"), F.lit(True).alias("on")),
        lambda acc, x: F.struct(
            (acc["n"] + F.when(acc["on"] & F.coalesce(x["l"] == x["r"], F.lit(False)), 1).otherwise(0)).alias("n"),
            (acc["on"] & F.coalesce(x["l"] == x["r"], F.lit(False))).alias("on"),
        ),
        lambda acc: acc["n"],
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark passages of ``SPAN_WORDS`` words, or whole shorter items, in documents.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns one row per ``doc_id``: ``n_words``,
    ``spans`` (merged word ranges ``start``/``end`` that are hit) and ``items`` (ids
    of the items found, as strings). Null or empty texts have no words and match
    nothing; an empty benchmark hits nothing; repeated items count once.
    """
    known = cut_lineage(_fingerprint_rows(benchmark, "item_id", "text", None, None).where("position is not null"))
    spans = [r.span for r in known.select("span").distinct().collect()]  # at most SPAN_WORDS rows
    wanted = hash_filter(known)
    marks = _fingerprint_rows(docs, "doc_id", "text", spans or [SPAN_WORDS], wanted)
    marks = marks.withColumn("part", F.pmod(F.xxhash64("id", "position"), F.lit(SPREAD)).cast("int"))
    items = known.select(
        "span", "gram", F.col("id").cast("string").alias("item"), F.col("before").alias("item_before"), F.col("after").alias("item_after"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
    ).distinct()
    hits = marks.join(items, ["part", "span", "gram"], "left")
    left, right = _common(F.col("before"), F.col("item_before")), _common(F.col("after"), F.col("item_after"))
    k = F.least(F.col("span"), F.lit(GRAM_WORDS))
    hits = hits.select(
        "id", "n_words", "item",
        (F.col("position") - left).alias("start"),
        (F.col("position") + k + right).alias("end"),
        (left + right + k >= F.col("span")).alias("hit"),
    )
    per_doc = hits.groupBy(F.col("id").alias("doc_id")).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct("start", "end")))).alias("ranges"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item")))).alias("items"),
    )
    merged = F.aggregate(
        "ranges",
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda acc, r: F.when(
            (F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1))["end"] >= r["start"]),
            F.concat(
                F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(acc, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(acc, F.lit(-1))["end"], r["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(acc, F.array(F.struct(r["start"].alias("start"), r["end"].alias("end"))))),
    )
    return per_doc.select("doc_id", "n_words", merged.alias("spans"), "items")
