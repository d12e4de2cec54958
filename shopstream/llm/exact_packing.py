"""Best-fit packing of token pieces into sequences of fixed capacity.

Pieces only matter by their length, so the plan is made on a histogram with one
entry per length. Gaps are first closed exactly, by a single length, a pair or a
triple that sums to the gap, as long as pieces of those lengths are left; the
rest is packed best-fit, longest first. Spark then deals the pieces of each
length to the places the plan has for it.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.llm.shared import cut_lineage
from shopstream.llm.word_tokens import encoder

CAPACITY = 2048
# Words that a worker remembers while it cuts texts into tokens; it keeps them while other steps need memory.
REMEMBERED = 150_000


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those over ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per
    piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it) and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text is its end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, False, REMEMBERED).encode
        for batch in batches:
            owners, pieces, ids = [], [], []
            for row, text in enumerate(batch.column(1)):
                whole = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    owners.append(row)
                    pieces.append(piece)
                    ids.append(whole[at : at + 4 * capacity])
            starts = pa.array([p * capacity for p in pieces], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), pa.array(pieces, pa.int32()), starts, pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, piece int, start bigint, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` pieces of each length: ``(lengths in a sequence, how many such sequences)``.

    Every step uses up one length or one kind of open sequence, so the plan's size
    depends on the capacity, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: Counter = Counter()
    rest: Counter = Counter()

    def pair(total: int, most: int) -> tuple[int, int] | None:
        """The pair with the longest piece of at most ``most`` that sums to ``total``."""
        first = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fits = first[(left[first] > 0) & (left[total - first] > (first * 2 == total))]
        return (int(fits[0]), int(total - fits[0])) if len(fits) else None

    def complement(gap: int, most: int) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        if gap <= most and left[gap] > 0:
            return (gap,)
        if two := pair(gap, most):
            return two
        for first in range(min(gap - 2, most), (gap - 1) // 3, -1):
            if left[first] > 0:
                left[first] -= 1
                two = pair(gap - first, first)
                left[first] += 1
                if two:
                    return first, *two
        return None

    for length in range(capacity, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            others = complement(capacity - length, length)
            left[length] += 1
            if others is None:
                rest[length] = int(left[length])
                left[length] = 0
                break
            lengths = tuple(sorted((length, *others), reverse=True))
            times = min(int(left[x]) // n for x, n in Counter(lengths).items())
            plan[lengths] += times
            for x in lengths:
                left[x] -= times

    open_by_gap: dict[int, Counter] = {}
    gaps: list[int] = []

    def opened(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        if gap not in open_by_gap:
            open_by_gap[gap] = Counter()
            bisect.insort(gaps, gap)
        open_by_gap[gap][lengths] += times

    for length in sorted(rest, reverse=True):
        n = rest[length]
        while n:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, n)
                opened((length,) * each, n // each)
                n %= each
                continue
            gap = gaps[at]
            lengths, times = open_by_gap[gap].popitem()
            if not open_by_gap[gap]:
                del open_by_gap[gap], gaps[at]
            each = min(gap // length, n)
            used = min(times, n // each)
            if used < times:
                opened(lengths, times - used)
            opened((*lengths, *(length,) * each), used)
            n -= used * each
    for kinds in open_by_gap.values():
        plan.update(kinds)
    return list(plan.items())


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Places in a sequence are gapless from 0. All other columns stay; one that already
    has a new column's name is replaced. Rows that are alike get places of their own.
    An empty input gives an empty result.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, sequence = [], 0
    taken: Counter = Counter()
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length, each in Counter(lengths).items():
            places.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    places = spark.createDataFrame(places, "length bigint, first bigint, each bigint, sequence bigint, at bigint")
    places = places.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "each", "sequence", "at"))).alias("places"))

    # Ranks within a length come from ranks within small parts of it, so no length is one task's work.
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = [c for c in pieces.columns]
    row = pieces.select(F.struct(*names).alias("row"), F.col("length").cast("bigint").alias("length"), F.pmod(F.xxhash64(*names), F.lit(parts)).alias("part"))
    sizes = row.groupBy("length", "part").count()
    before = sizes.select("length", "part", F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    ranked = row.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64("row"))) - 1)
    placed = ranked.join(before, ["length", "part"]).join(F.broadcast(places), "length")  # one row per length
    rank = F.col("rank") + F.col("before")
    # The last place that begins at or before the rank; places are in order of their first rank.
    place = F.aggregate("places", F.expr("cast(null as struct<first:bigint,each:bigint,sequence:bigint,at:bigint>)"), lambda found, x: F.when(x["first"] <= rank, x).otherwise(found))
    step = (rank - F.col("place.first"))
    return placed.select("row", "length", "rank", "before", place.alias("place")).select(
        "row.*",
        (F.col("place.sequence") + F.floor(step / F.col("place.each"))).cast("bigint").alias("sequence_id"),
        (F.col("place.at") + step % F.col("place.each") * F.col("length")).cast("bigint").alias("offset"),
    )
