"""Groups of documents whose sets of word n-grams are nearly equal.

The join treats sets by their size. Two small sets that are similar enough share
a subset of a known size, so small sets list all their subsets of that size. For
larger sets that would be too many. They are cut into parts by hash, one more
than similar sets can differ in, so that at least one part is the same in both;
inverted lists over the parts then bring them together. Which of the two a size
uses is decided by what it costs.

An inverted list only says which documents have to be compared. Short sketches of
the sets first rule out those that differ too much, so that a passage which many
unrelated documents share never brings them into one group. Every link is then
checked exactly on the sets, and components are built from the links.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.shared import PrefixHashes, cut_lineage, hash_filter, may_hold, mixed, text_chunks

# Documents of one candidate group that are compared with each other, or with as many others, at a time.
BLOCK = 4096
# Shingles that count as frequent: at most so many, each in so many texts of one batch.
FREQUENT = 1 << 16
FREQUENT_IN_BATCH = 8
# Bits of the sketch whose differences bound those of the sets from below.
SKETCH_BITS = 1024
# Words up to this length are told apart by the hashes of their prefixes.
SAFE_BYTES = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def shingle_sets(offsets: np.ndarray, data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``size``-word shingles; a shorter text is one shingle."""
    lower = _LOWER[data]
    inside = ~_SPACE[lower]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    words = PrefixHashes(lower).of(starts, ends)
    # Long words can be built to share such a hash, whatever its base.
    for i in np.flatnonzero(ends - starts > SAFE_BYTES).tolist():
        words[i] = int.from_bytes(hashlib.blake2b(lower[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    join = np.uint64(0x100000001B3)
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        grams = grams * join + words[j : j + len(grams)]
    grams = mixed(grams)
    first = np.searchsorted(starts, offsets).tolist()
    for a, b in itertools.pairwise(first):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for word in words[a:b]:
                    whole = whole * join + word
            yield mixed(np.array([whole], np.uint64))
        else:
            yield grams[:0]


class SizeClasses:
    """Sizes in classes such that similar sets are in the same class or in neighbouring ones.

    ``percent`` is the least similarity: 100 * intersection >= percent * union.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.first = [1]

    def of(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(100 * self.first[-1] // self.percent + 1)
        low, high = 0, len(self.first) - 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.first[middle] <= size else (low, middle)
        return low

    def largest(self, number: int) -> int:
        while len(self.first) < number + 2:
            self.first.append(100 * self.first[-1] // self.percent + 1)
        return self.first[number + 1] - 1

    def differences(self, total: int) -> int:
        """How many elements two similar sets of ``total`` elements together can have alone."""
        return total * (100 - self.percent) // (100 + self.percent)

    def overlap(self, total: int) -> int:
        return -(-total * self.percent // (100 + self.percent))

    @cache
    def parts(self, number: int) -> int:
        """Into how many parts sets are cut for pairs whose larger set is in the class."""
        most = self.differences(2 * self.largest(number))
        mean = self.largest(number) / (most + 1)
        # Room for the parts that hold one element or none; those say too little to be listed.
        return most + 1 + math.ceil(1.5 * (most + 1) * math.exp(-mean) * (1 + mean))

    def partners(self, size: int, number: int) -> list[tuple[int, int, int]]:
        """``(smaller, larger, overlap)`` of all similar pairs with ``size``, whose larger set is in the class."""
        first, last = (self.first[number] if number < len(self.first) else self.largest(number - 1) + 1), self.largest(number)
        pairs = {(min(size, other), max(size, other)) for other in range(-(-size * self.percent // 100), 100 * size // self.percent + 1)}
        return [(a, b, self.overlap(a + b)) for a, b in sorted(pairs) if first <= b <= last and self.overlap(a + b) <= a]

    @cache
    def is_light(self, number: int) -> bool:
        """Whether listing subsets costs less than parts and carrying the set to a comparison."""
        size = self.largest(number)
        if size > 64:
            return False
        return sum(math.comb(size, overlap) for *_, overlap in self.partners(size, number)) <= self.parts(number) + size

    def signatures(self, elements: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Hashes of which any two similar sets share one, whatever ``frequent`` holds.

        Sets also differ in no more parts when frequent elements are left out, and
        then unrelated sets with a passage in common share none. Only a set that has
        little else lists its parts with them as well.
        """
        own, size = self.of(len(elements)), len(elements)
        rare = elements[frequent[np.searchsorted(frequent, elements)] != elements]
        found = []
        values = mixed(elements + np.uint64(1))
        for number in (own, own + 1):
            seed = mixed(np.array([number + 1], np.uint64))
            if self.is_light(number):
                whole = values.sum(dtype=np.uint64)
                for a, b, overlap in self.partners(size, number):
                    dropped = np.array([sum(map(int, x)) % (1 << 64) for x in itertools.combinations(values, size - overlap)], np.uint64)
                    found.append(mixed((whole - dropped) ^ (seed + np.uint64(1000 * a + b))))
                continue
            parts = self.parts(number)
            # Similar sets differ in no more parts than this; the others are the same in both.
            same = parts - self.differences(size + min(self.largest(number), 100 * size // self.percent))
            keys, sizes = _part_keys(rare, parts, seed)
            found.append(keys[sizes > 1])
            if (sizes <= 1).sum() >= same:  # all parts that stay may be small, and those say little
                keys, sizes = _part_keys(elements, parts, seed + np.uint64(1))
                least = 2 if (sizes <= 1).sum() < same else 1 if (sizes == 0).sum() < same else 0
                found.append(keys[sizes >= least])
        return np.concatenate(found)


def _part_keys(elements: np.ndarray, parts: int, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the size of each part. Elements are sorted, so parts are runs of them."""
    cuts = np.searchsorted(elements, _cuts(parts))
    sums = np.diff(np.r_[np.uint64(0), np.cumsum(mixed(elements + np.uint64(1)), dtype=np.uint64)][cuts])
    return mixed(sums ^ mixed(np.arange(parts, dtype=np.uint64) + seed)), np.diff(cuts)


@cache
def _cuts(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(parts)] + [(1 << 64) - 1], np.uint64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """The size of a set, then bits of which two sets differ in no more than in their elements."""
    odd = np.bincount((elements & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.r_[np.uint64(len(elements)), np.packbits(odd.astype(bool)).view(np.uint64)]


def similar_links(sketches: np.ndarray, percent: int, left: int | None = None, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect similar sets just as all of their links would.

    With ``left``, only pairs of one of the first ``left`` sets with a later one count.
    A pair is looked at only if it can add something: sketches rule out pairs that
    differ too much, and pairs already connected are skipped. Without the ``sets``
    themselves, all pairs that sketches leave are linked.
    """
    n, sizes, bits = len(sketches), sketches[:, 0].astype(np.int64), sketches[:, 1:]
    parent = np.arange(n)
    found = []
    for i in range(n if left is None else left):
        later = np.arange(i + 1 if left is None else left, n)
        later = later[(parent[later] != parent[i]) & (100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i]))]
        apart = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in later[apart * (100 + percent) <= (sizes[later] + sizes[i]) * (100 - percent)].tolist():
            if parent[i] == parent[j]:
                continue
            if sets is not None:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common < percent * (sizes[i] + sizes[j] - common):
                    continue
            found.append((i, j))
            parent[parent == parent[j]] = parent[i]
    return found


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the most frequent shingles, found by counts within batches of rows.

    They only steer how candidates are found, never which links are. The last value
    is the largest hash, so that a search always ends inside.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, offsets, data in text_chunks(batch, 0, 1) for s in shingle_sets(offsets, data, size)]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = counts >= FREQUENT_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["hash", "n"])

    counts = texts.mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT).select("hash").toPandas()["hash"]
    return np.append(np.sort(most.to_numpy(np.int64).view(np.uint64)), np.uint64((1 << 64) - 1))


def _candidates(size: int, percent: int, frequent: np.ndarray) -> Callable:
    """Rows ``(key, id, hub, n)``: one with the set's size, one for the whole set, one per signature.

    Of equal sets in a batch only the first carries keys; the others name its id as their hub.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            for ids, offsets, data in text_chunks(batch, 0, 1):
                ids = ids.to_numpy(zero_copy_only=False).astype(np.int64)
                sets = list(shingle_sets(offsets, data, size))
                counts = np.array([len(s) for s in sets], np.int64)
                used = np.flatnonzero(counts)
                whole = mixed(np.array([mixed(sets[i] ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) for i in used], np.uint64) + counts[used].astype(np.uint64))
                _, first, back = np.unique(whole, return_index=True, return_inverse=True)
                lists = [classes.signatures(sets[used[i]], frequent) for i in first]
                keys = np.concatenate([whole[first], *lists]) if len(first) else whole
                rows = np.concatenate([used[first], np.repeat(used[first], [len(x) for x in lists])]) if len(first) else used
                same = np.r_[np.ones(len(first), bool), np.zeros(len(keys) - len(first), bool)]
                copies = np.setdiff1d(np.arange(len(used)), first)
                table = [
                    (mixed(ids.astype(np.uint64)), ids, ids, counts, np.zeros(len(ids), bool)),
                    (mixed(ids[used[copies]].astype(np.uint64)), ids[used[copies]], ids[used[first[back[copies]]]], np.full(len(copies), -1), np.ones(len(copies), bool)),
                    (keys, ids[rows], np.full(len(keys), np.iinfo(np.int64).min), np.full(len(keys), -1), same),
                ]
                columns = [np.concatenate(c) for c in zip(*table, strict=True)]
                hub = pa.array(columns[2], mask=columns[2] == np.iinfo(np.int64).min)
                n = pa.array(columns[3], mask=columns[3] < 0)
                yield pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1]), hub, n, pa.array(columns[4])], ["key", "id", "hub", "n", "same"])

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the inverted lists, which come in order of key and id: each id is tied to the first of its list."""
    last_key, last_id = None, None
    for batch in batches:
        key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        given = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        hub = batch.column(2).fill_null(0).to_numpy().copy()
        rows = np.flatnonzero(~given)
        if len(rows):
            own = key[rows]
            head = np.r_[own[0] != last_key, own[1:] != own[:-1]]
            heads = np.r_[last_id if last_id is not None else 0, ids[rows][head]]
            hub[rows] = heads[np.cumsum(head)]
            last_key, last_id = own[-1], hub[rows[-1]]
        counted = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
        keep = pa.array((hub != ids) | counted)
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(hub), batch.column(3), batch.column(4)], ["id", "hub", "n", "same"]).filter(keep)


def _checked(percent: int, exact: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the sets of one group after another; rows come in order of group and block."""

        def links(group: list[tuple[int, int, bytes]], across: bool) -> pa.RecordBatch:
            held = [np.frombuffer(s, np.uint64) for *_, s in group]
            left = sum(b == group[0][0] for b, *_ in group) if across else None
            found = similar_links(np.array([sketch(s) for s in held]), percent, left, held) if exact else similar_links(np.array(held), percent, left)
            return pa.RecordBatch.from_arrays([pa.array([group[i][1] for i, _ in found], pa.int64()), pa.array([group[j][1] for _, j in found], pa.int64())], ["a", "b"])

        at, group = None, []
        for batch in batches:
            for component, a, b, block, i, elements in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (component, a, b) != at:
                    if len(group) > 1:
                        yield links(group, at[1] != at[2])
                    at, group = (component, a, b), []
                group.append((block, i, elements))
        if len(group) > 1:
            yield links(group, at[1] != at[2])

    return run


def _compared(texts: DataFrame, groups: DataFrame, size: int, percent: int, exact: bool) -> DataFrame:
    """Links ``a``, ``b`` within each ``component`` of ``groups``, by the sets if ``exact``, else by their sketches."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    groups = cut_lineage(groups.join(sizes.drop("members"), "component").select("id", "component", "blocks", F.xxhash64("id").alias("hash")))
    wanted = hash_filter(groups)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, batch.column(2).to_numpy().view(np.uint64))))
            for ids, offsets, data in text_chunks(batch, 0, 1):
                found = shingle_sets(offsets, data, size)
                yield pa.RecordBatch.from_arrays([ids, pa.array([(s if exact else sketch(s)).tobytes() for s in found], pa.binary())], ["id", "elements"])

    members = texts.withColumn("hash", F.xxhash64("id")).mapInArrow(sets, "id bigint, elements binary").join(groups.drop("hash"), "id")
    block = F.pmod(F.xxhash64(F.col("id"), F.lit(1)), F.col("blocks")).cast("int")
    members = members.withColumn("block", block)
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    pairs = members.select("component", F.explode(others).alias("pair"), "block", "id", "elements").select("component", "pair.a", "pair.b", "block", "id", "elements")
    pairs = pairs.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b", "block", "id")
    return pairs.mapInArrow(_checked(percent, exact), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of distinct ``size``-word shingles.

    ``docs`` needs a whole-number ``doc_id`` and ``text``; other columns are ignored.
    Words lie between white space, A-Z in lower case. Two documents are linked when
    100 * intersection >= ``percent`` * union. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links reach. A text with fewer words is one
    shingle; null and empty texts have none and no links. Rows without an id are left
    out; rows that repeat an id count as one document.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    keys = texts.mapInArrow(_candidates(size, percent, frequent_shingles(texts, size)), "key bigint, id bigint, hub bigint, n bigint, same boolean")
    lists = keys.repartition("key").sortWithinPartitions("key", "id")
    ties = lists.mapInArrow(_joined, "id bigint, hub bigint, n bigint, same boolean")
    ties = cut_lineage(ties.groupBy("id", "hub").agg(F.max("n").alias("n"), F.max("same").alias("same")))

    # Of equal sets only the first document is compared; the others follow it.
    equal = ties.where("same and id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    # Whatever stands in one inverted list is tied to its first document.
    lists = ties.where("id <> hub").select("id", F.col("hub").alias("component"))
    lists = lists.unionByName(lists.select(F.col("component").alias("id"), "component").distinct())
    lists = lists.join(equal.select(F.col("a").alias("id")).distinct(), "id", "left_anti")
    groups = connected_components(_compared(texts, lists, size, percent, exact=False))
    links = _compared(texts, groups, size, percent, exact=True)

    found = connected_components(links.unionByName(equal))
    counts = ties.where("n is not null").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"))
    return counts.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
