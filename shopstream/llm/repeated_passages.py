"""Removal of byte passages that stand earlier in the corpus.

A passage is repeated when the suffixes that begin at its two places share their
first ``length`` bytes. All suffixes of a corpus are too many to sort, so only those
that can matter are: every stretch of ``length`` bytes is known by the smallest hash
of a short gram in it, and consecutive stretches with the same one form a run.
Runs whose smallest gram occurs once are unique. Runs that are equal as a whole are
settled together. Only where equal and different text meet, the suffixes of the runs
with one gram are sorted. Suffixes are compared by polynomial prefix hashes, which
give the hash of any substring in constant time, and equal ones are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import PrefixHashes, hash_filter, may_hold, mixed, stored, text_chunks

LENGTH = 100
GRAM = 32
# Bytes of runs with one smallest gram that a task sorts alone; the suffixes of more are dealt to all tasks.
SORTED_BYTES = 1 << 18


def _slid(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def runs(offsets: np.ndarray, data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of stretches with the same smallest gram.

    Arrays: text number, first stretch (from the text's start), number of stretches,
    smallest gram, hash of all bytes, and whether the run may repeat itself.
    """
    sizes = np.diff(offsets)
    if not (sizes >= length).any():
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes = PrefixHashes(data)
    grams = mixed((hashes.prefix[gram:] - hashes.prefix[:-gram]) * PrefixHashes._inverses[: len(data) - gram + 1])
    width = length - gram + 1
    least = _slid(grams, width)
    inside = np.zeros(len(data) + 1, np.int8)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside[: len(least)], dtype=np.int8))
    value = least[valid]
    head = np.r_[True, (value[1:] != value[:-1]) | (np.diff(valid) > 1)]
    at = np.flatnonzero(head)
    first, count = valid[at], np.diff(np.r_[at, len(valid)])
    owner = np.searchsorted(offsets, first, "right") - 1

    # Two equal smallest grams near each other: the text may repeat with a short period.
    chosen = np.zeros(len(grams), bool)
    chosen[: len(least)] |= grams[: len(least)] == least
    chosen[width - 1 :] |= grams[width - 1 :] == least
    chosen = np.flatnonzero(chosen)
    twice = np.flatnonzero((grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) < length))
    periodic = np.zeros(len(first), bool)
    for place in (chosen[twice], chosen[twice + 1], chosen[twice + 1] - width + 1):
        periodic[np.clip(np.searchsorted(first, place, "right") - 1, 0, len(first) - 1)] = True
    return owner, first - offsets[owner], count, value[at], hashes.of(first, first + count + length - 1), periodic


def _run_rows(length: int, gram: int) -> Callable:
    """Runs with ``place``: first stretch, number of stretches and the periodic flag in one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in text_chunks(batch, 0, 1):
                owner, first, count, least, whole, periodic = runs(offsets, data, length, gram)
                place = first << 32 | count << 1 | periodic
                yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(whole.view(np.int64)), ids.take(pa.array(owner)), pa.array(place)], ["gram", "whole", "id", "place"])

    return run


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs in order of gram, whole and place: repeats of a whole run are removed, and
    the first of each kind stays open where its gram has several kinds."""
    held: pa.RecordBatch | None = None  # the last first of a kind, and whether it is open already
    held_open = False
    last = (None, None)

    def found(rows: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
        place = rows.column(3).to_numpy()
        count = (place & 0xFFFFFFFF) >> 1
        return pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(place >> 32), pa.array(count), pa.array(np.full(rows.num_rows, is_open))], ["gram", "id", "first", "count", "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        gram, whole = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new_gram = np.r_[gram[0] != last[0], gram[1:] != gram[:-1]]
        new_kind = new_gram | np.r_[whole[0] != last[1], whole[1:] != whole[:-1]]
        last = (gram[-1], whole[-1])
        yield found(batch.filter(pa.array(~new_kind)), False)
        heads = batch.filter(pa.array(new_kind))
        if not heads.num_rows:
            continue
        with_last = ~new_gram[new_kind]  # same gram as the kind before
        is_open = with_last | np.r_[with_last[1:], False] | (heads.column(3).to_numpy() & 1 == 1)
        if held is not None and (held_open or with_last[0]):
            yield found(held, True)
        held, held_open = heads.slice(heads.num_rows - 1), bool(is_open[-1])
        yield found(heads.slice(0, heads.num_rows - 1).filter(pa.array(is_open[:-1])), True)
    if held is not None and held_open:
        yield found(held, True)


def _open_texts(length: int) -> Callable:
    """The bytes of every open run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                marks, text = batch.column(2)[row].values, batch.column(1)[row].as_py().encode()
                first, count = marks.field(1).to_pylist(), marks.field(2).to_pylist()
                parts = [text[a : a + n + length - 1] for a, n in zip(first, count, strict=True)]
                yield pa.RecordBatch.from_arrays([marks.field(0), batch.column(0).take(pa.array([row] * len(parts))), marks.field(1), pa.array(parts, pa.binary())], ["gram", "id", "first", "bytes"])

    return run


class Suffixes:
    """All suffixes of at least ``length`` bytes of some texts, sorted by their first ``length`` bytes.

    ``owner`` and ``within`` tell the text and place of each, ``repeated`` whether an
    earlier one begins alike.
    """

    def __init__(self, parts: list[bytes], length: int):
        data = self.data = np.frombuffer(b"".join(parts), np.uint8)
        count = np.array([len(p) - length + 1 for p in parts])
        begins = np.r_[0, np.cumsum([len(p) for p in parts])[:-1]]
        self.owner = np.repeat(np.arange(len(parts)), count)
        self.within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = self.place = begins[self.owner] + self.within
        hashes = self.hashes = PrefixHashes(data).of(place, place + length)
        order = np.argsort(hashes, kind="stable")  # a merge sort: equal beginnings stay in their order
        same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]]) + 1
        window = np.lib.stride_tricks.sliding_window_view(data, length)
        for at in range(0, len(same), 4096):
            some = same[at : at + 4096]
            if (window[place[order[some]]] != window[place[order[some - 1]]]).any():
                raise ArithmeticError("two passages have one hash; run again with another PrefixHashes.BASE")
        self.repeated = np.zeros(len(hashes), bool)
        self.repeated[order[same]] = True


def _sorted_runs(length: int) -> Callable:
    """Sort the suffixes of open runs, which come in order of gram and place.

    Repeated stretches are given with their ``count``. Where the runs of one gram are
    more than a task should hold, the first of its suffixes with each beginning are
    passed on without one, to be compared across such portions.
    """

    names = ["suffix", "check", "id", "first", "count"]

    def settle(ids: list, first: list, parts: list[bytes], id_type: pa.DataType, large: bool = False) -> Iterator[pa.RecordBatch]:
        found = Suffixes(parts, length)
        ids, first = pa.array(ids, id_type), np.array(first, np.int64)
        owner, within = found.owner[found.repeated], found.within[found.repeated]
        head = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (np.diff(within) != 1)]) if len(owner) else np.zeros(0, np.int64)
        count = np.diff(np.r_[head, len(owner)])
        at = first[owner[head]] + within[head]
        spread = mixed(at.astype(np.uint64) + np.arange(len(at), dtype=np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(spread), pa.array(np.zeros(len(at), np.int64)), ids.take(pa.array(owner[head])), pa.array(at), pa.array(count)], names)
        if large:
            rest = ~found.repeated
            owner, place = found.owner[rest], found.place[rest]
            other = PrefixHashes(found.data ^ np.uint8(0x55))  # other values for the same bytes
            check = other.of(place, place + length // 2) * np.uint64(3) + other.of(place + length // 2, place + length)
            columns = [pa.array(found.hashes[rest].view(np.int64)), pa.array(check.view(np.int64)), ids.take(pa.array(owner)), pa.array(first[owner] + found.within[rest]), pa.nulls(len(owner), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, first, parts = [], [], []
        gram, begin, size, begin_size, large = None, 0, 0, 0, False
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(1).type
            for own, i, at, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != gram:
                    if parts and (large or size > SORTED_BYTES):
                        yield from settle(ids, first, parts, id_type, large)
                        ids, first, parts, size = [], [], [], 0
                    gram, begin, begin_size, large = own, len(parts), size, False
                ids.append(i)
                first.append(at)
                parts.append(part)
                size += len(part)
                if size - begin_size > SORTED_BYTES:  # this gram alone is too much
                    if begin:
                        yield from settle(ids[:begin], first[:begin], parts[:begin], id_type)
                    yield from settle(ids[begin:], first[begin:], parts[begin:], id_type, True)
                    ids, first, parts, begin, size, begin_size, large = [], [], [], 0, 0, 0, True
        if parts:
            yield from settle(ids, first, parts, id_type, large)

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes in order of their beginnings and places, all that are not the first; finished rows stay."""
    last = (None, None)
    for batch in batches:
        finished = batch.column(4).is_valid()
        yield batch.filter(finished).select(["id", "first", "count"])
        rows = batch.filter(pc.invert(finished))
        if rows.num_rows:
            suffix, check = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            same = np.r_[(suffix[0], check[0]) == last, (suffix[1:] == suffix[:-1]) & (check[1:] == check[:-1])]
            last = (suffix[-1], check[-1])
            again = rows.filter(pa.array(same))
            yield pa.RecordBatch.from_arrays([again.column(2), again.column(3), pa.array(np.ones(again.num_rows, np.int64))], ["id", "first", "count"])


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, marks in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode()
                if not marks.is_valid:
                    spans.append([])
                    kept.append(data)
                    continue
                first, count = (marks.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + count + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                spans.append([{"start": a, "end": b} for a, b in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True)])
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also begin earlier.

    Earlier is a smaller ``doc_id``, or the same document and a smaller offset; the two
    may overlap, and all are judged on the original texts. ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored. Returns per document ``removed`` (byte ranges
    ``start``/``end``) and ``kept`` (the remaining bytes, joined). Null and empty texts
    keep nothing. Rows that repeat an id are joined with the same ranges, so ids should
    be unique; rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_run_rows(length, gram), f"gram bigint, whole bigint, id {kind}, place bigint")
    found = found.repartition("gram").sortWithinPartitions("gram", "whole", "id", "place").mapInArrow(_settled, f"gram bigint, id {kind}, first bigint, count bigint, open boolean")
    found = stored(found, "repeated-runs")

    unsettled = found.where("open").groupBy("id").agg(F.collect_list(F.struct("gram", "first", "count")).alias("marks"))
    wanted = hash_filter(unsettled.select(F.xxhash64("id").alias("hash")))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(may_hold(wanted, batch.column(2).to_numpy().view(np.uint64))))
            yield rows.select(["id", "text"])

    some = texts.withColumn("hash", F.xxhash64("id")).mapInArrow(possible, texts.schema)
    parts = some.join(unsettled, "id").select("id", "text", "marks").mapInArrow(_open_texts(length), f"gram bigint, id {kind}, first bigint, bytes binary")
    parts = parts.repartition("gram").sortWithinPartitions("gram", "id", "first").mapInArrow(_sorted_runs(length), f"suffix bigint, check bigint, id {kind}, first bigint, count bigint")
    repeated = parts.repartition("suffix").sortWithinPartitions("suffix", "check", "id", "first").mapInArrow(_repeated, f"id {kind}, first bigint, count bigint")

    marks = found.where("not open").select("id", "first", "count").unionByName(repeated).groupBy("id").agg(F.collect_list(F.struct("first", "count")).alias("marks"))
    return texts.join(marks, "id", "left").select("id", "text", "marks").mapInArrow(_cut(length), f"doc_id {kind}, removed array<struct<start:bigint,end:bigint>>, kept binary")
