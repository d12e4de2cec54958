"""Ranked word search for many queries at once, with a tree on either side.

Documents are reduced to the words that some query asks for. Inside a task, similar
documents are grouped into a tree whose nodes hold, for each word, the most that it is
worth in any document below; queries form a tree of the same kind. The product of two
nodes bounds every score between them, so a pair of nodes that cannot reach the weakest
k-th best score of its queries is dropped whole, and the others are split further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shopstream.llm.shared import stored

# Characters of queries that are searched in one pass over the documents.
QUERY_CHARS = 1 << 20
# Children of a node, in both trees.
FAN = 16
# Bytes of one text that are split into words at a time.
SLICE_BYTES = 1 << 20

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The lower-case words of a text, slice by slice."""
    at = 0
    while at < len(text):
        # A slice ends where a word does.
        end = at + SLICE_BYTES
        while end < len(text) and _WORDS[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_WORDS).split()
        at = end


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the length in words, and the asked-for words with their counts, for texts with words."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string("n bigint, words array<int>, counts array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, sizes, words, counts = [], [], [0], [], []
            for i, text in enumerate(batch.column(1)):
                n, own = 0, []
                for part in words_of(text.as_py() or b""):
                    n += len(part)
                    found = np.fromiter(map(numbers.get, part, repeat(-1)), np.int32, len(part))
                    own.append(found[found >= 0])
                if n:
                    word, count = np.unique(np.concatenate(own), return_counts=True)
                    kept.append(i)
                    lengths.append(n)
                    words.append(word)
                    counts.append(count.astype(np.int32))
                    sizes.append(sizes[-1] + len(word))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *x]))) for x in (words, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "words", "counts"])

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, schema)


def _statistics(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """The number of documents, their length in words, and in how many each word stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            totals[:size] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
            totals[size:] += batch.num_rows, pc.sum(batch.column(0)).as_py() or 0
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["word", "n"])

    sums = counted.select("n", "words").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()  # a row per word of the queries
    totals = np.zeros(size + 2, np.int64)
    totals[sums["word"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class Level:
    """Rows of ``(word, value)`` lists; ``starts`` has one more entry than there are rows."""

    def __init__(self, starts: np.ndarray, words: np.ndarray, values: np.ndarray):
        self.starts, self.words, self.values = starts, words, values

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def take(self, rows: np.ndarray) -> Level:
        sizes = np.diff(self.starts)[rows]
        starts = np.r_[0, np.cumsum(sizes)]
        places = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Level(starts, self.words[places], self.values[places])

    def above(self) -> Level:
        """Each run of FAN rows as one, with the largest value of every word."""
        owner = self.owners() // FAN
        order = np.lexsort((self.words, owner))
        owner, words, values = owner[order], self.words[order], self.values[order]
        first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])][: len(words)])
        values = np.maximum.reduceat(values, first) if len(first) else values
        return Level(np.searchsorted(owner[first], np.arange(-(-len(self) // FAN) + 1)), words[first], values)

    def products(self, weights: np.ndarray) -> np.ndarray:
        """The sum of value times weight of every row; exact, in whole numbers."""
        sums = np.r_[0, np.cumsum(weights[self.words] * self.values)]
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def tree(leaves: Level, weights: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """An order that puts rows with the same most valuable words together, and the levels over it."""
    worth = leaves.values * weights[leaves.words]
    order = np.lexsort((worth, leaves.owners()))
    ends = leaves.starts[1:]
    ranked = [np.where(np.diff(leaves.starts) > back, leaves.words[order[np.maximum(ends - 1 - back, 0)]], -1) if len(order) else np.zeros(len(leaves)) for back in (1, 0)]
    rows = np.lexsort(ranked)
    levels = [leaves.take(rows)]
    while len(levels[-1]) > FAN:
        levels.append(levels[-1].above())
    return rows, levels


def _below(nodes: np.ndarray, size: int) -> np.ndarray:
    children = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
    return children[children < size]


class Search:
    """The best ``k`` documents of every query over all batches that a task has seen."""

    def __init__(self, queries: Level, word_weights: np.ndarray, documents: int, length: int, k: int):
        self.k, self.documents, self.length, self.word_weights = k, documents, length, word_weights
        # A query's value of a word is its weight times how often the query holds it.
        self.rows, self.queries = tree(Level(queries.starts, queries.words, queries.values * word_weights[queries.words]), np.ones(len(word_weights), np.int64))
        if len(self.queries[-1]) > 1:
            self.queries.append(self.queries[-1].above())
        self.best: list[list[tuple]] = [[] for _ in range(len(queries))]
        self.needed = np.ones(len(queries), np.int64)  # a score of 0 is no hit
        self.scratch = np.zeros(len(word_weights), np.int64)

    def add(self, ids: pa.Array, lengths: np.ndarray, words: Level) -> None:
        """Search a batch of documents; ``words`` holds how often each word stands in them."""
        measure = 100 - 75 + 75 * lengths * self.documents // self.length
        values = 1_000_000_000 * words.values // (1000 * words.values + 8 * np.repeat(measure, np.diff(words.starts)))
        rows, self.levels = tree(Level(words.starts, words.words, values), self.word_weights)
        self.ids = ids.take(pa.array(rows))
        self.places = np.empty(len(rows), np.int64)
        self.places[pc.sort_indices(self.ids, null_placement="at_end").to_numpy()] = np.arange(len(rows))
        self._visit(len(self.queries) - 1, 0, len(self.levels) - 1, np.arange(len(self.levels[-1])))

    def _bounds(self, depth: int, node: int, level: Level) -> np.ndarray:
        queries = self.queries[depth]
        own = slice(queries.starts[node], queries.starts[node + 1])
        self.scratch[queries.words[own]] = queries.values[own]
        bounds = level.products(self.scratch)
        self.scratch[queries.words[own]] = 0
        return bounds

    def _visit(self, depth: int, node: int, height: int, nodes: np.ndarray) -> None:
        """Search the documents under ``nodes`` for the queries under ``node``."""
        level = self.levels[height]
        bounds = self._bounds(depth, node, level.take(nodes) if len(nodes) < len(level) else level)
        weakest = self.needed[node * FAN**depth : (node + 1) * FAN**depth].min()
        alive = bounds >= weakest
        nodes, bounds = nodes[alive], bounds[alive]
        if not len(nodes):
            return
        if depth:
            # Documents are split along with queries, down to their last groups.
            if height > 1:
                height, nodes = height - 1, _below(nodes, len(self.levels[height - 1]))
            for child in _below(np.array([node]), len(self.queries[depth - 1])).tolist():
                self._visit(depth - 1, child, height, nodes)
        elif height:
            # The most promising groups go first, so that the others face a higher bar.
            order = np.argsort(-bounds, kind="stable")
            first = max(1, 2 * self.k // FAN)
            for part in (order[:first], order[first:]):
                part = nodes[part[bounds[part] >= self.needed[node]]]
                if len(part):
                    self._visit(0, node, height - 1, _below(part, len(self.levels[height - 1])))
        else:
            self._offer(node, nodes, bounds)

    def _offer(self, query: int, documents: np.ndarray, scores: np.ndarray) -> None:
        top = np.lexsort((self.places[documents], -scores))[: self.k]
        found = [(-score, identity is None, identity) for score, identity in zip(scores[top].tolist(), self.ids.take(pa.array(documents[top])).to_pylist(), strict=True)]
        self.best[query] = sorted(self.best[query] + found, key=lambda x: (x[:2], x[2]) if not x[1] else (x[:2],))[: self.k]
        if len(self.best[query]) == self.k:
            self.needed[query] = -self.best[query][-1][0]

    def results(self) -> Iterator[tuple]:
        """``(query, document id, score)``."""
        for at, best in enumerate(self.best):
            for score, _, identity in best:
                yield int(self.rows[at]), identity, -score


def _ranked(docs: DataFrame, queries: dict, k: int, schema: T.StructType) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    numbers: dict[bytes, int] = {}
    starts, words, counts = [0], [], []
    for texts in queries.values():
        own = [numbers.setdefault(word, len(numbers)) for text in texts for part in words_of(text.encode()) for word in part]
        word, count = np.unique(np.array(own, np.int64), return_counts=True)
        words.append(word)
        counts.append(count)
        starts.append(starts[-1] + len(word))
    wanted = Level(np.array(starts), np.concatenate(words), np.concatenate(counts))
    counted = stored(_counted(docs, numbers), "search-words")
    documents, length, holding = _statistics(counted, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    ids, arrow_schema = list(queries), to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(wanted, weights, documents, length, k)
        for batch in batches:
            if batch.num_rows:
                words, counts = batch.column(2), batch.column(3)
                starts = words.offsets.to_numpy().astype(np.int64)
                search.add(batch.column(0), batch.column(1).to_numpy(), Level(starts - starts[0], words.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)))
        rows = list(zip(*search.results(), strict=True)) or [(), (), ()]
        columns = [[ids[i] for i in rows[0]], *rows[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema)

    return counted.mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Rare words count more, repeated words less each time, and long documents less.
    Equal scores go to the smaller ``doc_id``, a missing one last. A document without one of the
    item's words is no hit. Rows that repeat a ``doc_id`` are documents of their own; texts of
    one ``item_id`` make one item, its repeated rows count once. A null or empty text has no
    words; an empty table gives no rows.

    Items are taken in blocks of about ``QUERY_CHARS`` characters (a longer one alone), each with
    its own pass over all documents.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    schema = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS)
    for block in range(blocks):
        queries: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # about QUERY_CHARS characters
            queries.setdefault(row["item_id"], []).append(row["text"])
        if queries:
            found = found.unionByName(_ranked(docs, queries, k, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
