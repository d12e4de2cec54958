"""Helpers shared by the corpus operators: lineage cuts and text buffers for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_run_dir, work_root

# Bytes of text that numpy works on at a time; one longer document is taken alone.
CHUNK_BYTES = 1 << 18


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so lost executors never lose it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``cut_lineage``, as a compressed table in the shared folder: for results with many rows."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(batch: pa.RecordBatch, id_column: int, text_column: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(ids, offsets, utf8 bytes)`` for runs of rows of bounded size; null texts are empty."""
    ids, texts = batch.column(id_column), batch.column(text_column)
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield ids.slice(start, end - start), offsets[start : end + 1] - offsets[start], data[offsets[start] : offsets[end]]
        start = end


# Words of 64 bits in a filter that tasks carry: 8 MB at any corpus size.
FILTER_WORDS = 1 << 20


def _filter_words(hashes: DataFrame) -> DataFrame:
    """``filter_word`` and its ``filter_bits``, of which each value of the column ``hash`` sets one; at most FILTER_WORDS rows."""
    word, bit = _filter_place("hash")
    return hashes.groupBy(word.alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))


def _filter_place(hash: str) -> tuple[Column, Column]:
    return F.expr(f"cast(shiftrightunsigned({hash}, 6) & {FILTER_WORDS - 1} as int)"), F.expr(f"shiftleft(1L, cast({hash} & 63 as int))")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the column ``hash``, for ``may_hold``; larger tables only make it less choosy."""
    bits = _filter_words(hashes).toPandas()
    words = np.zeros(FILTER_WORDS, np.uint64)
    words[bits["filter_word"].to_numpy(np.int64)] = bits["filter_bits"].to_numpy(np.int64).view(np.uint64)
    return words


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (words[(hashes >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def without(rows: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """``rows`` except those whose ``column`` has a value of ``dropped``, a stored table of that column.

    A filter clears most rows that stay, and these are not shuffled. Only what it cannot
    clear is joined with ``dropped``: the rows to drop and a few others.
    """
    words = F.broadcast(_filter_words(dropped.select(F.xxhash64(column).alias("hash"))))
    word, bit = _filter_place(f"xxhash64({column})")
    doubtful = (word == F.col("filter_word")) & (F.col("filter_bits").bitwiseAND(bit) != 0)
    unclear = rows.join(words, doubtful, "left_semi").join(dropped, column, "left_anti")
    return rows.join(words, doubtful, "left_anti").unionByName(unclear.select(rows.columns))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte array, modulo 2**64.

    ``of(start, end)`` hashes any slices in constant time each; equal slices
    have equal hashes wherever they stand.
    """

    BASE = 0x9E3779B97F4A7C15
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, table: np.ndarray | None = None):
        cls = type(self)
        if len(cls._powers) < len(data) + 1:
            size = max(len(data) + 1, CHUNK_BYTES + 1)
            cls._powers = _power_table(cls.BASE, size)
            cls._inverses = _power_table(pow(cls.BASE, -1, 1 << 64), size)
        values = (table if table is not None else _BYTE_VALUES)[data]
        values *= cls._powers[: len(data)]
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[end] - self.prefix[start]) * type(self)._inverses[start])


def _power_table(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


# A random-looking odd number for each byte value.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
