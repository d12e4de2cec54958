"""Token shards stored as wavelet matrices.

A shard holds the token ids of consecutive documents as one plane of bits per id
bit, with counts that answer, from the compressed shard alone: which token is at
a position, how often a token occurs before a position, and where its n-th
occurrence is. Shards are rows of a Parquet table, so any store that Spark
reaches can hold them and a retried task never leaves half a shard.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.llm.word_tokens import encoder

# Tokens after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 20
_HEAD = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first, each plane sorted by the bits above."""

    def __init__(self, planes: list[np.ndarray], length: int):
        self.planes, self.length = planes, length
        self.zeros = [length - int(np.bitwise_count(p).sum()) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def encode(cls, ids: np.ndarray) -> "WaveletMatrix":
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes, current = [], ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in range(bits - 1, -1, -1):
            ones = (current & current.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            # Places are quicker to follow than masks, whose bits are as good as random.
            current = np.concatenate([current[np.flatnonzero(~ones)], current[np.flatnonzero(ones)]])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """All ids in their order, from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        current = np.zeros(self.length, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty(self.length, kind)
            above[np.flatnonzero(~ones)] = current[:zeros]
            above[np.flatnonzero(ones)] = current[zeros:] | kind(1 << bit)
            current = above
        return current.astype("<u4")

    def _ones_before(self, level: int, at: int) -> int:
        if self._ranks is None:
            self._ranks = [np.r_[0, np.cumsum(np.bitwise_count(p), dtype=np.int64)] for p in self.planes]
        byte, rest = divmod(at, 8)
        return int(self._ranks[level][byte]) + (int(self.planes[level][byte] >> (8 - rest)).bit_count() if rest else 0)

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        token = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if one else at - ones
            token = token << 1 | one
        return token

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        start, end = 0, max(0, min(end, self.length))
        if token < 0 or token >> len(self.planes):
            return 0
        for level in range(len(self.planes)):
            first, last = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + first, self.zeros[level] + last
            else:
                start, end = start - first, end - last
        return end - start

    def select(self, token: int, n: int) -> int:
        """The position of the ``n``-th occurrence, counted from 0; -1 if there is none."""
        if n < 0 or self.rank(token, self.length) <= n:
            return -1
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.rank(token, middle + 1) > n:
                high = middle
            else:
                low = middle + 1
        return low

    def to_bytes(self) -> bytes:
        packed = zstandard.ZstdCompressor(level=1).compress(b"".join(p.tobytes() for p in self.planes))
        return _HEAD.pack(_MAGIC, len(self.planes), self.length) + packed

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        magic, bits, length = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[_HEAD.size :]) if length else b"", np.uint8)
        return cls(list(planes.reshape(bits, -1)), length)


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents in ascending ``doc_id`` order and write them as shards to a new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is its end id alone; null ids come first; rows that share an id are
    all kept, side by side.
    """
    end = end_id.to_bytes(4, "little")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer_path, True).encode_all
        base, made = TaskContext.get().partitionId() << 32, 0
        owners: list = []
        parts: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.encode(np.frombuffer(b"".join(parts), "<u4")).to_bytes()
            columns = [[base + made], [size], [owners], [[len(p) // 4 for p in parts]], [matrix]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary()), strict=True)], ["shard", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            id_type = batch.column(0).type
            texts = (text.as_py() or "" for text in batch.column(1))
            for owner, ids in zip(batch.column(0).to_pylist(), encode_all(texts), strict=True):
                ids += end
                if parts and size + len(ids) // 4 > shard_tokens:
                    yield shard()
                    owners, parts, size, made = [], [], 0, made + 1
                owners.append(owner)
                parts.append(ids)
                size += len(ids) // 4
        if parts:
            yield shard()

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = rows.mapInArrow(run, f"shard bigint, n_tokens bigint, doc_ids array<{kind}>, lengths array<bigint>, matrix binary")
    shards.write.option("compression", "none").parquet(path)


def read_token_shards(spark: SparkSession, path: str, content: Column | None = None) -> DataFrame:
    """Read shards back: per document its ``doc_id``, ``start`` among all ids, ``n_tokens`` and ``ids``.

    ``content``, an expression over ``ids``, takes the place of ``ids`` before anything is shuffled.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, owners, lengths = batch.column(0)[row], batch.column(1)[row].values, batch.column(2)[row].values
                ids = WaveletMatrix.from_bytes(batch.column(3)[row].as_py()).decode()
                ends = np.cumsum(lengths.to_numpy())
                starts = ends - lengths.to_numpy()
                offsets = pa.py_buffer(np.r_[0, ends * 4].astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()] * len(lengths), pa.int64()), owners, pa.array(starts), lengths, texts], ["shard", "doc_id", "at", "n_tokens", "ids"])

    docs = shards.select("shard", "doc_ids", "lengths", "matrix").mapInArrow(run, f"shard bigint, doc_id {kind}, at bigint, n_tokens bigint, ids binary")
    content = F.col("ids") if content is None else content
    docs = docs.select("shard", "doc_id", "at", "n_tokens", content)
    # One small row per shard: a millionth of the ids.
    before = shards.select("shard", F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return docs.join(before, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", docs.columns[-1])


