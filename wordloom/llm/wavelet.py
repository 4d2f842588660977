"""Token ids stored as wavelet matrices, one per shard of consecutive documents.

A wavelet matrix keeps one bit-plane per id bit, from the highest down; each
plane stably moves the ids with a 0 bit before those with a 1 bit.  With a
small directory of bit counts, one compressed file answers what is usually
three: which id stands at a position (access), how often an id occurs before a
position (rank), and where its k-th occurrence is (select).

``write_shards`` lays documents out in ascending ``doc_id`` order, whole
documents per shard, as a Parquet table with one row per shard.
``read_documents`` decodes them; ``token_occurrences`` looks ids up without
decoding the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.token_encoding import text_encoder

# A shard is closed at this many ids: about 2 MB of 16-bit planes.
SHARD_IDS = 1 << 20
_BLOCK = 512  # bits per entry of the count directory

SHARD_SCHEMA = ("part int, seq int, start_in_part bigint, n_ids bigint, doc_ids array<bigint>, "
                "doc_lengths array<bigint>, matrix binary")
DOCUMENT_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids binary"


class WaveletMatrix:
    """Rank/select index over a sequence of unsigned integers below ``2**width``."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.width, self._planes = n, len(planes), planes
        self._before = []
        for plane in planes:
            ones = np.bitwise_count(plane.view("<u8")).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.int64)
            self._before.append(np.concatenate([[0], np.cumsum(ones)]))
        self._zeros = [n - int(b[-1]) for b in self._before]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        n, planes = len(ids), []
        padded = -(-n // _BLOCK) * _BLOCK // 8
        for level in range(width - 1, -1, -1):
            bits = (ids >> level & 1).astype(bool)
            plane = np.zeros(padded, np.uint8)
            packed = np.packbits(bits, bitorder="little")
            plane[:len(packed)] = packed
            planes.append(plane)
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        return cls(n, planes)

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.width], "<i8").tobytes() + b"".join(p.tobytes() for p in self._planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, width = np.frombuffer(data, "<i8", 2).tolist()
        planes = np.frombuffer(data, np.uint8, offset=16).reshape(width, -1) if n else np.zeros((width, 0), np.uint8)
        return cls(n, list(planes))

    def _rank1(self, level: int, i: int) -> int:
        block = i // _BLOCK
        bits = np.unpackbits(self._planes[level][block * _BLOCK // 8:(i + 7) // 8], bitorder="little")
        return int(self._before[level][block]) + int(bits[:i - block * _BLOCK].sum())

    def _select(self, level: int, bit: int, k: np.ndarray) -> np.ndarray:
        """Positions of the ``k``-th (from 0) ``bit`` values of a plane."""
        before = self._before[level]
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        block = np.searchsorted(before, k, "right") - 1
        rows = self._planes[level].reshape(-1, _BLOCK // 8)[block]
        seen = np.cumsum(np.unpackbits(rows, axis=1, bitorder="little") == bit, axis=1)
        return block * _BLOCK + np.argmax(seen > (k - before[block])[:, None], axis=1)

    def access(self, i: int) -> int:
        value = 0
        for level in range(self.width):
            ones = self._rank1(level, i)
            bit = self._rank1(level, i + 1) - ones
            value = value << 1 | bit
            i = self._zeros[level] + ones if bit else i - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand below the last plane."""
        start = 0
        for level in range(self.width):
            a, b = self._rank1(level, start), self._rank1(level, end)
            if value >> (self.width - 1 - level) & 1:
                start, end = self._zeros[level] + a, self._zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end`` (default: all)."""
        if not 0 <= value < 1 << self.width or not self.n:
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def positions(self, value: int, chunk: int = 4096) -> np.ndarray:
        """All positions of ``value``, ascending."""
        if not self.rank(value):
            return np.zeros(0, np.int64)
        start, end = self._range(value, self.n)
        out = []
        for at in range(start, end, chunk):
            i = np.arange(at, min(at + chunk, end))
            for level in range(self.width - 1, -1, -1):
                bit = value >> (self.width - 1 - level) & 1
                i = self._select(level, bit, i - self._zeros[level] if bit else i)
            out.append(i)
        return np.concatenate(out)

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        ids = np.zeros(self.n, "<u4" if self.width > 16 else "<u2")
        places = np.arange(self.n)
        for level in range(self.width - 1, -1, -1):
            bits = np.unpackbits(self._planes[level], count=self.n, bitorder="little").view(bool)
            up = np.empty_like(ids)
            up[np.compress(~bits, places)] = ids[:self._zeros[level]]
            up[np.compress(bits, places)] = ids[self._zeros[level]:]
            ids = up | bits.astype(ids.dtype) << (self.width - 1 - level)
        return ids


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 shard_ids: int = SHARD_IDS) -> None:
    """Encode ``doc_id, text`` and write the shards to a new folder.

    Documents go out in ascending ``doc_id`` order (null first, equal ids next
    to each other).  Null or empty text is a document of the end id alone; a
    document longer than ``shard_ids`` has a shard of its own.
    """
    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, start, held = TaskContext.get().partitionId(), 0, 0, 0
        encoder = text_encoder(tokenizer_file)
        width = max(8 * encoder.dtype.itemsize if encoder.dtype.itemsize == 2 else 32, end_id.bit_length())
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        chunks: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(chunks), width).to_bytes()
            row = {"part": part, "seq": seq, "start_in_part": start, "n_ids": held, "doc_ids": doc_ids,
                   "doc_lengths": lengths, "matrix": matrix}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            column = batch.column("doc_id").to_pylist()
            for row, ids, counts in encoder.encode(batch.column("text")):
                ends = np.cumsum(counts)
                marked = np.insert(ids, ends, end_id)
                sizes = (counts + 1).tolist()
                at = first = 0
                for i, size in enumerate(sizes):
                    if held and held + size > shard_ids:
                        chunks.append(marked[first:at])
                        yield shard()
                        seq, start, held, first = seq + 1, start + held, 0, at
                        doc_ids, lengths, chunks = [], [], []
                    doc_ids.append(column[row + i])
                    lengths.append(size)
                    held, at = held + size, at + size
                chunks.append(marked[first:at])
        if held:
            yield shard()

    spark = docs.sparkSession
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(spark.createDataFrame([], SHARD_SCHEMA).schema)
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def with_start(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Turn ``part, start_in_part`` into ``start``, the ids before it in the whole corpus.

    Only one total per written partition is summed up and broadcast.
    """
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (rows.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("start_in_part") + F.col("offset")).drop("part", "start_in_part", "offset"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, start`` of each document; ids as little-endian 32-bit integers."""
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = WaveletMatrix.from_bytes(batch.column("matrix")[row].as_py()).decode().astype("<u4")
                lengths = np.array(batch.column("doc_lengths")[row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths + batch.column("start_in_part")[row].as_py()
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                part = np.full(len(lengths), batch.column("part")[row].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(part), pa.array(starts), pa.array(lengths), data],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return with_start(shards.mapInArrow(documents, DOCUMENT_SCHEMA), shards)


def token_occurrences(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """``doc_id, position`` (from 0 in its document) of every occurrence of one id."""
    def lookup(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = WaveletMatrix.from_bytes(batch.column("matrix")[row].as_py()).positions(token_id)
                ends = np.cumsum(np.array(batch.column("doc_lengths")[row].as_py(), np.int64))
                doc = np.searchsorted(ends, found, "right")
                starts = np.concatenate([[0], ends])[doc]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values.take(pa.array(doc)), pa.array(found - starts)],
                    names=["doc_id", "position"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.mapInArrow(lookup, "doc_id bigint, position bigint")
