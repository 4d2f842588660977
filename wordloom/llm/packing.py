"""Sequence packing by minimum bin slack.

Documents become fixed windows of token ids.  A document fills whole windows
of its own first; its remainder joins a pool.  Each further window opens with
the pool's longest piece and is completed by the multiset of other pieces that
leaves the least slack: a subset-sum table held as the bits of one integer
gives the reachable lengths, and walking it back gives how many pieces of each
length to take.  One answer serves as many windows as the pool's counts allow.

Each task packs its own partition, so nothing is shuffled.  The pieces of
windows that stay short go back to the pool.  Those left at a partition's end,
or filling half the pool, are laid end to end and cut at the window length, so
a partition has at most one short window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.token_encoding import text_encoder

# Remainders pooled before a round of packing; bounds a task's memory.
POOL_PIECES = 16_384
# Text encoded at a time; the ids and pieces made of it take several times as much.
SLICE_BYTES = 6 << 20

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum is closest to ``room`` from below."""
    reach, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left:
            many = min(many, left)
            steps.append((length, many, reach))
            reach |= reach << length * many & within
            left, many = left - many, many * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += many
            total -= length * many
    return dict(taken)


def windows(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Split a multiset of lengths into windows: ``(lengths with counts, how many such windows)``."""
    counts = dict(counts)

    def take(lengths: dict[int, int], times: int) -> None:
        for length, many in lengths.items():
            counts[length] -= many * times
            if not counts[length]:
                del counts[length]

    while counts:
        longest = max(counts)
        take({longest: 1}, 1)
        chosen = fill(counts, capacity - longest)
        counts[longest] = counts.get(longest, 0) + 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // many for length, many in chosen.items())
        take(chosen, times)
        yield chosen, times


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
         pool_pieces: int = POOL_PIECES) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``capacity`` ids.

    One row per piece: its document, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens`` (with the end
    id), and its place, ``sequence_id`` and ``offset``.  Null or empty text is
    the end id alone.
    """
    def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        pool: dict[int, list[tuple]] = defaultdict(list)
        pooled = 0

        def place(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), ids, total, next_id, offset))
                offset += len(ids)
            next_id += 1

        def flush() -> Iterator[pa.RecordBatch]:
            if rows:
                doc_id, start, length, ids, total, sequence, offset = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
                     pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                rows.clear()

        def pack_pool() -> None:
            nonlocal pooled
            short = []
            for lengths, times in windows({k: len(v) for k, v in pool.items() if v}, capacity):
                full = sum(k * n for k, n in lengths.items()) == capacity
                for _ in range(times):
                    pieces = [pool[k].pop() for k, n in lengths.items() for _ in range(n)]
                    place(pieces) if full else short.extend(pieces)
            pool.clear()
            pooled = 0
            keep(short if len(short) < pool_pieces // 2 else lay_out(short))

        def keep(pieces: list[tuple]) -> None:
            nonlocal pooled
            for piece in pieces:
                pool[len(piece[2])].append(piece)
            pooled += len(pieces)

        def lay_out(pieces: list[tuple]) -> list[tuple]:
            """Lay pieces end to end, cut at the window length; return the unfinished window."""
            sequence, room = [], capacity
            for doc_id, start, ids, total in pieces:
                while len(ids):
                    head, ids = ids[:room], ids[room:]
                    sequence.append((doc_id, start, head, total))
                    start, room = start + len(head), room - len(head)
                    if not room:
                        place(sequence)
                        sequence, room = [], capacity
            return sequence

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, ids, counts in encoder.encode(batch.column("text"), SLICE_BYTES):
                ends = np.cumsum(counts)
                marked = np.insert(ids, ends, end_id)
                at = 0
                for i, total in enumerate((counts + 1).tolist()):
                    for start in range(0, total, capacity):
                        piece = (doc_ids[row + i], start, marked[at + start:at + min(start + capacity, total)], total)
                        if len(piece[2]) == capacity:
                            place([piece])
                        else:
                            keep([(*piece[:2], piece[2].copy(), total)])
                    at += total
                    if pooled >= pool_pieces:
                        pack_pool()
                        yield from flush()
                yield from flush()
        pack_pool()
        if last := lay_out([piece for pieces in pool.values() for piece in pieces]):
            place(last)
        yield from flush()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sequences, PIECE_SCHEMA)
