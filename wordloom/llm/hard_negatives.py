"""Hard negatives for contrastive training, found with an inverted multi-index.

An anchor's positives are its nearest vectors of the same label; a positive's
hard negatives are the best vectors of other labels whose score lies in a
window below the positive's.  Both searches are exact.

Vectors are dealt into shards.  A shard cuts its vectors into two halves, each
with a codebook of its own; a vector lies in the cell of its two nearest
codewords.  What a cell can score is bounded by the two codewords' products
with the anchor, plus the codewords' radii.  A heap visits cells from the
highest bound downwards, walking both sorted codebooks at once, and stops when
no unvisited cell can still change any of the anchor's results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.plan import written

# Vectors per shard and anchors per block: what one task holds at a time.
SHARD_VECTORS = 16_384
ANCHOR_BLOCK = 16_384
# Vectors that make visiting a cell worth while; sets the number of codewords.
CELL_VECTORS = 512
_CODEBOOK_ROUNDS = 4

_NONE = np.zeros(0, np.int64), np.zeros(0, np.int64)


class MultiIndex:
    """An inverted multi-index of integer ``vectors`` (n x d) with ids and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cell_vectors: int = CELL_VECTORS):
        half = vectors.shape[1] // 2
        self._halves = slice(0, half), slice(half, None)
        codewords = max(1, round((len(vectors) / cell_vectors) ** 0.5))
        books, codes = zip(*(self._codebook(vectors[:, h].astype(float), codewords) for h in self._halves))
        self._books = books
        self._radii = []
        for book, code, h in zip(books, codes, self._halves):
            away = np.sqrt(((vectors[:, h] - book[code]) ** 2).sum(axis=1))
            self._radii.append(np.array([away[code == c].max(initial=0.0) for c in range(len(book))]))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, labels, cell))  # within a cell, a label's vectors lie together
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(float)
        self._short, self._norm = self.vectors.astype(np.float32), np.sqrt((self.vectors ** 2).sum(axis=1).max(initial=0.0))
        self._starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    @staticmethod
    def _codebook(rows: np.ndarray, codewords: int) -> tuple[np.ndarray, np.ndarray]:
        """Codewords by k-means over the shard's own rows, and each row's codeword."""
        book = rows[np.linspace(0, len(rows) - 1, min(codewords, len(rows))).astype(int)]
        for _ in range(_CODEBOOK_ROUNDS):
            code = ((book ** 2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)
            filled = np.unique(code)
            book = np.stack([rows[code == c].mean(axis=0) for c in filled])
        return book, ((book ** 2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield ``start, stop, bound`` of each cell's vectors, best cells first.

        ``bound`` is what the vectors of all later cells can score at most.
        """
        bounds = [book @ anchor[h] + np.sqrt((anchor[h] ** 2).sum()) * radii
                  for book, h, radii in zip(self._books, self._halves, self._radii)]
        first, second = (np.argsort(-b).tolist() for b in bounds)
        a, b = (np.sort(x)[::-1].tolist() for x in bounds)
        # Cell (i, j) enters the heap after (i, j - 1), and (i, 0) after (i - 1, 0): each cell once.
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = first[i] * len(b) + second[j]
            # Half a point covers rounding, since all scores are integers.
            yield self._starts[cell], self._starts[cell + 1], -heap[0][0] + 0.5 if heap else -np.inf

    def _scores(self, anchor: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Inner products, in single precision where that holds every integer they can reach."""
        exact = self._norm * np.sqrt((anchor ** 2).sum()) < 1 << 24
        return self._short[start:stop] @ anchor.astype(np.float32) if exact else self.vectors[start:stop] @ anchor

    def _merged(self, best: tuple, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (rows and scores) with further ones: the k highest scores, ties to smaller ids."""
        rows, scores = np.append(best[0], rows), np.append(best[1], scores)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]

    def positives(self, anchor: np.ndarray, anchor_id: int, label: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best other vectors of the anchor's label."""
        best, floor = _NONE, -np.inf
        for start, stop, bound in self.visit(anchor):
            start, stop = (start + np.searchsorted(self.labels[start:stop], (label, label + 1))).tolist()
            scores = self._scores(anchor, start, stop)
            near = np.flatnonzero(scores >= floor)
            near = near[self.ids[start + near] != anchor_id]
            if len(near):
                best = self._merged(best, start + near, scores[near], k)
                floor = best[1][-1] if len(best[1]) == k else floor
            if floor > bound:
                break
        return self.ids[best[0]], best[1].astype(np.int64)

    def negatives(self, anchor: np.ndarray, label: int, windows: list[tuple[int, int]],
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (least and highest score), ids and scores of its k best vectors of other labels."""
        low, high = np.array(windows, float).T
        low[low > high] = np.inf  # nothing fits there
        rows, found, floor = *_NONE, low.min()
        for start, stop, bound in self.visit(anchor):
            scores = self._scores(anchor, start, stop)
            near = np.flatnonzero(scores >= floor)
            near = near[self.labels[start + near] != label]
            if len(near):
                rows, found = np.append(rows, start + near), np.append(found, scores[near])
                ordered = np.sort(found)
                kth = np.searchsorted(ordered, high, "right") - k
                floor = np.maximum(low, np.where(kth >= 0, ordered[np.maximum(kth, 0)], low)).min()
                rows, found = rows[found >= floor], found[found >= floor]
            if floor > bound:  # all that is still to come lies below every window or below its k-th score
                break
        order = np.lexsort((self.ids[rows], -found))
        rows, found = rows[order], found[order]
        first = np.searchsorted(-found, -high)
        last = np.minimum(first + k, np.searchsorted(-found, -low, "right"))
        return [(self.ids[rows[i:j]], found[i:j].astype(np.int64)) for i, j in zip(first, last)]


def _matrix(table: pa.Table) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _searched(vectors: DataFrame, asked: DataFrame, schema: str, answer, shard_vectors: int, anchor_block: int) -> DataFrame:
    """``answer(index, anchors)`` for every shard of ``vectors`` and block of ``asked``."""
    shards = max(1, -(-vectors.count() // shard_vectors))
    blocks = max(1, -(-asked.count() // anchor_block))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = vectors.withColumn("shard", dealt(shards)).withColumn("block", each(blocks))
    asked = asked.withColumn("block", dealt(blocks)).withColumn("shard", each(shards))
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # both sides may stem from one table

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(held) and len(asked):
            index = MultiIndex(held["vec_id"].to_numpy(), held["label"].to_numpy(), _matrix(held))
            for anchor, row in zip(_matrix(asked).astype(float), asked.drop_columns(["vector"]).to_pylist()):
                rows.extend(answer(index, anchor, row))
        names = [field.split()[0] for field in schema.split(", ")]
        return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(names)})

    return held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), shard_vectors: int = SHARD_VECTORS,
                   anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector`` (array<bigint>), ``anchors`` the
    ``vec_id`` of those to mine for.  A score is the inner product with the
    anchor.  Each anchor's ``positives`` best others of its label are paired
    with the ``negatives`` best vectors of other labels that score between
    ``window`` percent of the positive's score.  Ties go to smaller ids.

    Rows with a null anywhere take no part; of rows sharing an id, the least
    (label, then vector) counts.  Shorter vectors end in zeros.
    """
    known = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>")) \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    length = known.agg(F.max(F.size("vector"))).collect()[0][0] or 1
    known = known.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select(
        "vec_id", "v.label", F.concat("v.vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(max(length, 1)) - F.size("v.vector"))).alias("vector"))
    known = written(known, "vectors")
    asked = known.join(anchors.select(F.col("vec_id").cast("bigint")).distinct(), "vec_id", "left_semi")

    def nearest(index: MultiIndex, anchor: np.ndarray, row: dict) -> Iterator[tuple]:
        ids, scores = index.positives(anchor, row["vec_id"], row["label"], positives)
        return ((row["vec_id"], i, s) for i, s in zip(ids.tolist(), scores.tolist()))

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = _searched(known, asked, "anchor_id bigint, positive_id bigint, score bigint", nearest, shard_vectors, anchor_block) \
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    pairs = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asked = written(asked.join(pairs, "vec_id"), "anchors")

    def below(index: MultiIndex, anchor: np.ndarray, row: dict) -> Iterator[tuple]:
        low, high = window
        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in row["positives"]]
        for p, (ids, scores) in zip(row["positives"], index.negatives(anchor, row["label"], windows, negatives)):
            yield from ((row["vec_id"], p["positive_id"], i, p["score"], s) for i, s in zip(ids.tolist(), scores.tolist()))

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return _searched(known, asked, schema, below, shard_vectors, anchor_block) \
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
