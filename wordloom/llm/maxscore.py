"""Exact top-k inner products with MaxScore over sharded posting lists.

Each vector component is a term; its posting list in a shard holds the vectors
in which it is not zero.  A list's extreme weights bound what the term can add
to a query's score.  Terms are taken by falling bound: the first ones, without
which no vector can reach the query's current k-th score, are essential and
their lists are traversed in full; the others are only probed for vectors whose
partial score plus all remaining bounds still competes.  The k best of every
shard are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors per shard and queries per block: what one task holds at a time.
SHARD_VECTORS = 8_192
QUERY_BLOCK = 2_048

RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class PostingShard:
    """Posting lists of the vectors ``rows`` (n x terms, integers), ids ascending."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, rows = ids[order], rows[order]
        self._weights = np.ascontiguousarray(rows.T)
        self._lists = [np.flatnonzero(w) for w in self._weights]
        self._high = rows.max(axis=0, initial=0)
        self._low = rows.min(axis=0, initial=0)
        for term, docs in enumerate(self._lists):
            if len(docs) == len(ids):  # no vector lacks the term, so 0 is no bound of it
                self._high[term], self._low[term] = rows[:, term].max(), rows[:, term].min()

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and scores, without ``own_id``; ties go to smaller ids."""
        bound = np.where(query > 0, query * self._high, query * self._low)
        terms = np.argsort(-bound, kind="stable")
        terms = terms[query[terms] != 0]
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)  # bound of all terms from here on
        other = self.ids != own_id
        # The exact scores of any k vectors are a first threshold.
        first = np.flatnonzero(other)[:k]
        floor = self._floor(self._score(query, first), k)
        partial = np.zeros(len(self.ids), np.int64)
        touched = np.zeros(len(self.ids), bool)
        taken, untouched = 0, True
        while taken < len(terms) and (floor is None or rest[taken] >= floor):
            term = terms[taken]
            docs = self._lists[term]
            if len(docs) > len(self.ids) // 8:  # a long list: add its whole column, zeros included
                partial += query[term] * self._weights[term]
            else:
                partial[docs] += query[term] * self._weights[term][docs]
            if untouched:
                touched[docs] = True
                untouched = not touched.all()
            taken += 1
            if taken in (8, 16, 32) and len(self.ids) > 4 * k:
                leaders = np.argpartition(np.where(other, partial, np.iinfo(np.int64).min), -k)[-k:]
                better = self._floor(self._score(query, leaders[other[leaders]]), k)
                floor = better if floor is None or better is not None and better > floor else floor
        if floor is None or floor <= 0:
            touched[:] = True  # a vector without any essential term scores 0 and may compete
        live = np.flatnonzero(touched & other)
        scores = partial[live]
        for step in range(taken, len(terms)):
            if floor is not None:
                keep = scores + rest[step] >= floor
                live, scores = live[keep], scores[keep]
            scores = scores + query[terms[step]] * self._weights[terms[step]][live]
        best = np.lexsort((self.ids[live], -scores))[:k]
        return self.ids[live[best]], scores[best]

    def _score(self, query: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return query @ self._weights[:, docs]

    @staticmethod
    def _floor(scores: np.ndarray, k: int) -> int | None:
        return int(np.sort(scores)[-k]) if len(scores) >= k else None


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS,
          query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product per query, itself excluded.

    Both frames have ``vec_id`` and ``weights`` (array<bigint> of one length);
    rows with null in either take no part.  Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller id, and a query with fewer than ``k``
    others keeps all.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "weights").where(
            F.col("vec_id").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", F.isnull))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // query_block))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")) \
        .withColumn("block", each(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("shard", each(shards))

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            shard = PostingShard(held["vec_id"].to_numpy(), np.stack(held["weights"].to_numpy()).astype(np.int64))
            for query_id, weights in zip(asked["vec_id"].tolist(), asked["weights"]):
                ids, scores = shard.top(np.asarray(weights, np.int64), query_id, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
        .applyInPandas(search, RESULT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
