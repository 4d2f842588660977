"""Exact counts of ordered term pairs without moving the pairs.

A line of n terms has n(n-1)/2 pairs, so the pairs of long lines outweigh the
text many times over.  Only text is shuffled: left terms are dealt into
buckets, and each bucket a line has left terms in gets the line from the first
of these on.  A bucket then holds all that ever follows its terms, counts its
pairs once and for all, and knows the pairs each left term starts.

A bucket holds a range of left terms and gives its counts in key order, so all
counts come in total order and need no sort.  ``packed`` keeps using that order:
it joins the rows of a left term to arrays where they lie.

The number of buckets follows the most counts there can be, so a task's memory
stays the same however large the corpus is.  A very common left term makes its
bucket longer, not larger: it has one count for each different term after it.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wordloom.functions.text import pair_count, term_tokens

# Ship the code that Python workers run with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Different pairs of a bucket, at most on average; small corpora are still spread over the cores, in buckets of at least LEAST_PAIRS.
BUCKET_PAIRS = 1 << 26
LEAST_PAIRS = 1 << 20
# Pairs written out at once, pairs sorted at once, and rows handed back at once.
EXPANDED_PAIRS = 1 << 21
SORTED_PAIRS = 1 << 23
BATCH_ROWS = 1 << 16
# Bytes of text whose terms are numbered at once.
NUMBERED_BYTES = 1 << 23
# Terms looked at to cut the left terms into ranges, for each range.
LOOKED_AT = 64
RIGHT = (1 << 32) - 1


class _Counts:
    """Counts per 64-bit key, kept as sorted runs of which each is at least twice as long as the next."""

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.n_waiting += len(keys)
        if self.n_waiting >= SORTED_PAIRS:
            self._sort()

    def _sort(self) -> None:
        if not self.n_waiting:
            return
        keys = np.concatenate(self.waiting)
        self.waiting, self.n_waiting = [], 0
        keys.sort()
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.runs.append((keys[first], np.diff(np.r_[first, len(keys)])))
        while len(self.runs) > 1 and len(self.runs[-2][0]) < 2 * len(self.runs[-1][0]):
            self._merge()

    def _merge(self) -> None:
        (a, n_a), (b, n_b) = self.runs.pop(), self.runs.pop()
        keys, counts = np.concatenate([a, b]), np.concatenate([n_a, n_b])
        del a, b, n_a, n_b
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        del order
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.runs.append((keys[first], np.add.reduceat(counts, first)))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self._sort()
        while len(self.runs) > 1:
            self._merge()
        return self.runs[0] if self.runs else (np.empty(0, np.int64), np.empty(0, np.int64))


def _follow(ids: np.ndarray, at: np.ndarray, end: np.ndarray, left: np.ndarray) -> Iterator[np.ndarray]:
    """Keys ``left << 32 | right`` of the terms between each place ``at`` and the ``end`` of its line."""
    sizes = end - at - 1
    upto = np.cumsum(sizes)
    a = 0
    while a < len(at):
        done = upto[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(upto, done + EXPANDED_PAIRS, "right")))
        n = sizes[a:b]
        right = np.arange(upto[b - 1] - done) + np.repeat(at[a:b] + 1 - (upto[a:b] - n - done), n)
        yield np.repeat(left[a:b] << 32, n) | ids[right]
        a = b


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches: a term is looked up once a batch."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size >= NUMBERED_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _count_buckets(n_groups: int, starts: list[str]):
    bounds = [start.encode() for start in starts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        home = np.empty(1 << 12, np.int64)  # the bucket of each term as a left term
        groups: dict[tuple, int] = {}
        lefts: dict[int, int] = {}
        counts = _Counts()
        group_types: list[pa.DataType] = []
        for batch in _joined(batches):
            group_types = [batch.column(i).type for i in range(n_groups)]
            lists = pc.split_pattern(batch.column(n_groups + 1), " ")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            coded = lists.values.dictionary_encode()
            own = np.empty(len(coded.dictionary), np.int64)
            for i, term in enumerate(coded.dictionary.to_pylist()):
                number = numbers.get(term)
                if number is None:
                    number = numbers[term] = len(numbers)
                    if number == len(home):
                        home = np.resize(home, 2 * number)
                    home[number] = bisect_right(bounds, term)
                own[i] = number
            ids = own[coded.indices.to_numpy()]
            sizes = np.diff(offsets)
            end = np.repeat(offsets[1:], sizes)
            here = np.repeat(batch.column(n_groups).to_numpy(), sizes)
            at = np.flatnonzero((home[ids] == here) & (np.arange(len(ids)) < end - 1))
            left = ids[at]
            if n_groups:
                rows = zip(*(batch.column(i).to_pylist() for i in range(n_groups)))
                group = np.fromiter((groups.setdefault(row, len(groups)) for row in rows), np.int64, batch.num_rows)
                left |= np.repeat(group, sizes)[at] << 32
            distinct, which = np.unique(left, return_inverse=True)
            left = np.fromiter((lefts.setdefault(x, len(lefts)) for x in distinct.tolist()), np.int64, len(distinct))[which]
            for keys in _follow(ids, at, end[at], left):
                counts.add(keys)
        keys, n = counts.total()
        if not len(keys):
            return
        first = np.flatnonzero(np.r_[True, keys[1:] >> 32 != keys[:-1] >> 32])
        # Every left number has a pair, so the sums stand in the order of the numbers.
        started = np.add.reduceat(n, first)
        # Renumber terms and lefts by their order, and sort the counts by it.
        terms = pa.array(numbers, pa.binary())
        del numbers
        by_term = pc.array_sort_indices(terms).to_numpy()
        terms = terms.take(pa.array(by_term)).cast(pa.string())
        place = _places(by_term)
        codes = np.fromiter(lefts, np.int64, len(lefts))
        by_left = np.lexsort((codes >> 32, place[codes & RIGHT]))
        started, left_term, left_group = started[by_left], place[codes & RIGHT][by_left], (codes >> 32)[by_left]
        keys = (_places(by_left)[keys >> 32] << 32) | place[keys & RIGHT]
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        del order
        values = [pa.array(column, kind) for column, kind in zip(zip(*groups), group_types)]
        for a in range(0, len(keys), BATCH_ROWS):
            part = keys[a:a + BATCH_ROWS]
            left = part >> 32
            columns = [v.take(pa.array(left_group[left])) for v in values]
            columns += [terms.take(pa.array(left_term[left])), terms.take(pa.array(part & RIGHT)),
                        pa.array(n[a:a + BATCH_ROWS]), pa.array(started[left])]
            yield pa.RecordBatch.from_arrays(columns, [f"g{i}" for i in range(n_groups)] + ["w1", "w2", "cnt", "marginal"])
    return run


def _places(order: np.ndarray) -> np.ndarray:
    """The place of each number in ``order``."""
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def bucket_number(n_pairs: int, cores: int) -> int:
    """Buckets for a corpus of at most ``n_pairs`` different pairs."""
    return max(1, -(-n_pairs // BUCKET_PAIRS), min(2 * cores, n_pairs // LEAST_PAIRS))


def _range_starts(terms: DataFrame, group_cols: list[str]) -> list[str]:
    """First left terms of all buckets but the first, so that buckets have about as many different pairs.

    A left term has at most one count for each pair it starts, and for each
    term of the corpus.  Terms are drawn by that weight to find the ranges;
    the counts do not depend on the draw.
    """
    spark = terms.sparkSession
    places = terms.select(*group_cols, F.size("terms").alias("n"), F.posexplode("terms").alias("i", "w1"))
    started = places.groupBy(*group_cols, "w1").agg(F.sum((F.col("n") - F.col("i") - 1).cast("bigint")).alias("n")).persist()
    try:
        weights = started.select("w1", F.least("n", F.lit(started.count())).alias("n"))
        n_pairs = weights.agg(F.sum("n")).collect()[0][0] or 0
        buckets = bucket_number(n_pairs, spark.sparkContext.defaultParallelism)
        if buckets == 1:
            return []
        # A term lighter than a step is drawn by chance, and then stands for a whole step.
        step = n_pairs / (buckets * LOOKED_AT)
        drawn = weights.where(F.col("n") > F.rand(7) * step).select("w1", F.greatest("n", F.lit(step)).alias("n")).collect()
    finally:
        started.unpersist()
    weight: dict[str, float] = {}
    for row in drawn:
        weight[row.w1] = weight.get(row.w1, 0.0) + row.n
    share = sum(weight.values()) / buckets
    starts, filled = [], 0.0
    for term in sorted(weight, key=str.encode):
        # A bucket ends where it is nearest to its share.
        if filled and filled + weight[term] / 2 >= share:
            starts.append(term)
            filled = 0.0
        filled += weight[term]
    return starts


def _range_number(term: Column, starts: list[str], first: int = 0) -> Column:
    """How many of ``starts`` are not above ``term``, by halving."""
    if not starts:
        return F.lit(first)
    half = len(starts) // 2
    return (F.when(term < F.lit(starts[half]), _range_number(term, starts[:half], first))
            .otherwise(_range_number(term, starts[half + 1:], first + half + 1)))


def counted_pairs(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``[group...,] w1, w2, cnt, marginal``: each ordered pair's count, and all pairs its left term starts.

    Rows come in total order of ``w1``, group and ``w2``, over the partitions
    and within each.  Weighs the left terms first (one pass, in closed form)
    to choose the buckets.
    """
    group_cols = group_cols or []
    terms = lines.select(*group_cols, term_tokens("line").alias("terms")).where(F.size("terms") >= 2)
    starts = _range_starts(terms, group_cols)
    # The last term of a line starts no pair.
    homes = F.transform(F.slice("terms", F.lit(1), F.size("terms") - 1), lambda t: _range_number(t, starts))
    dealt = terms.withColumn("homes", homes).select("*", F.explode(F.array_distinct("homes")).alias("bucket"))
    first = F.array_position("homes", F.col("bucket")).cast("int")
    text = F.array_join(F.slice("terms", first, F.size("terms")), " ").cast("binary")
    sent = dealt.select(*group_cols, "bucket", text.alias("text")).repartitionById(len(starts) + 1, "bucket")
    fields = [StructField(f"g{i}", sent.schema[c].dataType) for i, c in enumerate(group_cols)]
    fields += [StructField("w1", StringType()), StructField("w2", StringType()),
               StructField("cnt", LongType()), StructField("marginal", LongType())]
    return sent.mapInArrow(_count_buckets(len(group_cols), starts), StructType(fields)).toDF(
        *group_cols, "w1", "w2", "cnt", "marginal")


def _pack(whole: bool):
    def arrays(rows: pa.RecordBatch, starts: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.r_[starts, rows.num_rows].astype(np.int32))
        columns = [pa.ListArray.from_arrays(offsets, rows.column(i)) for i in range(1, rows.num_columns)]
        return pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(starts)), pa.array(before), *columns],
                                          ["key", "before", *rows.schema.names[1:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0  # the key that the rows before ended with, and how many rows of it were given
        held: list[pa.RecordBatch] = []  # its rows, where a key's rows are kept whole
        for rows in batches:
            if not rows.num_rows:
                continue
            keys = rows.column(0)
            changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
            goes_on = keys[0].as_py() == last
            last = keys[-1].as_py()
            if whole:
                if held and not goes_on:
                    yield arrays(pa.concat_batches(held), np.zeros(1, np.int64), np.zeros(1, np.int64))
                    held = []
                if len(changes):
                    end = int(changes[-1])
                    done = pa.concat_batches([*held, rows.slice(0, end)])
                    starts = np.r_[0, changes[:-1] + done.num_rows - end]
                    yield arrays(done, starts, np.zeros(len(starts), np.int64))
                    held = [rows.slice(end)]
                else:
                    held.append(rows)
                continue
            starts = np.r_[0, changes]
            before = np.zeros(len(starts), np.int64)
            before[0] = seen if goes_on else 0
            yield arrays(pa.concat_batches([rows]), starts, before)
            seen = rows.num_rows - int(starts[-1]) + (int(before[0]) if len(starts) == 1 else 0)
        if held:
            yield arrays(pa.concat_batches(held), np.zeros(1, np.int64), np.zeros(1, np.int64))
    return run


def packed(df: DataFrame, whole: bool = False) -> DataFrame:
    """Rows that follow each other with the same first column as one: ``key, before``, and an array of each other column.

    The rows of a key must lie together in one partition.  With ``whole`` a key
    has one row; otherwise a long one has several, and ``before`` tells how
    many of its entries stand in earlier rows.
    """
    key, *others = df.schema.fields
    fields = [StructField(key.name, key.dataType), StructField("before", LongType())]
    return df.mapInArrow(_pack(whole), StructType(fields + [StructField(f.name, ArrayType(f.dataType)) for f in others]))
