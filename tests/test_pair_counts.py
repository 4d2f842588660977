import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from wordloom.operators import cooccurrence as co
from wordloom.operators import pair_counts


def made_up_lines(n, words, longest):
    """Lines of random words, made up for the tests."""
    rng = random.Random(5)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(rng.randint(0, longest))) for _ in range(n)]


def counted(texts):
    return collections.Counter(p for t in texts for p in itertools.combinations(t.split(), 2))


def test_no_pair_is_shuffled(spark):
    pairs = co.cooccurrence_pairs(lines_df(spark, ["a b c a", "b a"]))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(w1" not in plan and "MapInArrow" in plan


@pytest.mark.parametrize("bucket_pairs", [50, 1 << 26])
def test_counts_and_marginals_over_many_runs(spark, monkeypatch, bucket_pairs):
    for name, value in {"BUCKET_PAIRS": bucket_pairs, "EXPANDED_PAIRS": 7, "SORTED_PAIRS": 20, "BATCH_ROWS": 11}.items():
        monkeypatch.setattr(pair_counts, name, value)
    texts = made_up_lines(60, 12, 14)
    want = counted(texts)
    started = collections.Counter()
    for (w1, _), n in want.items():
        started[w1] += n
    got = pair_counts.counted_pairs(lines_df(spark, texts)).collect()
    assert sorted((r.w1, r.w2, r.cnt, r.marginal) for r in got) == sorted((a, b, n, started[a]) for (a, b), n in want.items())


def test_groups_are_counted_apart(spark):
    rows = [(None, "x", "ä b ä"), (1, "x", "ä b"), (1, "y", "ä b"), (1, "x", "ä b c")]
    lines = spark.createDataFrame(rows, "corpus_id long, part string, line string")
    got = {(r.corpus_id, r.part, r.w1, r.w2): (r.cnt, r.marginal) for r in pair_counts.counted_pairs(lines, ["corpus_id", "part"]).collect()}
    assert got == {(None, "x", "ä", "b"): (1, 2), (None, "x", "ä", "ä"): (1, 2), (None, "x", "b", "ä"): (1, 1),
                   (1, "x", "ä", "b"): (2, 3), (1, "x", "ä", "c"): (1, 3), (1, "x", "b", "c"): (1, 1), (1, "y", "ä", "b"): (1, 1)}


def test_buckets_follow_the_number_of_pairs():
    assert [pair_counts.bucket_number(n, 8) for n in (0, 10, 1 << 22, 1 << 40)] == [1, 1, 4, 1 << 14]


def test_information_needs_no_shuffled_pairs(spark):
    plan = co.pair_pmi(lines_df(spark, ["a b c a", "b a"]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(w1" not in plan


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(pair_counts, "BUCKET_PAIRS", 20)
    monkeypatch.setattr(pair_counts, "BATCH_ROWS", 5)


def test_pairs_come_in_total_order(spark, small_buckets):
    pairs = co.cooccurrence_pairs(lines_df(spark, made_up_lines(60, 30, 14) + ["ä z 𝒳 ｚ ä"]))
    parts = pairs.rdd.glom().map(len).collect()
    got = [(r.w1.encode(), r.w2.encode()) for r in pairs.collect()]
    assert got == sorted(got) and sum(n > 0 for n in parts) > 3


def test_stripes_are_built_where_pairs_are_counted(spark, small_buckets):
    texts = made_up_lines(60, 30, 14)
    pairs = co.cooccurrence_pairs(lines_df(spark, texts))
    want = counted(texts)
    for in_order in (True, False):
        stripes = co.cooccurrence_stripes(pairs, in_order)
        rows = stripes.withColumn("ends", F.map_keys("stripe")).collect()
        assert {(r.w1, w2): n for r in rows for w2, n in r.stripe.items()} == want
        assert len({r.w1 for r in rows}) == len(rows) and all(r.ends == sorted(r.ends) for r in rows)
        flat = co.cooccurrence_from_stripes(co.partial_stripes(pairs, in_order))
        place = {p: i for i, p in enumerate(sorted(want))}
        first = {w1: min(i for p, i in place.items() if p[0] == w1) for w1, _ in want}
        assert sorted(flat.collect()) == sorted((*p, n, place[p] - first[p[0]] + 1) for p, n in want.items())
    plan = co.cooccurrence_from_stripes(co.partial_stripes(pairs, True))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(w1" not in plan and "Window" not in plan


def test_long_stripes_are_cut_and_kept_whole(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(k, v) for k, n in (("a", 1), ("b", 8), ("c", 2), ("d", 7)) for v in range(n)]
        df = spark.createDataFrame(rows, "k string, v long").coalesce(1)
        whole = pair_counts.packed(df, whole=True).collect()
        cut = pair_counts.packed(df).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r.k, r.before, r.v) for r in whole] == [(k, 0, list(range(n))) for k, n in (("a", 1), ("b", 8), ("c", 2), ("d", 7))]
    assert [(r.k, r.before + i, v) for r in cut for i, v in enumerate(r.v)] == [(k, v, v) for k, v in rows] and len(cut) > 4


def test_layout_sends_blocks_of_pairs(spark, small_buckets):
    texts = made_up_lines(60, 30, 14)
    laid_out = co.relative_frequency_partitioned(lines_df(spark, texts), 2)
    assert {(r.w1, r.w2): r.cnt for r in laid_out.collect()} == counted(texts)
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert "Sort [w1" in plan and "before" in plan.split("Sort [w1")[1].split("\n")[0]


def test_layout_sorts_compressed_blocks(spark, small_buckets):
    laid_out = co.relative_frequency_partitioned(lines_df(spark, made_up_lines(60, 30, 14)), 3)
    rows = [(r.part, r.w1.encode(), r.w2.encode()) for r in laid_out.collect()]
    assert rows == sorted(rows) and len({part for part, _, _ in rows}) > 1
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert "block#" in plan.split("Sort [w1")[1]
