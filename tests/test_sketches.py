import os

import pytest
from pyspark.sql import functions as F

from wordloom.operators import cooccurrence as co, sketches, tfidf as ti
from wordloom.plans import reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_vocabulary_estimate_within_three_percent(spark, folder):
    est = {r.corpus: r.words_est for r in reports.approx_vocabulary_size(spark, folder).collect()}
    exact = {r.corpus: r.n for r in reports.word_count_by_corpus(spark, folder)
             .groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.03 * n


def test_distinct_pairs_estimate(spark, folder):
    row = reports.approx_distinct_pairs(spark, folder).collect()[0]
    pairs = reports.cooccurrence_pairs(spark, folder)
    exact_rows = pairs.count()
    exact_volume = pairs.agg(F.sum("cnt")).collect()[0][0]
    assert row.n_pairs == exact_volume
    assert abs(row.distinct_est - exact_rows) <= 0.03 * exact_rows


@pytest.mark.parametrize("phi", [1e-5, 1e-3])
def test_frequent_pairs_bounds(spark, folder, phi):
    eps = phi / 10
    lines = reports._lines(spark, folder)
    exact = {(r.w1, r.w2): r.cnt for r in co.cooccurrence_pairs(lines).collect()}
    total = sum(exact.values())
    got = {(r.w1, r.w2): r.cnt_est for r in sketches.approx_frequent_pairs(lines, phi, eps).collect()}
    must = {k for k, c in exact.items() if c >= phi * total}
    assert must <= set(got)
    for k, est in got.items():
        assert exact[k] >= (phi - eps) * total
        assert exact[k] <= est <= exact[k] + eps * total


def test_df_quantiles_are_real_values_near_rank(spark, folder):
    dfs = sorted(r.df for r in reports.document_frequency(spark, folder).collect())
    t = len(dfs)
    for r in reports.approx_df_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(dfs) if v == r.df_at]
        assert ranks, "df_at must be a df value of some term"
        assert min(abs(rank - r.p * t) for rank in ranks) <= 0.001 * t + 1


@pytest.mark.parametrize("name", ["approx_frequent_pairs", "approx_distinct_pairs"])
def test_pairs_are_not_shuffled(spark, folder, name):
    plan = getattr(reports, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "hashpartitioning(w1" not in plan
