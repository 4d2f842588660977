import math

import pytest

from tests.conftest import records_df
from wordloom.operators import tfidf as ti

F2 = [(1, "Apple banana apple"), (2, "banana cherry"), (10, "banana Apple cherry,"), (3, "")]


def rows(df):
    return sorted((r.term, r.doc_id, r.tf, r.df, round(r.weight, 6)) for r in df.collect())


def test_tfidf_fixture(spark):
    got = rows(ti.tfidf(records_df(spark, F2)))
    assert got == [("apple", 1, 2, 2, 0.60206), ("apple", 10, 1, 2, 0.30103),
                   ("banana", 1, 1, 3, 0.124939), ("banana", 2, 1, 3, 0.124939),
                   ("banana", 10, 1, 3, 0.124939), ("cherry", 2, 1, 1, 0.60206),
                   ("cherry,", 10, 1, 1, 0.60206)]


def test_zero_weights_are_kept(spark):
    got = rows(ti.tfidf(records_df(spark, [(1, "x"), (2, "x")])))
    assert got == [("x", 1, 1, 2, 0.0), ("x", 2, 1, 2, 0.0)]


def test_repeated_document_id(spark):
    got = rows(ti.tfidf(records_df(spark, [(1, "x y"), (1, "x"), (2, "y")])))
    assert got == [("x", 1, 2, 2, 0.352183), ("y", 1, 1, 2, 0.176091), ("y", 2, 1, 2, 0.176091)]


def test_corpus_size_counts_empty_records(spark):
    assert ti.corpus_size(records_df(spark, F2)).collect()[0].n_docs == 4


def test_space_terms_keep_tabs_and_punctuation(spark):
    got = [r.term for r in ti.document_terms(records_df(spark, [(1, "a\tb  ΟΔΟΣ.Α x,")])).orderBy("pos").collect()]
    assert got == ["a\tb", "οδοσ.α", "x,"]


def test_postings_in_numeric_order(spark):
    post = ti.postings_lists(ti.tfidf(records_df(spark, F2))).where("term = 'banana'").collect()[0]
    assert [p.doc_id for p in post.postings] == [1, 2, 10] and post.df == 3


def test_document_keywords(spark):
    kw = ti.document_keywords(ti.tfidf(records_df(spark, F2)), 2).where("doc_id = 10").orderBy("rank").collect()
    assert [(r["rank"], r.term) for r in kw] == [(1, "cherry,"), (2, "apple")]


def test_idf_bounds(spark):
    idf = ti.inverse_document_frequency(records_df(spark, F2)).collect()
    assert all(0.0 <= r.idf <= math.log10(4) + 1e-12 for r in idf)
    assert all(1 <= r.df <= 4 for r in idf)


def test_per_group_index(spark):
    df = spark.createDataFrame([(1, 0, 7, 1, "x y"), (1, 1, 7, 2, "x"), (2, 0, 8, 1, "x")],
                               "file_id long, line_no long, corpus_id long, doc_id long, body string")
    got = sorted((r.corpus_id, r.term, r.doc_id, r.df, r.weight) for r in ti.tfidf(df, ["corpus_id"]).collect())
    assert got == [(7, "x", 1, 2, 0.0), (7, "x", 2, 2, 0.0), (7, "y", 1, 1, pytest.approx(math.log10(2))),
                   (8, "x", 1, 1, 0.0)]
