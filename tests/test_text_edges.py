"""Characters that line readers and patterns treat specially, through whole programs and back."""

import os

from wordloom.operators import evaluation, keywords
from wordloom.plans import jobs
from wordloom.sources import tables as tb

RAW = "file_id long, line_no long, byte_offset long, line string, written_at timestamp, batch_id long"
DOCS = "file_id long, line_no long, byte_offset long, raw string, written_at timestamp, batch_id long"


def manifest(spark):
    return spark.createDataFrame([(1, 1, "/c/part-0")], "file_id long, corpus_id long, path string")


def tables_folder(spark, scratch, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    manifest(spark).write.parquet(os.path.join(scratch, "source_files.parquet"))
    return scratch


def test_ids_that_end_in_a_carriage_return_are_rejected(spark):
    lines = ["12\r\r", "  \r\r", "7 a\r", "  \r"]  # one trailing CR belongs to the line end
    rows = spark.createDataFrame([(1, i, 0, t, None, 1) for i, t in enumerate(lines)], DOCS)
    assert [r.doc_id for r in tb.scan_documents(rows, manifest(spark)).collect()] == [7]
    assert sorted(r.line_no for r in tb.quarantined_documents(rows, manifest(spark)).collect()) == [0, 1]


def test_carriage_returns_stay_inside_postings(spark, scratch):
    folder = tables_folder(spark, scratch, "doc_lines", [(1, 0, 0, "5 a\rb c", None, 1), (1, 1, 0, "6 c", None, 1)], DOCS)
    jobs.tfidf_index_job(spark, folder, scratch + "/out")
    found = sorted((r.term, r.doc_id) for r in jobs.read_postings(spark, scratch + "/out").collect())
    assert found == [("a\rb", 5), ("c", 5), ("c", 6)]


def test_unusual_line_separators_stay_inside_words(spark, scratch):
    text = "a\u0085b c d a\u0085b"
    folder = tables_folder(spark, scratch, "raw_lines", [(1, 0, 0, text, None, 1)], RAW)
    jobs.word_count_job(spark, folder, scratch + "/words")
    words = jobs.read_key_value(spark, scratch + "/words", "word", "count", "bigint").collect()
    assert sorted(map(tuple, words)) == [("a\u0085b", 2), ("c d", 1)]
    for name, job in (("pairs", jobs.cooccurrence_pairs_job), ("stripes", jobs.cooccurrence_stripes_job)):
        job(spark, folder, f"{scratch}/{name}")
        pairs = jobs.read_pair_value(spark, f"{scratch}/{name}", "cnt", "bigint").collect()
        assert sorted(map(tuple, pairs)) == [("a\u0085b", "a\u0085b", 1), ("a\u0085b", "c d", 1), ("c d", "a\u0085b", 1)]


def test_corpus_keywords_need_a_second_corpus(spark):
    lines = spark.createDataFrame([(1, "a a a b"), (2, "b b c")], "corpus_id long, line string")
    found = {(r.corpus_id, r["rank"], r.term, r["count"], r.other_count) for r in keywords.corpus_keywords(lines, 2).collect()}
    assert found == {(1, 1, "a", 3, 0), (2, 1, "c", 1, 0), (2, 2, "b", 2, 1)}
    assert keywords.corpus_keywords(lines.where("corpus_id = 1")).count() == 0


def test_search_quality_by_hand(spark):
    requests = spark.createDataFrame([(1, 2), (2, None), (3, None), (4, 1)], "request_id long, top_k long")
    results = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10)], "request_id long, rank int, doc_id long")
    grades = [(1, 11, 3), (1, 11, 3), (1, 12, 1), (1, 10, None), (2, 10, 0), (3, 99, 2), (9, 1, 3)]
    quality = evaluation.search_quality(requests, results, spark.createDataFrame(grades, "request_id long, doc_id long, grade long"))
    found = {r.request_id: (r.n_results, r.n_judged, r.reciprocal_rank, r.ndcg and round(r.ndcg, 6)) for r in quality.collect()}
    # Request 1: gain 3 at rank 2, of at best 3 at rank 1 and 1 at rank 2.
    assert found == {1: (2, 1, 0.5, 0.521296), 2: (1, 1, 0.0, None), 3: (0, 0, 0.0, 0.0)}
    means = evaluation.quality_means(quality).first()
    assert round(means.mean_reciprocal_rank, 6) == 0.166667 and round(means.mean_ndcg, 5) == 0.26065
