"""Ready-made reports over a data set folder of corpus tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the parquet
tables ``raw_lines``, ``doc_lines``, ``source_files``, ``corpora`` and
``search_requests``, and returns a DataFrame over the whole corpus.  They
wire the scans in ``wordloom.sources.tables`` to the operators; parameters
(k, R, m, ...) keep their documented defaults and can be passed by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import cooccurrence as co
from wordloom.operators import (bursts, clusters, corrections, counts, evaluation, keywords, layout, near_duplicates,
                                phrases, search, similarity, sketches, summary, term_similarity)
from wordloom.operators import concordance as cc
from wordloom.operators import tfidf as ti
from wordloom.plans import jobs
from wordloom.session import scratch_path
from wordloom.sources import sinks
from wordloom.sources import tables as tb


def _lines(spark: SparkSession, folder: str, keep_corpus: bool = False) -> DataFrame:
    t = tb.CorpusTables(spark, folder)
    return tb.scan_lines(t.raw_lines, t.source_files, keep_corpus=keep_corpus)


def _records(spark: SparkSession, folder: str, keep_corpus: bool = False) -> DataFrame:
    t = tb.CorpusTables(spark, folder)
    return tb.scan_documents(t.doc_lines, t.source_files, keep_corpus=keep_corpus)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` as records ``doc_id, body``: line ends are spaces, null texts empty."""
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    return texts.select("doc_id", F.translate(F.coalesce("text", F.lit("")), "\r\n", "  ").alias("body"))


def _corpora(spark: SparkSession, folder: str) -> DataFrame:
    return tb.CorpusTables(spark, folder).corpora


# ---------------------------------------------------------------- scans

def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder)


def quarantined_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = tb.CorpusTables(spark, folder)
    return tb.quarantined_documents(t.doc_lines, t.source_files)


# ---------------------------------------------------------------- tokens and counts

def whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return counts.whitespace_tokens(_lines(spark, folder))


def word_initials(spark: SparkSession, folder: str) -> DataFrame:
    return counts.word_initials(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return counts.word_count(_lines(spark, folder))


def letter_count(spark: SparkSession, folder: str) -> DataFrame:
    return counts.letter_count(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return counts.top_words(counts.word_count(_lines(spark, folder)), k)


def word_count_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    per = counts.word_count_by(_lines(spark, folder, keep_corpus=True), "corpus_id")
    return tb.with_corpus_name(per, _corpora(spark, folder)).select("corpus", "word", "count")


def letter_count_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    per = counts.letter_count_by(_lines(spark, folder, keep_corpus=True), "corpus_id")
    return tb.with_corpus_name(per, _corpora(spark, folder)).select("corpus", "letter", "count")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.term_counts(_lines(spark, folder))


def term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    t = tb.CorpusTables(spark, folder)
    return bursts.term_bursts(tb.scan_lines(t.raw_lines, t.source_files, keep_written=True))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.corpus_summary(_lines(spark, folder, keep_corpus=True), _corpora(spark, folder))


# ---------------------------------------------------------------- co-occurrence

def line_terms(spark: SparkSession, folder: str) -> DataFrame:
    return co.line_terms(_lines(spark, folder))


def ordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return co.ordered_pairs(_lines(spark, folder))


def cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return co.cooccurrence_pairs(_lines(spark, folder))


def cooccurrence_pairs_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    per = co.cooccurrence_pairs(_lines(spark, folder, keep_corpus=True), ["corpus_id"])
    return tb.with_corpus_name(per, _corpora(spark, folder)).select("corpus", "w1", "w2", "cnt")


def cooccurrence_stripes(spark: SparkSession, folder: str) -> DataFrame:
    return co.cooccurrence_stripes(co.cooccurrence_pairs(_lines(spark, folder)), in_order=True)


def cooccurrence_from_stripes(spark: SparkSession, folder: str) -> DataFrame:
    return co.cooccurrence_from_stripes(co.partial_stripes(co.cooccurrence_pairs(_lines(spark, folder)), in_order=True))


def term_marginals(spark: SparkSession, folder: str) -> DataFrame:
    return co.term_marginals(_lines(spark, folder))


def relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return co.relative_frequency(_lines(spark, folder))


def relative_frequency_min_count(spark: SparkSession, folder: str, m: int = 20) -> DataFrame:
    return co.relative_frequency(_lines(spark, folder), min_count=m)


def relative_frequency_partitioned(spark: SparkSession, folder: str, num_partitions: int = 2) -> DataFrame:
    return co.relative_frequency_partitioned(_lines(spark, folder), num_partitions)


def relative_frequency_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    per = co.relative_frequency(_lines(spark, folder, keep_corpus=True), ["corpus_id"])
    return tb.with_corpus_name(per, _corpora(spark, folder)).select(
        "corpus", "w1", "w2", "cnt", "rel_freq")


def top_related_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    lines = _lines(spark, folder)
    return co.top_related_terms(co.cooccurrence_pairs(lines), co.term_marginals(lines), k)


def heaviest_lines(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return co.heaviest_lines(_lines(spark, folder), k)


# ---------------------------------------------------------------- TF-IDF

def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ti.document_terms(_records(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    return ti.corpus_size(_records(spark, folder))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ti.term_frequency(_records(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ti.document_frequency(_records(spark, folder))


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ti.inverse_document_frequency(_records(spark, folder))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return ti.tfidf(_records(spark, folder))


def tfidf_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    per = ti.tfidf(_records(spark, folder, keep_corpus=True), ["corpus_id"])
    return tb.with_corpus_name(per, _corpora(spark, folder)).select(
        "corpus", "term", "doc_id", "tf", "df", "weight")


def postings_lists(spark: SparkSession, folder: str) -> DataFrame:
    return ti.postings_lists(ti.tfidf(_records(spark, folder)))


def document_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ti.document_keywords(ti.tfidf(_records(spark, folder)), k)


def tfidf_search(spark: SparkSession, folder: str) -> DataFrame:
    requests = tb.CorpusTables(spark, folder).search_requests
    index = ti.tfidf(_records(spark, folder), wanted=search.searched_terms(requests))
    return search.tfidf_search(requests, index, rank_digits=9)


def search_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = tb.CorpusTables(spark, folder)
    index = ti.tfidf(_records(spark, folder), wanted=search.searched_terms(t.search_requests))
    results = search.tfidf_search(t.search_requests, index, rank_digits=9)
    quality = evaluation.search_quality(t.search_requests, results, spark.read.parquet(f"{folder}/qrels.parquet"))
    return evaluation.write_quality(quality, scratch_path(spark, "search_quality"))


def query_corrections(spark: SparkSession, folder: str) -> DataFrame:
    requests = tb.CorpusTables(spark, folder).search_requests
    return corrections.query_corrections(requests, ti.document_frequency(_records(spark, folder)))


def concordance(spark: SparkSession, folder: str, width: int = cc.DEFAULT_WIDTH) -> DataFrame:
    return cc.concordance(tb.CorpusTables(spark, folder).search_requests, _lines(spark, folder), width)


def near_duplicate_documents(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    return near_duplicates.near_duplicate_documents(ti.tfidf(_texts(spark, folder)), threshold)


def document_clusters(spark: SparkSession, folder: str, k: int = clusters.DEFAULT_CLUSTERS) -> DataFrame:
    return clusters.document_clusters(ti.tfidf(_texts(spark, folder)), k)


def recurring_phrases(spark: SparkSession, folder: str, min_docs: int = 10) -> DataFrame:
    return phrases.recurring_phrases(spark.read.parquet(f"{folder}/documents.parquet"), min_docs)


def corpus_keywords(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return keywords.corpus_keywords(_lines(spark, folder, keep_corpus=True), k)


# ---------------------------------------------------------------- layout

def order_by_key(spark: SparkSession, folder: str) -> DataFrame:
    letters = counts.letter_count(_lines(spark, folder))
    return layout.order_by_key(letters, ["letter"]).select("letter", "count", "seq")


def cluster_by_term(spark: SparkSession, folder: str, num_partitions: int = 4) -> DataFrame:
    index = ti.tfidf(_records(spark, folder)).select("term", "doc_id", "weight")
    return layout.cluster_by_term(index, "term", ["doc_id"], num_partitions).select(
        "term", "doc_id", "weight", F.col("part").cast("int"), F.col("seq").cast("bigint"))


# ---------------------------------------------------------------- planning statistics

def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    est = sketches.approx_vocabulary_size(_lines(spark, folder, keep_corpus=True))
    return tb.with_corpus_name(est, _corpora(spark, folder), kind="lines").select("corpus", "words_est")


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_pairs(_lines(spark, folder))


def approx_frequent_pairs(spark: SparkSession, folder: str, phi: float = 1e-5,
                          eps: float = 1e-6) -> DataFrame:
    return sketches.approx_frequent_pairs(_lines(spark, folder), phi, eps)


def approx_df_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_df_quantiles(_records(spark, folder))


# ---------------------------------------------------------------- sinks and whole programs
#
# These write into a new directory under the session's checkpoint folder and
# return what was written, read back.

def sink_key_value(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "sink_key_value")
    sinks.sink_key_value(counts.word_count(_lines(spark, folder)), ["word"], "count", out)
    return sinks.read_records(spark, out)


def sink_postings(spark: SparkSession, folder: str, num_files: int = 1) -> DataFrame:
    out = scratch_path(spark, "sink_postings")
    sinks.sink_postings(ti.tfidf(_records(spark, folder)), out, num_files)
    return sinks.read_records(spark, out)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "word_count_job")
    jobs.word_count_job(spark, folder, out)
    return jobs.read_key_value(spark, out, "word", "count", "bigint")


def letter_count_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "letter_count_job")
    jobs.letter_count_job(spark, folder, out)
    return jobs.read_key_value(spark, out, "letter", "count", "bigint")


def cooccurrence_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "cooccurrence_pairs_job")
    jobs.cooccurrence_pairs_job(spark, folder, out)
    return jobs.read_pair_value(spark, out, "cnt", "bigint")


def cooccurrence_stripes_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "cooccurrence_stripes_job")
    jobs.cooccurrence_stripes_job(spark, folder, out)
    return jobs.read_pair_value(spark, out, "cnt", "bigint")


def relative_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "relative_frequency_job")
    jobs.relative_frequency_job(spark, folder, out)
    return jobs.read_pair_value(spark, out, "rel_freq", "double")


def relative_frequency_partitioned_job(spark: SparkSession, folder: str, num_files: int = 2) -> DataFrame:
    out = scratch_path(spark, "relative_frequency_partitioned_job")
    jobs.relative_frequency_partitioned_job(spark, folder, out, num_files)
    return jobs.read_pair_value(spark, out, "rel_freq", "double")


def tfidf_index_job(spark: SparkSession, folder: str, num_files: int = 1) -> DataFrame:
    out = scratch_path(spark, "tfidf_index_job")
    jobs.tfidf_index_job(spark, folder, out, num_files)
    return jobs.read_postings(spark, out)


def document_similarity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return similarity.document_similarity(ti.tfidf(_records(spark, folder)), k)


def similar_terms(spark: SparkSession, folder: str, k: int = 10, min_lines: int = 20) -> DataFrame:
    return term_similarity.similar_terms(_lines(spark, folder), k, min_lines)


def pair_pmi(spark: SparkSession, folder: str) -> DataFrame:
    return co.pair_pmi(_lines(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = tb.CorpusTables(spark, folder)
    return counts.vocabulary_growth(tb.scan_lines(t.raw_lines, t.source_files, keep_first_batch=True), t.raw_lines)
