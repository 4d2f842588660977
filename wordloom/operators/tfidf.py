"""TF-IDF weighted inverted index over the document corpus.

Records are ``file_id, line_no, doc_id, body`` rows as ``scan_documents``
gives them: one per line, and lines may share a doc_id.  Definitions:

* N: the number of records, empty bodies included.
* tf(term, doc_id): occurrences over all records with that doc_id.
* df(term): records containing the term (so a doc_id on two lines counts twice).
* weight = tf * log10(N / df): unsmoothed, not length-normalised; zero
  weights are kept.

Plan shape: tf and df are separate aggregates with map-side combining; df is
taken per record with ``array_distinct`` so no distinct aggregate is needed.
The df side of the tf/df join has one row per term; adaptive execution
broadcasts it when its measured size is small and otherwise splits a hot
term's partition of tf (skew join).  N is one row, joined on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small
from wordloom.functions.text import space_tokens


def document_terms(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per body term: keys, ``doc_id``, ``pos``, ``term`` (lowercased)."""
    keys = ["file_id", "line_no"] if keys is None else keys
    return (records.select(*keys, "doc_id", F.posexplode(space_tokens("body")).alias("pos", "term"))
            .withColumn("pos", F.col("pos").cast("bigint")))


def corpus_size(records: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``[group...,] n_docs``: number of records."""
    group_cols = group_cols or []
    if group_cols:
        return records.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_docs"))
    return records.agg(F.count(F.lit(1)).alias("n_docs"))


def _only(terms: DataFrame, wanted: DataFrame | None) -> DataFrame:
    return terms if wanted is None else terms.join(broadcast_if_small(wanted), "term", "left_semi")


def term_frequency(records: DataFrame, group_cols: list[str] | None = None,
                   wanted: DataFrame | None = None) -> DataFrame:
    """``[group...,] term, doc_id, tf``: occurrences merged per doc_id, of ``wanted`` terms if given."""
    group_cols = group_cols or []
    terms = records.select(*group_cols, "doc_id", F.explode(space_tokens("body")).alias("term"))
    return _only(terms, wanted).groupBy(*group_cols, "term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(records: DataFrame, group_cols: list[str] | None = None,
                       wanted: DataFrame | None = None) -> DataFrame:
    """``[group...,] term, df``: records whose body holds the term, for ``wanted`` terms if given."""
    group_cols = group_cols or []
    terms = records.select(*group_cols, F.explode(F.array_distinct(space_tokens("body"))).alias("term"))
    return _only(terms, wanted).groupBy(*group_cols, "term").agg(F.count(F.lit(1)).alias("df"))


def with_corpus_size(df: DataFrame, n_docs: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Attach ``n_docs`` (one row, or one row per group) to every row of ``df``."""
    if group_cols:
        return df.join(broadcast_if_small(n_docs), group_cols, "inner")
    # N is a single row: join on a constant key so it travels as a broadcast.
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(n_docs.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def idf_expr(n_col: str = "n_docs", df_col: str = "df"):
    """log10(N / df) as a double."""
    return F.log10(F.col(n_col).cast("double") / F.col(df_col).cast("double"))


def inverse_document_frequency(records: DataFrame, group_cols: list[str] | None = None,
                               wanted: DataFrame | None = None) -> DataFrame:
    """``[group...,] term, df, idf``."""
    group_cols = group_cols or []
    dfreq = document_frequency(records, group_cols, wanted)
    n_docs = corpus_size(records, group_cols)
    return with_corpus_size(dfreq, n_docs, group_cols).select(
        *group_cols, "term", "df", idf_expr().alias("idf"))


def tfidf(records: DataFrame, group_cols: list[str] | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """``[group...,] term, doc_id, tf, df, weight`` with weight = tf * log10(N / df).

    ``wanted`` (one column, ``term``) limits the index to those terms before
    anything is grouped; N still counts every record.
    """
    group_cols = group_cols or []
    tf = term_frequency(records, group_cols, wanted)
    idf = inverse_document_frequency(records, group_cols, wanted)
    joined = tf.join(idf, [*group_cols, "term"], "inner")
    return joined.select(*group_cols, "term", "doc_id", "tf", "df",
                         (F.col("tf").cast("double") * F.col("idf")).alias("weight"))


def postings_lists(index: DataFrame) -> DataFrame:
    """``term, df, postings``: postings as (doc_id, weight) structs by numeric doc_id."""
    postings = F.sort_array(F.collect_list(F.struct("doc_id", "weight")))
    return index.groupBy("term").agg(F.first("df").alias("df"), postings.alias("postings"))


def document_keywords(index: DataFrame, k: int = 10) -> DataFrame:
    """``doc_id, rank, term, weight``: the k highest-weighted terms of each doc_id."""
    w = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = index.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("doc_id", F.col("rank").cast("int"), "term", "weight")
