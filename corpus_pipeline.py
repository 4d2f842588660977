"""From raw documents to packed training sequences, in four stages.

Every stage works on all that its predecessor kept.  The first three return the
columns of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small, written
from wordloom.llm import packing, pseudonyms, quality, simhash
from wordloom.llm.queries import BYTE_BPE_END, DEMONSTRATION_KEY, byte_bpe_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, those without text included."""
    # Kept apart as one value, columns can't clash with those that the rules add.
    rows = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("document"))
    stats = quality.measured(rows, keep_text=False)
    return quality.judged(stats, quality.ordinary_documents(stats)).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near-duplicates.

    Repeated rows of a kept document become one; other texts under its id stay.
    """
    found = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    ids = found.groupBy("doc_id").agg(F.max(F.expr("doc_id = component_id")).alias("first"), F.count("*").alias("n"))
    marked = written(ids.where("not first or n > 1"), "marked_ids")
    kept = docs.join(broadcast_if_small(marked.where("not first").select("doc_id")), "doc_id", "left_anti").select(docs.columns)
    repeated = marked.where("first").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    replaced = pseudonyms.with_pseudonyms(docs, DEMONSTRATION_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else replaced


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of at most 1,024 tokens."""
    return packing.pack(docs, byte_bpe_file(), BYTE_BPE_END, capacity=1024)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
