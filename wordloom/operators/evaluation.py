"""How well a ranking serves logged searches, by assessors' grades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wordloom.operators.search import DEFAULT_TOP_K


def _discounted(gain, rank):
    return F.sum(gain / F.log2(rank.cast("double") + 1))


def search_quality(requests: DataFrame, results: DataFrame, grades: DataFrame) -> DataFrame:
    """``request_id, n_results, n_judged, reciprocal_rank, ndcg`` of each graded request.

    ``results`` has ``request_id, rank, doc_id``; ``grades`` has ``request_id,
    doc_id, grade``, repeats allowed, null grades ignored.  A document's gain
    is its grade, 0 if ungraded or negative.  The best possible gain comes from
    the request's graded documents, best first, cut at its ``top_k`` (null:
    10); ``ndcg`` is null where that is 0.  Requests without results stay in,
    with zeros.
    """
    top_k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K)).alias("top_k")
    graded = grades.where(F.col("grade").isNotNull()).dropDuplicates(["request_id", "doc_id"]) \
        .select("request_id", "doc_id", "grade").join(requests.select("request_id", top_k), "request_id")
    best_first = Window.partitionBy("request_id").orderBy(F.col("grade").desc(), F.col("doc_id").asc())
    gain = F.greatest(F.coalesce("grade", F.lit(0)), F.lit(0)).cast("double")
    ideal = graded.withColumn("place", F.row_number().over(best_first)).groupBy("request_id").agg(
        F.coalesce(_discounted(F.when(F.col("place") <= F.col("top_k"), gain), F.col("place")), F.lit(0.0)).alias("ideal"))

    found = results.join(graded.select("request_id", "doc_id", "grade"), ["request_id", "doc_id"], "left") \
        .groupBy("request_id").agg(
            F.count(F.lit(1)).alias("n_results"), F.count("grade").alias("n_judged"),
            F.min(F.when(F.col("grade") >= 1, F.col("rank"))).alias("first"), _discounted(gain, F.col("rank")).alias("dcg"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return ideal.join(found, "request_id", "left").select(
        "request_id", zero("n_results"), zero("n_judged"),
        F.coalesce(1.0 / F.col("first"), F.lit(0.0)).alias("reciprocal_rank"),
        F.when(F.col("ideal") > 0, F.coalesce("dcg", F.lit(0.0)) / F.col("ideal")).alias("ndcg"))


def quality_means(quality: DataFrame) -> DataFrame:
    """One row: the means of ``reciprocal_rank`` and of the non-null ``ndcg``."""
    return quality.agg(F.avg("reciprocal_rank").alias("mean_reciprocal_rank"), F.avg("ndcg").alias("mean_ndcg"))


def write_quality(quality: DataFrame, path: str) -> DataFrame:
    """Store ``quality`` in a new folder as tables ``requests`` and ``means``; return the first, read back."""
    quality.write.parquet(f"{path}/requests")
    stored = quality.sparkSession.read.parquet(f"{path}/requests")
    quality_means(stored).write.parquet(f"{path}/means")
    return stored
