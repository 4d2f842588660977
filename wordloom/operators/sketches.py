"""Planning statistics: vocabulary and pair-volume estimates, heavy pairs, df quantiles.

These size the exact jobs before they run.  Estimates come from Spark's
mergeable aggregates (HyperLogLog++ for distinct counts, the Greenwald-Khanna
style summary behind ``percentile_approx``), so partial states combine on the
map side and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import pair_count, term_tokens, ws_tokens
from wordloom.operators.cooccurrence import cooccurrence_pairs
from wordloom.operators.tfidf import document_frequency

# Relative standard deviation asked of HyperLogLog++; 3 sigma stays inside 3%.
DISTINCT_RSD = 0.008

DF_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_vocabulary_size(lines: DataFrame, group_col: str = "corpus_id") -> DataFrame:
    """``group, words_est``: estimated distinct case-sensitive tokens per group."""
    words = lines.select(group_col, F.explode(ws_tokens("line")).alias("word"))
    return words.groupBy(group_col).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("words_est"))


def approx_distinct_pairs(lines: DataFrame) -> DataFrame:
    """``n_pairs, distinct_est``: exact pair volume, estimated distinct pairs.

    Summing the counts of all pairs gives the exact volume, and a 64-bit hash
    of each different pair feeds the distinct estimate.
    """
    return cooccurrence_pairs(lines).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.approx_count_distinct(F.xxhash64("w1", "w2"), DISTINCT_RSD).cast("double").alias("distinct_est"))


def total_pairs(lines: DataFrame) -> DataFrame:
    """One row ``n_pairs``: sum of n(n-1)/2 over lines, in closed form."""
    return lines.select(pair_count(F.size(term_tokens("line"))).alias("p")) \
        .agg(F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("n_pairs"))


def approx_frequent_pairs(lines: DataFrame, phi: float = 1e-5, eps: float = 1e-6) -> DataFrame:
    """``w1, w2, cnt_est``: every pair making up at least ``phi`` of all pairs.

    Counts are exact, which meets the ``eps`` bound trivially: every pair is
    counted without being shuffled, and the light ones are dropped in place.
    """
    threshold = phi * total_pairs(lines).collect()[0][0]
    counts = cooccurrence_pairs(lines).where(F.col("cnt") >= F.lit(threshold))
    return counts.select("w1", "w2", F.col("cnt").alias("cnt_est"))


def approx_df_quantiles(records: DataFrame, quantiles=DF_QUANTILES, accuracy: int = 20000) -> DataFrame:
    """``p, df_at``: a real df value at each rank quantile of the vocabulary.

    ``percentile_approx`` returns values present in the data with rank error
    at most T / accuracy.
    """
    dfreq = document_frequency(records)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    at = dfreq.agg(F.percentile_approx("df", qs, accuracy).alias("v"))
    return at.select(F.posexplode("v").alias("i", "df_at")).select(
        F.element_at(qs, F.col("i") + 1).alias("p"), F.col("df_at").cast("bigint"))
