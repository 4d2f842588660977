"""Terms that set one line corpus apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small
from wordloom.functions.text import term_tokens


def corpus_keywords(lines: DataFrame, k: int = 100) -> DataFrame:
    """``corpus_id, rank, term, count, other_count, keyness``: the k most telling terms per corpus.

    Keyness is the log-likelihood ratio of a term's occurrences in the corpus
    against all others; only terms relatively more frequent in the corpus
    take part.  Ranked by keyness rounded to 6 decimals, ties by term.
    ``lines`` carries ``corpus_id``.  With a single corpus there is nothing to
    compare and no row.

    Occurrences are counted once per corpus and term; a term's window then
    holds one row per corpus, and the rank is limited before its shuffle.
    """
    occurrences = lines.select("corpus_id", F.explode(term_tokens("line")).alias("term")) \
        .groupBy("corpus_id", "term").agg(F.count(F.lit(1)).alias("count"))
    sizes = occurrences.groupBy("corpus_id").agg(F.sum("count").alias("_c"))
    total = sizes.agg(F.sum("_c").alias("_all")).withColumn("_one", F.lit(1))
    sizes = sizes.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")  # the total is one row

    rows = occurrences.withColumn("other_count", F.sum("count").over(Window.partitionBy("term")) - F.col("count"))
    rows = rows.join(broadcast_if_small(sizes), "corpus_id")
    a, b, c = (F.col(x).cast("double") for x in ("count", "other_count", "_c"))
    both = F.col("_all").cast("double")
    d = both - c
    rows = rows.where((d > 0) & (a * d > b * c))
    rest = F.when(b > 0, b * F.log(b * both / (d * (a + b)))).otherwise(0.0)
    rows = rows.withColumn("keyness", 2 * (a * F.log(a * both / (c * (a + b))) + rest))
    order = Window.partitionBy("corpus_id").orderBy(F.round("keyness", 6).desc(), F.col("term").asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("corpus_id", "rank", "term", "count", "other_count", "keyness")
