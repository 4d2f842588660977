"""Per-corpus sizing summary for planning the counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small
from wordloom.functions.text import pair_count, term_tokens, ws_tokens


def corpus_summary(lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """``corpus, n_files, n_lines, n_tokens, n_words, n_pairs, max_terms``.

    ``lines`` carries ``corpus_id``.  Every corpus of kind ``lines`` appears,
    with zeros when it has no lines.  Line statistics are one aggregate;
    distinct words per corpus are a grouped count over (corpus, word).
    """
    per_line = lines.select(
        "corpus_id", "file_id",
        F.size(ws_tokens("line")).cast("bigint").alias("n_tok"),
        F.size(term_tokens("line")).cast("bigint").alias("n_terms"))
    stats = per_line.groupBy("corpus_id").agg(
        F.countDistinct("file_id").cast("bigint").alias("n_files"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.sum(pair_count("n_terms")).cast("bigint").alias("n_pairs"),
        F.max("n_terms").cast("bigint").alias("max_terms"))
    words = (lines.select("corpus_id", F.explode(ws_tokens("line")).alias("word"))
             .groupBy("corpus_id", "word").agg(F.lit(1).alias("_one"))
             .groupBy("corpus_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_words")))
    names = broadcast_if_small(corpora.where(F.col("kind") == "lines")
                               .select("corpus_id", F.col("name").alias("corpus")))
    out = names.join(stats, "corpus_id", "left").join(words, "corpus_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "corpus",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("n_files", "n_lines", "n_tokens", "n_words", "n_pairs", "max_terms")])
