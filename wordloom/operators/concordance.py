"""Concordance: every place where a searched phrase stands in the line corpus, with its surroundings.

Each phrase is filed under the one of its terms that the corpus has fewest of
and the term beside it, and lines are met only where both stand so.  A row then carries no more of its line
than the longest phrase and the context can reach, so a very long line or a
phrase of common words costs no more than the places it really has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small, written
from wordloom.functions.text import term_tokens
from wordloom.operators.cooccurrence import LINE_KEYS

DEFAULT_WIDTH = 5


def filed_phrases(phrases: DataFrame, lines: DataFrame) -> DataFrame:
    """``words, term, offset``: each phrase's rarest term in ``lines`` and where it first stands in the phrase.

    Phrases with a term that no line has are left out.
    """
    spots = phrases.select("words", F.posexplode("words").alias("offset", "term"))
    wanted = broadcast_if_small(spots.select("term").distinct())
    counts = lines.select(F.explode(term_tokens("line")).alias("term")).join(wanted, "term", "left_semi") \
        .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest")
    return spots.join(counts, "term", "left").groupBy("words").agg(rarest).where("rarest.n > 0") \
        .select("words", "rarest.term", "rarest.offset")


def _beside(words: str, at: str) -> tuple[Column, Column]:
    """The terms after and before position ``at`` of an array; null past its ends."""
    return F.get(words, F.col(at) + 1), F.get(words, F.col(at) - 1)


def concordance(requests: DataFrame, lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``phrase, file_id, line_no, sub_no, pos, before, after``: a row for each distinct phrase and place.

    A phrase is the terms of a query in order; ``pos`` is its first term's
    position.  ``before`` and ``after`` hold up to ``width`` terms on either
    side.  Overlapping places all count; queries without terms have none.
    """
    if width < 0:
        raise ValueError("the width must not be negative")
    phrases = written(requests.select(term_tokens("query").alias("words")).where(F.size("words") > 0).distinct(), "phrases")
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 1
    after, before = _beside("words", "offset")
    # Where the neighbour stands: 1 after the term, -1 before it, 0 for phrases of one term.
    side = F.when(after.isNotNull(), 1).when(before.isNotNull(), -1).otherwise(0)
    filed = written(filed_phrases(phrases, lines).withColumns(
        {"side": side, "neighbour": F.coalesce(after, before, F.lit(""))}), "filed_phrases")
    reach = longest - 1 + width
    occurrences = lines.select(*LINE_KEYS, term_tokens("line").alias("terms")).select(
        *LINE_KEYS, "terms", F.posexplode("terms").alias("at", "term"))
    first = F.greatest(F.col("at") - reach, F.lit(0))
    after, before = _beside("terms", "at")
    beside = F.array(*[F.struct(F.lit(n).alias("side"), term.alias("neighbour")) for n, term in ((0, F.lit("")), (1, after), (-1, before))])
    near = occurrences.join(broadcast_if_small(filed.select("term").distinct()), "term", "left_semi").select(
        *LINE_KEYS, "at", "term", first.alias("first"), F.slice("terms", first + 1, F.lit(2 * reach + 1)).alias("near"), F.inline(beside)).where(F.col("neighbour").isNotNull())
    # Where the phrase would start in its line and in what is carried of it.
    found = near.join(broadcast_if_small(filed), ["term", "side", "neighbour"]).withColumn("pos", F.col("at") - F.col("offset")).where("pos >= 0") \
        .withColumn("start", F.greatest(F.col("pos") - F.col("first"), F.lit(0)))
    context = F.least("start", F.lit(width))
    return found.where(F.slice("near", F.col("start") + 1, F.size("words")) == F.col("words")).select(
        F.array_join("words", " ").alias("phrase"), *LINE_KEYS, F.col("pos").cast("bigint"),
        F.array_join(F.slice("near", F.col("start") - context + 1, context), " ").alias("before"),
        F.array_join(F.slice("near", F.col("start") + F.size("words") + 1, F.lit(width)), " ").alias("after"))
