"""Corrections of searched terms that no document contains.

Two terms are at most two edits apart only if they have something in common
that can be joined on, so no term is compared with the whole vocabulary:

* Short terms: removing up to two characters from each leaves the same string.
* Long terms: cut into three parts, at least one part of the indexed term
  stands unchanged in the other, at most two places from where it was.

The edit distance of the terms that meet is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import written
from wordloom.operators.search import query_terms

MAX_DISTANCE = 2
# Up to this many characters, indexed terms are met over what deletions leave.
SHORT_TERM = 12
_PARTS = MAX_DISTANCE + 1


def left_by_deletions(term: str) -> Column:
    """What is left of ``term`` after removing none, one or two of its characters."""
    t, n = F.col(term), F.char_length(F.col(term))
    removed = lambda i, j: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, j - i - 1), F.substring(t, j + 1, n))
    pairs = F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(F.sequence(i, n), lambda j: removed(i, j)))
    return F.array_distinct(F.array_append(F.flatten(pairs), t))


def _part(text: Column, length: Column, part: Column, shift: Column | int = 0) -> Column:
    """Part ``part`` of a term of ``length`` characters, read from ``text`` shifted by ``shift``; null outside it."""
    start = F.floor(part * length / _PARTS) + 1
    size = F.floor((part + 1) * length / _PARTS) + 1 - start
    inside = (start + shift >= 1) & (start + shift + size - 1 <= F.char_length(text))
    return F.when(inside, F.struct(length.cast("int").alias("length"), part.cast("int").alias("part"),
                                   F.substring(text, (start + shift).cast("int"), size.cast("int")).alias("text")))


def own_parts(term: str) -> Column:
    """The parts of an indexed term."""
    return F.transform(F.sequence(F.lit(0), F.lit(_PARTS - 1)), lambda part: _part(F.col(term), F.char_length(F.col(term)), part))


def possible_parts(term: str) -> Column:
    """All parts that indexed terms within two edits of ``term`` may share with it."""
    near = F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))
    t, n = F.col(term), F.char_length(F.col(term))
    parts = F.transform(near, lambda longer: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(_PARTS - 1)),
        lambda part: F.transform(near, lambda shift: _part(t, n + longer, part, shift)))))
    return F.array_distinct(F.array_compact(F.flatten(parts)))


def query_corrections(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term, n_requests, suggestion, distance, df`` for each searched term not in ``vocabulary``.

    ``vocabulary`` has ``term, df``.  The suggestion is the closest indexed
    term within two insertions, deletions or substitutions of a character;
    ties go to the higher df, then to the first term.  Terms without one stay,
    with nulls.
    """
    vocabulary = written(vocabulary.select("term", "df"), "vocabulary")
    searched = requests.select("request_id", F.explode(query_terms("query")).alias("term")) \
        .groupBy("term").agg(F.count_distinct("request_id").alias("n_requests"))
    unknown = written(searched.join(vocabulary, "term", "left_anti"), "unknown_terms")
    indexed, length = vocabulary.select(F.col("term").alias("suggestion"), "df"), F.char_length("suggestion")
    by_deletions = unknown.where(F.char_length("term") <= SHORT_TERM + MAX_DISTANCE) \
        .select("term", F.explode(left_by_deletions("term")).alias("key")) \
        .join(indexed.where(length <= SHORT_TERM).select("*", F.explode(left_by_deletions("suggestion")).alias("key")), "key")
    by_parts = unknown.where(F.char_length("term") > SHORT_TERM - MAX_DISTANCE) \
        .select("term", F.explode(possible_parts("term")).alias("key")) \
        .join(indexed.where(length > SHORT_TERM).select("*", F.explode(own_parts("suggestion")).alias("key")), "key")
    columns = ["term", "suggestion", "df"]
    near = by_deletions.select(columns).unionByName(by_parts.select(columns)) \
        .withColumn("distance", F.levenshtein("term", "suggestion", MAX_DISTANCE)).where(F.col("distance") >= 0)
    best = near.groupBy("term").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    return unknown.join(best, "term", "left").select(
        "term", "n_requests", "best.suggestion", F.col("best.distance").cast("int").alias("distance"),
        (-F.col("best.rarity")).alias("df"))
