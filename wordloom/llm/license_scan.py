"""License notices found by diagonal voting.

Every pair of neighbouring words in a text is looked up in a table of the
notices' word pairs.  A hit votes for the diagonal ``text position - notice
position``: a notice copied word for word puts all its votes on one diagonal,
and one with words added or left out spreads them over neighbouring diagonals,
which are merged.  A span stands if it covers enough of its notice, holds the
words that tell the notice from its kin, and no better span covers most of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.plan import broadcast_if_small

# Ends each text's pairs and matches no notice, so texts without hits stay in the result.
NO_GRAM = 0
# Diagonals this close belong to one copy of a notice; a span needs this share of the notice's pairs.
MAX_SHIFT = 3
MIN_COVERAGE = 0.6

# Short phrases that count wherever their words stand in a row: phrase, label.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

# Ways to name a version of the GNU General Public License, and the words in which the version stands.
_GPL_FORMS = [
    ("licensed under the gnu general public license version {0}", "version {0}"),
    ("licensed under the gnu general public license v{0}", "v{0}"),
    ("licensed under the gnu general public license v {0}", "v {0}"),
    ("licensed under the gnu general public license {0} 0", "license {0}"),
    ("licensed under version {0} of the gnu general public license", "version {0}"),
    ("under the terms of the gnu general public license as published by the free software foundation either "
     "version {0} of the license", "version {0}"),
]
_CC_TERMS = {"nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
_CC_LICENSES = [(), ("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")]

# Identifiers that follow "SPDX-License-Identifier:", with their labels.
_SPDX = {
    "apache 2 0": "apache-2.0", "mit": "mit", "isc": "isc", "mpl 2 0": "mpl-2.0", "unlicense": "unlicense",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0",
    "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "agpl 3 0": "agpl-3.0",
    **{" ".join(["cc by", *terms, "4 0"]): "-".join(["cc-by", *terms]) for terms in _CC_LICENSES},
}


def _spdx_notice(identifier: str, label: str) -> tuple[str, ...]:
    """The identifier's line as a notice that needs every pair of its words."""
    words = ["identifier", *identifier.split()]
    return f"spdx license identifier {identifier}", label, *map(" ".join, zip(words, words[1:]))


# Notices of common licenses, as they stand in licensed works: text, label, then the words (one or two
# neighbours each) without which a text speaks of another license.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0", "apache", "2"),
    ("apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use reproduction "
     "and distribution", "apache-2.0", "apache license", "version 2"),
    ("released under the mit license", "mit", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    *[(form.format(n), f"gpl-{n}.0", "gnu general", version.format(n)) for n in (2, 3) for form, version in _GPL_FORMS],
    ("licensed under the gnu lesser general public license", "lgpl", "lesser"),
    ("licensed under the gnu affero general public license version 3", "agpl-3.0", "affero", "version 3"),
    ("under the terms of the gnu affero general public license as published by the free software foundation either "
     "version 3 of the license", "agpl-3.0", "affero", "version 3"),
    *[(" ".join(["licensed under cc by", *terms, "4 0"]), "-".join(["cc-by", *terms]), *terms) for terms in _CC_LICENSES],
    *[(" ".join(["licensed under a creative commons attribution", *names, "4 0 international license"]),
       "-".join(["cc-by", *terms]), "attribution", *names)
      for terms in _CC_LICENSES for names in [[_CC_TERMS[t] for t in terms]]],
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0", "mozilla", "2"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    *[_spdx_notice(identifier, label) for identifier, label in _SPDX.items()],
]

# Words are runs of digits, letters and characters beyond ASCII; A-Z are lower-cased.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                  for c in range(256))
_SLICE_BYTES = 24 << 20


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and the number of words of each text."""
    import xxhash

    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, pa.py_buffer(bytes(data or b"").translate(_TO_WORDS))],
                                  offset=texts.offset)
    parts = pc.split_pattern(plain, " ")
    coded = parts.flatten().dictionary_encode()
    table = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    index = coded.indices.to_numpy()
    is_word = filled[index] if len(index) else np.zeros(0, bool)
    bounds = np.concatenate([[0], np.cumsum(is_word)])[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
    return table[index[is_word]], np.diff(bounds)


def gram_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with its right neighbour."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + (words[1:] ^ words[1:] >> np.uint64(29))


def text_grams(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, grams``: the hashes of all neighbouring word pairs, then ``NO_GRAM``."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            row = 0
            while row < len(texts):
                stop = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + _SLICE_BYTES, "right")))
                words, counts = word_hashes(texts.slice(row, stop - row))
                ends = np.cumsum(counts)
                inner = np.ones(max(len(words) - 1, 0), bool)
                inner[ends[(ends > 0) & (ends < len(words))] - 1] = False  # no pair across texts
                sizes_here = np.cumsum(np.maximum(counts - 1, 0))
                grams = np.insert(gram_hashes(words)[inner].view(np.int64), sizes_here, NO_GRAM)
                offsets = np.concatenate([[0], sizes_here + np.arange(1, len(counts) + 1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, stop - row), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams))],
                    names=["doc_id", "n_words", "grams"])
                row = stop

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        hashed, "doc_id bigint, n_words bigint, grams array<bigint>")


def template_grams(spark, templates: list[str]) -> DataFrame:
    """``gram, hits``: for each word pair, the ``template, place`` where it stands."""
    rows: dict[int, list[tuple[int, int]]] = {}
    for number, text in enumerate(templates):
        words, _ = word_hashes(pa.array([text]))
        for place, gram in enumerate(gram_hashes(words).view(np.int64).tolist()):
            rows.setdefault(gram, []).append((number, place))
    return spark.createDataFrame(list(rows.items()), "gram bigint, hits array<struct<template:int,place:int>>")


def _places(text: str, needed: str) -> list[int]:
    """Places of the word pairs of ``text`` that hold ``needed``, one word or two neighbours."""
    words = text.split()
    return [i for i, pair in enumerate(zip(words, words[1:])) if f" {needed} " in f" {' '.join(pair)} "]


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, ...]] | None = None, max_shift: int = MAX_SHIFT,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Spans of phrases and notices in ``doc_id, text``.

    One row per span: ``doc_id, n_words, label, exact`` (a phrase), ``first_word,
    last_word`` (starts of its first and last matched pair, words from 0) and
    ``coverage``, the share of its different word pairs that were found.  Of
    notices that claim the same words, the best covered stands, or several if
    they are equal.  Every document has one more row, with a null label; null
    text has no words.  Rows that share a ``doc_id`` count as one document.
    """
    templates = [(t, label, True, []) for t, label in (PHRASES if phrases is None else phrases)] + \
        [(t, label, False, [_places(t, n) for n in needed]) for t, label, *needed in (NOTICES if notices is None else notices)]
    spark = docs.sparkSession
    facts = spark.createDataFrame(
        [(i, label, exact, len(t.split()) - 1, needed) for i, (t, label, exact, needed) in enumerate(templates)],
        "template int, label string, exact boolean, size int, needed array<array<int>>")
    placed = text_grams(docs).select("doc_id", "n_words", F.posexplode("grams").alias("word", "gram"))
    hits = placed.join(broadcast_if_small(template_grams(spark, [t for t, *_ in templates])), "gram", "left") \
        .where(F.col("hits").isNotNull() | (F.col("gram") == NO_GRAM)) \
        .select("doc_id", "n_words", "word", F.explode_outer("hits").alias("hit")) \
        .select("doc_id", "n_words", F.when(F.col("hit").isNotNull(), F.col("word")).alias("word"), "hit.template", "hit.place",
                (F.col("word") - F.col("hit.place")).alias("diagonal"))
    votes = hits.groupBy("doc_id", "n_words", "template", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("word").alias("first_word"), F.max("word").alias("last_word"))
    votes = votes.join(F.broadcast(facts), "template", "left")  # one row per template given

    # Neighbouring diagonals of one notice, close together in the text, are one copy.
    order = Window.partitionBy("doc_id", "template").orderBy("first_word", "diagonal")
    apart = (F.col("exact") | F.lag("diagonal").over(order).isNull()
             | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > max_shift)
             | (F.col("first_word") > F.lag("last_word").over(order) + max_shift + 1))
    copies = votes.withColumn("copy", F.sum(F.when(apart, 1).otherwise(0)).over(order)) \
        .groupBy("doc_id", "n_words", "template", "copy", "label", "exact", "size", "needed") \
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
             F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")) \
        .withColumn("coverage", F.when(F.col("template").isNotNull(), F.size("places") / F.col("size")))
    told_apart = F.forall("needed", lambda places: F.arrays_overlap(places, F.col("places")))
    stands = F.when(F.col("exact"), F.col("coverage") == 1).otherwise((F.col("coverage") >= min_coverage) & told_apart)
    spans = copies.where(F.col("template").isNull() | stands)

    # Each word goes to the best notice over it; a notice needs half of its own.
    claimed = spans.withColumn("word", F.explode_outer(F.when(~F.col("exact"), F.sequence("first_word", "last_word"))))
    best = F.max("coverage").over(Window.partitionBy("doc_id", "n_words", "word"))
    won = claimed.withColumn("won", F.when(F.col("word").isNull() | (F.col("coverage") == best), 1.0).otherwise(0.0))
    return won.groupBy("doc_id", "n_words", "template", "copy", "label", "exact", "first_word", "last_word", "coverage") \
        .agg(F.avg("won").alias("won")).where("won >= 0.5") \
        .select("doc_id", "n_words", "label", "exact", "first_word", "last_word", "coverage")
