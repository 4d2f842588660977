"""Near-duplicate documents by SimHash fingerprints.

Each text gets 64 bits, every one the majority vote of its word shingles'
hashes.  By the pigeonhole principle, two fingerprints that differ in at most
``d`` bits agree in whole blocks when the 64 bits are cut into more than ``d``
blocks, so a join on block values finds every close pair and the Hamming
distance settles it.

Only distinct fingerprints are joined; copies follow theirs.  A block value
shared by very many fingerprints isn't joined with itself: its members meet at
midpoints instead.  Fingerprints within ``d`` bits have a common midpoint
within ``d - d//2`` bits of both, and any two at one midpoint can be at most
``2 * (d - d//2)`` apart, so work there grows with the group, not its square.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import written
from wordloom.llm.components import components

BITS = 64
HASH_SEED = 42
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles hashed at a time, which bounds the bit table of a very long text.
_CHUNK = 1 << 16
# A block value with more fingerprints than this is resolved by midpoints.
CROWDED = 4_096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text; 0 if it has no word.

    A-Z are lower-cased; words are runs without ASCII white space.  Shingles
    are ``shingle_words`` words joined by one space, repeats included; a
    shorter text is one shingle.  A bit is set if more than half the XXH64
    values (seed 42) have it.
    """
    import xxhash

    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _CHUNK):
        to = min(at + _CHUNK, count)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:to].tolist(), ends[at + width - 1:to + width - 1].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a bigint) of ``doc_id, text``."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> BITS - 1 else bits


def block_masks(max_distance: int, spare: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` agree under at least one.

    The bits are cut into ``max_distance + spare`` blocks; each mask keeps ``spare`` of them.
    """
    n = max_distance + spare
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [_signed(sum(chosen)) for chosen in itertools.combinations(blocks, spare)]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_links(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct values in ``fingerprint``.  Pairs outside crowded
    block values come out as they are; within one, members are linked through
    a shared midpoint's smallest member.
    """
    # More kept blocks make rarer keys at the cost of more of them.
    n = prints.count()
    spare = next((s for s in range(2, 5) if n >> BITS * s // (max_distance + s) < 8), 4)
    masks = block_masks(max_distance, spare)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("block", "mask")) \
        .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    full = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
    full = written(full.select("block", "value"), "crowded")
    if full.isEmpty():
        calm = keyed
    else:
        calm = keyed.join(full, ["block", "value"], "left_anti")
    left = calm.select("block", "value", F.col("fingerprint").alias("a"))
    right = calm.select("block", "value", F.col("fingerprint").alias("b"))
    links = left.join(right, ["block", "value"]).where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_distance)) \
        .select("a", "b")
    if full.isEmpty():
        return links
    return links.unionByName(_midpoint_links(keyed.join(full, ["block", "value"], "left_semi"), max_distance))


def _midpoint_links(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Links within block values, by the fingerprints reached with half the distance.

    Members that differ in an odd number of bits meet where one side flips one
    bit more; sides are kept apart so that no pair beyond ``max_distance`` meets.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = np.array([_signed(sum(1 << i for i in chosen)) for size in range(far + 1)
                      for chosen in itertools.combinations(range(BITS), size)])
    members = keyed.withColumn("flip", F.explode(F.lit(flips))).where(F.col("flip").bitwiseAND(F.col("mask")) == 0) \
        .select("block", (F.bit_count("flip") <= near).alias("near"), "fingerprint",
                F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    centre = members.where("near").groupBy("block", "middle").agg(F.min("fingerprint").alias("b"))
    return members.join(centre, ["block", "middle"]).where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    crowded: int = CROWDED) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint 0 and are linked like any other; a
    null ``doc_id`` is returned with its fingerprint's component.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    linked = components(close_links(distinct.select("fingerprint"), max_distance, crowded))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    table = written(grouped.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(table, "fingerprint").select("doc_id", "fingerprint", "component_id")
