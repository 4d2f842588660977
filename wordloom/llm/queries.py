"""The training-data operators applied to a folder of tables.

Each function takes ``(spark, folder)`` and returns one row per document,
piece, search result or conversation: digests and counts derived from what the
operator produced, so that results can be compared without storing the texts.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.plan import written
from wordloom.llm import (chat, conversation_repair, hard_negatives, license_scan, maxscore, packing, pieces, pseudonyms, quality,
                          simhash, token_counts, wavelet)
from wordloom.session import scratch_path

WORD_BPE_END, BYTE_BPE_END = 2, 0
# The key of the demonstration queries; real runs pass their own secret.
DEMONSTRATION_KEY = b"replace with a secret key"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_file() -> str:
    return _tokenizer("byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet matrix shards and read every document back."""
    path = scratch_path(spark, "token-shards")
    wavelet.write_shards(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), WORD_BPE_END)
    return wavelet.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``embeddings`` with each component x as ``floor(256 * x)``; rows with a null or non-finite one are left out."""
    x = lambda v: v.cast("double")
    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(x(v)) < float("inf")), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).withColumn(
        "embedding", F.transform("embedding", lambda v: F.floor(x(v) * 256).cast("bigint")))


def vector_search(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best inner products of each query vector (ids divisible by ``every``) with all others.

    Components become ``floor(256 * x)``; vectors with a null or non-finite one take no part.
    """
    vectors = integer_vectors(_table(spark, folder, "embeddings")).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("weights"))
    return maxscore.top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def warc_summary(records: DataFrame) -> DataFrame:
    """One row per derived record, with a digest in place of its text."""
    return records.select(F.col("id").alias("page_id"), "type", "record_id", "refers_to", "target_uri", "source_digest",
                          "digest_ok", "digest", F.length("block").alias("n_chars"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms of the same format."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, DEMONSTRATION_KEY)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases and license notices of each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    fixed phrases, ``labels`` of these and the notices.  ``score`` is the best
    coverage of any of them.
    """
    spans = license_scan.license_spans(_table(spark, folder, "documents"))
    names = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    phrase = lambda c: F.when(F.col("exact"), F.col(c))
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(phrase("first_word")).cast("bigint").alias("first_word"),
        F.max(phrase("first_word")).cast("bigint").alias("last_word"),
        names(phrase("label")).alias("base_labels"), names("label").alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss mask."""
    whole = conversations.select("conv_id", chat.training_text("segments").alias("text"), chat.loss_text("segments").alias("loss"))
    turns = whole.withColumn("turns", chat.parsed_turns("text"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    stats = quality.measured(docs, keep_text=False)
    return quality.judged(stats, quality.ordinary_documents(stats)).select(
        "doc_id", *[f"text_statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1,024 tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), byte_bpe_file(), BYTE_BPE_END, capacity=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them gives the text back.

    Decoding drops the mark put before the text, nothing else.
    """
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.with_round_trip(docs, model).select(
        "doc_id", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "restored")


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conversations``, its cheapest repair and a digest of the result.

    ``messages`` holds the rows to repair; conversations without any get zeros,
    an empty audit and the digest of nothing.
    """
    rows = conversation_repair.numbered_rows(messages)
    found = written(conversation_repair.assessed(rows), "assessed")
    digests = conversation_repair.digests(conversation_repair.repaired(rows, found)).withColumnRenamed("conv_id", "_id")
    wanted = conversations.select(F.col("conv_id").alias("_wanted")).distinct()
    joined = wanted.join(found, F.col("_wanted").eqNullSafe(F.col("conv_id")), "left") \
        .join(digests, F.col("_wanted").eqNullSafe(F.col("_id")), "left")
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
              for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("_wanted").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def text_token_counts(spark: SparkSession, folder: str, limit: int = 4_096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counts = token_counts.counted(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def mined_negatives(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """Hard negatives of each vector whose id is divisible by ``every``."""
    vectors = integer_vectors(embeddings).select("vec_id", "label", F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
