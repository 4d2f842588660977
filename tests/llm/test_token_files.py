"""Token ids: cached encoding, wavelet matrix shards, packing and sentence pieces."""

import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wordloom.llm import packing, pieces, wavelet
from wordloom.llm.token_encoding import TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_BPE, BYTE_BPE = f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.json"
PIECES = f"{FOLDER}/piece_bpe_32k.model"

# Texts made up for these tests: white space of all kinds, control strings, several scripts.
ODD = [None, "", " ", "   ", "a", " a ", "a  b", "a \n b\n\n  c \t\t d  ", "x  b   c", "\n \n", "é́ ΟΔΟΣ İ 漢字 🤖",
       "<|endoftext|> hi </s>", "a<|endoftext|>  b<|startoftext|>", "<|ENDOFTEXT|>", "it's we'll 12345\x1c!", "word " * 3000, "x" * 5000]


def odd_texts():
    random.seed(5)
    parts = [" ", " ", "\n", "\t", "a", "th", "ing", "é", "1", ",", "'", "s", "́", " ", "\x1c", "漢", "A", "🤖", "▁"]
    return ODD + ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(400)]


def documents(spark, texts):
    # Ids descend, so that order has to be made; the extra columns have names that operators use too.
    rows = [(len(texts) - i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(3)


def library_ids(tokenizer_file, texts, end_id, special_as_text=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    if special_as_text:
        tokenizer.encode_special_tokens = True
    return [e.ids + [end_id] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("tokenizer_file", [WORD_BPE, BYTE_BPE])
def test_units_encode_like_whole_texts(tokenizer_file, special_as_text):
    texts = odd_texts()
    for slice_bytes in (1 << 20, 300):
        found = [part.tolist() for _, ids, counts in TextEncoder(tokenizer_file, special_as_text).encode(pa.array(texts), slice_bytes)
                 for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert [x + [0] for x in found] == library_ids(tokenizer_file, texts, 0, special_as_text)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_against_plain_array(n):
    rng = np.random.default_rng(n)
    ids = rng.choice([0, 1, 7, 40_000, 65_535], n).astype("<u2")
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids, 16).to_bytes())
    assert matrix.decode().tolist() == ids.tolist()
    for value in (0, 7, 9, 40_000, 65_535, 1 << 20):
        assert matrix.rank(value) == int((ids == value).sum())
        if value < 1 << 16:
            assert matrix.positions(value).tolist() == np.flatnonzero(ids == value).tolist()
    for i in rng.integers(0, n, 20).tolist() if n else []:
        assert matrix.access(i) == ids[i]
        assert matrix.rank(int(ids[i]), i) == int((ids[:i] == ids[i]).sum())


def test_shards_round_trip(spark):
    texts = odd_texts()
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    wavelet.write_shards(documents(spark, texts), path, WORD_BPE, 2, shard_ids=500)
    rows = sorted(wavelet.read_documents(spark, path).collect())
    expected = library_ids(WORD_BPE, texts, 2)[::-1]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.doc_id for r in rows] == list(range(1, len(texts) + 1))
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    token = Counter(i for ids in expected for i in ids).most_common(3)[2][0]
    found = sorted(map(tuple, wavelet.token_occurrences(spark, path, token).collect()))
    assert found == [(d + 1, p) for d, ids in enumerate(expected) for p, i in enumerate(ids) if i == token]


def test_no_documents(spark):
    empty = documents(spark, ["a"]).where("false")
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    wavelet.write_shards(empty, path, WORD_BPE, 2)
    assert wavelet.read_documents(spark, path).count() == 0
    assert packing.pack(empty, BYTE_BPE, 0).count() == 0
    assert pieces.encoded(empty, PIECES).count() == 0


def test_fill_finds_the_closest_sum():
    rng = random.Random(1)
    for _ in range(300):
        counts = dict(Counter(rng.choices(range(1, 30), k=rng.randint(0, 7))))
        room = rng.randint(0, 60)
        sums = {0}
        for length, many in counts.items():
            sums = {s + length * n for s in sums for n in range(many + 1)}
        chosen = packing.fill(counts, room)
        assert all(chosen[k] <= counts[k] for k in chosen)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("pool", [16_384, 8])
def test_packing_places_every_id_once(spark, pool):
    texts = odd_texts() + ["one text of one length"] * 60
    expected = dict(enumerate(library_ids(BYTE_BPE, texts, 0)[::-1], 1))
    rows = packing.pack(documents(spark, texts), BYTE_BPE, 0, capacity=64, pool_pieces=pool).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        by_doc.setdefault(r.doc_id, []).append((r.start, ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {d: [i for _, ids in sorted(v) for i in ids] for d, v in by_doc.items()} == expected
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places[:-1]]]).tolist()
        assert sum(n for _, n in places) <= 64
    short = [s for s, p in by_sequence.items() if sum(n for _, n in p) < 64]
    assert len(short) <= 3  # at most one in each partition


def test_pieces_equal_the_models_own(spark):
    import sentencepiece

    texts = odd_texts()
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = {r.doc_id: r.ids for r in pieces.encoded(documents(spark, texts), PIECES).collect()}
    assert [found[len(texts) - i] for i in range(len(texts))] == model.encode([t or "" for t in texts])
    back = pieces.decoded(pieces.encoded(documents(spark, ["a  b", None]), PIECES), PIECES)
    assert sorted(map(tuple, back.collect())) == [(1, ""), (2, "a  b")]


def test_unigram_split_is_the_best_of_all():
    encoder = pieces.PieceEncoder(PIECES, unigram=True)

    def best(word):
        if not word:
            return 0.0
        return max(encoder._scores[encoder._pieces[word[:n]]] + best(word[n:])
                   for n in range(1, len(word) + 1) if word[:n] in encoder._pieces)

    words = ["▁the", "▁there", "▁therein", "▁a", "thing", "▁banana"]
    for word, found in encoder.split_words(words):
        assert "".join(found) == word
        assert sum(encoder._scores[encoder._pieces[p]] for p in found) == best(word)


def test_crc_of_ids_is_the_usual_one(spark):
    from pyspark.sql import functions as F

    row = packing.pack(documents(spark, ["hello"]), BYTE_BPE, 0).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(row.ids)
