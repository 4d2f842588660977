"""Token counts against the library itself."""

import os

import pyarrow as pa
import pytest
import sentencepiece

from wordloom.llm import token_counts

# Texts made up for the test.
TEXTS = ["", None, " ", "  ", "a", " a", "a ", "  a  b   c ", "▁a▁▁b", "<s> hi </s> <unk>", "x\0y", "\n\n  x\n y\r\n", "​", "日本語" * 50,
         "a\xa0b", "🎉 🎉🎉", "     " * 40 + "x", "\t tab", "İ ²., _, __.", "the end. The end, THE END! (the) 'the'", "word " * 30_000, "z" * 20_000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(i, t, -1, "x") for i, t in enumerate(TEXTS)] + [(1, "again", -1, "x"), (None, "no id", -1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, unit string")
    found = sorted(map(tuple, token_counts.counted(docs, model_file).collect()), key=str)
    assert found == sorted(((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in rows), key=str)
    assert token_counts.counted(docs.where("false"), model_file).count() == 0


def test_a_full_store_of_words_changes_nothing(model_file, monkeypatch):
    counter = token_counts.TokenCounter(model_file)
    expected = counter.count(pa.array(TEXTS)).tolist()
    monkeypatch.setattr(token_counts, "MAX_CACHED_WORDS", 3)
    monkeypatch.setattr(token_counts, "MAX_SLICE_BYTES", 16)
    assert token_counts.TokenCounter(model_file).count(pa.array(TEXTS)).tolist() == expected


def test_models_whose_pieces_reach_over_spaces_encode_whole_texts(model_file):
    counter = token_counts.TokenCounter(model_file)
    expected = counter.count(pa.array(TEXTS)).tolist()
    counter._by_word = False
    assert counter.count(pa.array(TEXTS)).tolist() == expected
