"""The corpus pipeline's stages on small made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, kept string, _words long, component_id long"


def texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
    return [" ".join(word() for _ in range(rng.randint(80, 200))) for _ in range(30)]


def documents(spark, rows):
    """Rows ``doc_id, text`` with null labels and extra columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, None, None, f"own {i}", i, -1) for i, t in rows], SCHEMA)


def test_bad_texts_go_and_columns_stay(spark):
    good = texts()
    docs = documents(spark, [*enumerate(good), (100, None), (101, ""), (102, "too short"), (103, "word " * 5000), (0, good[0])])
    kept = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.select("doc_id", "text", "kept", "_words").collect()) == \
        sorted((i, t, f"own {i}", i) for i, t in [*enumerate(good), (0, good[0])])


def test_one_of_each_group_stays(spark):
    good = texts()
    docs = documents(spark, [*enumerate(good), (50, good[3]), (51, good[3].upper()), (4, good[4]), (4, good[4]),
                             (5, "another text under a used id"), (60, None), (61, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted(
        [*enumerate(good), (5, "another text under a used id"), (60, "")])


@pytest.mark.parametrize("rows", [0, 30])
def test_all_stages(spark, scratch, rows):
    good = texts()[:rows]
    documents(spark, [*enumerate(good), *[(i + 100, t) for i, t in enumerate(good)]]).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(range(rows))
