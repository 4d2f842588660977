"""Plan properties the jobs rely on at scale, read from Spark's own plan output."""

import contextlib
import io
import os

import pytest

from wordloom.operators import cooccurrence as co
from wordloom.plans import reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_line_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(reports.word_count(spark, folder))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in text
    assert "written_at" not in text and "byte_offset" not in text
    assert "IsNotNull(line)" in text


def test_pair_counts_combine_before_the_shuffle(spark, folder):
    text = plan_text(reports.cooccurrence_pairs(spark, folder))
    tree = text.split("\n\n")[0]
    # pairs are counted above every exchange: neither they nor partial counts cross one
    assert "partial_count" not in text and "hashpartitioning(w1" not in text
    assert tree.count("Aggregate") >= 2 and 0 < tree.index("MapInArrow") < tree.index("Exchange")


def test_dedup_shuffle_is_shared_by_pairs_and_marginals(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.relative_frequency(spark, folder))
        apart = plan_text(reports.top_related_terms(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # one pass gives both; where they are computed apart, the shuffle is reused
    assert text.count("Arguments: hashpartitioning(file_id") == 1 and "SortMergeJoin" not in text
    assert "ReusedExchange" in apart


def test_top_k_uses_a_group_limit(spark, folder):
    assert "WindowGroupLimit" in plan_text(reports.top_related_terms(spark, folder))
    assert "WindowGroupLimit" in plan_text(reports.document_keywords(spark, folder))
    assert "WindowGroupLimit" in plan_text(reports.tfidf_search(spark, folder))


def test_top_words_is_a_distributed_top_k(spark, folder):
    assert "TakeOrderedAndProject" in plan_text(reports.top_words(spark, folder))


def test_marginals_never_expand_pairs(spark, folder):
    lines = reports._lines(spark, folder)
    marginals = plan_text(co.term_marginals(lines))
    pairs = plan_text(co.cooccurrence_pairs(lines))
    assert "slice(" in pairs and "slice(" not in marginals
