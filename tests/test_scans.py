import gzip
import os

import pytest

from wordloom.sources import tables as tb

RAW_SCHEMA = "file_id long, line_no long, byte_offset long, line string, written_at timestamp, batch_id long"
DOC_SCHEMA = "file_id long, line_no long, byte_offset long, raw string, written_at timestamp, batch_id long"
FILES_SCHEMA = "file_id long, corpus_id long, path string"


def manifest(spark):
    return spark.createDataFrame([(1, 1, "/c/a/part-0.txt"), (2, 1, "/c/a/_hidden.txt"),
                                  (3, 1, "/c/.b/.dot"), (4, 2, "/c/x_y/part-1.txt")], FILES_SCHEMA)


def test_scan_lines_rules(spark):
    raw = spark.createDataFrame([
        (1, 0, 0, "\ufeffa b\r", None, 1),       # byte-order mark and CRLF ending
        (1, 1, 5, "c\rd\r\re", None, 1),         # old-style CR-separated lines in one row
        (1, 1, 5, "c\rd\r\re", None, 7),         # re-delivered later
        (1, 2, 9, "", None, 1),                  # empty line is a line
        (1, 3, 9, None, None, 1),                # undecodable: no row
        (1, 4, 9, "\ufeffkeep", None, 1),        # a BOM past line 0 is text
        (2, 0, 0, "hidden", None, 1),
        (4, 0, 0, "x", None, 2), (4, 0, 0, "x", None, 2),
    ], RAW_SCHEMA)
    got = sorted((r.file_id, r.line_no, r.sub_no, r.line) for r in tb.scan_lines(raw, manifest(spark)).collect())
    assert got == [(1, 0, 0, "a b"), (1, 1, 0, "c"), (1, 1, 1, "d"), (1, 1, 2, ""), (1, 1, 3, "e"),
                   (1, 2, 0, ""), (1, 4, 0, "\ufeffkeep"), (4, 0, 0, "x")]


def test_scan_documents_and_quarantine(spark):
    raw = spark.createDataFrame([
        (1, 0, 0, "  007 a b\r", None, 1),
        (1, 1, 0, "12", None, 1),
        (1, 2, 0, "13 ", None, 1),
        (1, 3, 0, "   ", None, 1),
        (1, 4, 0, None, None, 1),
        (1, 5, 0, "abc x", None, 1),
        (1, 6, 0, "1\ta b", None, 1),
        (1, 7, 0, "99999999999999999999 x", None, 1),
        (1, 8, 0, "+5 x", None, 1),
        (1, 9, 0, "1.5 x", None, 1),
        (1, 10, 0, "7 again", None, 1), (1, 10, 0, "7 again", None, 4),
        (2, 0, 0, "5 hidden", None, 1),
    ], DOC_SCHEMA)
    recs = sorted((r.line_no, r.doc_id, r.body) for r in tb.scan_documents(raw, manifest(spark)).collect())
    assert recs == [(0, 7, "a b"), (1, 12, ""), (2, 13, ""), (10, 7, "again")]
    bad = sorted((r.line_no, r.id_text, r.path) for r in tb.quarantined_documents(raw, manifest(spark)).collect())
    assert bad == [(5, "abc", "/c/a/part-0.txt"), (6, "1\ta", "/c/a/part-0.txt"),
                   (7, "99999999999999999999", "/c/a/part-0.txt"), (8, "+5", "/c/a/part-0.txt"),
                   (9, "1.5", "/c/a/part-0.txt")]
