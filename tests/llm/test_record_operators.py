"""Vector search, chat logs and WARC records, on small made-up rows."""

import gzip
import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import chat, maxscore, warc


# ---------------------------------------------------------------- search

@pytest.mark.parametrize("shard_vectors", [8_192, 7])
def test_top_k_equals_brute_force(spark, shard_vectors):
    rng = np.random.default_rng(1)
    weights = rng.integers(-3, 4, (60, 6)) * (rng.random((60, 6)) < 0.6)
    weights[10:14] = weights[3]  # ties
    rows = [(i, w.tolist(), "x") for i, w in enumerate(weights)] + [(60, None, "x"), (61, [None] * 6, "x"), (None, [1] * 6, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, weights array<long>, shard string")
    found = maxscore.top_k(vectors, vectors.where("vec_id % 5 = 0"), 4, shard_vectors, query_block=5)
    scores = weights @ weights.T
    expected = {(q, rank, v, int(scores[q, v])) for q in range(0, 60, 5)
                for rank, v in enumerate(sorted((v for v in range(60) if v != q), key=lambda v: (-scores[q, v], v))[:4], 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1, 0]), (1, [-1, 0])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in maxscore.top_k(vectors, vectors.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, -1)]
    assert maxscore.top_k(vectors.where("false"), vectors, 5).count() == 0


# ---------------------------------------------------------------- chat

EVENTS = "conv_id long, message string, turn long, seq long, kind string, role string, text string"


def test_events_fold_to_final_messages(spark):
    log = [  # made-up chat events
        (1, "q", 0, 1, "delta", "user", "Hel"), (1, "q", 0, 2, "delta", None, "lo"),
        (1, "a", 1, 3, "delta", "assistant", "bad"), (1, "a", 1, 4, "regenerate", None, None),
        (1, "a", 1, 6, "delta", None, "y"), (1, "a", 1, 5, "delta", None, "Hi! B"), (1, "a", 1, 7, "delta", None, None),
        (1, "b", 2, 8, "delta", "user", "typo"), (1, "b", 2, 9, "edit", None, "fixed"), (1, "b", 2, 10, "delta", None, "!"),
        (2, "c", None, None, None, None, None),
    ]
    found = chat.final_messages(spark.createDataFrame(log, EVENTS)).collect()
    assert sorted((r.conv_id, r.turn or 0, r.role, r.text) for r in found) == [
        (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi! By"), (1, 2, "user", "fixed!"), (2, 0, None, "")]


def test_formatting_can_be_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", r"<\|end|> <\\|end|> [\INST]", "", None, "a\nb\r\n", "<<SYS>> <s> <", "|>"]
    rows = [(1, i, "assistant" if i % 2 else "us<|text|>er", t) for i, t in enumerate(texts)] + [(2, None, None, None)]
    done = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in done.select(
        "conv_id", chat.training_text("segments").alias("text"), chat.loss_text("segments").alias("loss"),
        chat.parsed_turns(chat.training_text("segments")).alias("turns")).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert read[1].loss == "".join(t or "" for t in texts[1::2])
    assert "</s>" not in read[1].text and "[INST]" not in read[1].text
    assert [tuple(t) for t in read[2].turns] == [("", "")] and read[2].loss == ""


# ---------------------------------------------------------------- WARC

PAGE = ("<html><head><title>T</title></head><body><p>A &amp; b<br>c</p><script>var x='</p>';</script><!-- no --> <b>d</b>e"
        "<p>WARC/1.1\r\nend</body></html>").encode()


def response(body=PAGE, http=b"Content-Type: text/html; charset=utf-8\r\n", digest=None, kind=b"response"):
    """A response record as a crawler stores it, made up for these tests."""
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n" + body
    digest = digest or "sha256:" + hashlib.sha256(body).hexdigest()
    head = (f"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
            f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n").encode()
    return head + b"WARC-Type: " + kind + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_derived_records_are_linked_and_stored(spark):
    rows = [(1, response()), (2, response(digest="sha256:00")), (3, None), (4, b""), (5, response(kind=b"request")),
            (6, response(gzip.compress(PAGE), b"Content-Encoding: gzip\r\n")), (7, response(b"broken", b"Content-Encoding: gzip\r\n")),
            (8, response(b"3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n", b"Transfer-Encoding: chunked\r\nContent-Type: text/plain\r\n", "md5:x"))]
    records = warc.derivatives(spark.createDataFrame(rows, "page long, record binary"), "page")
    found = {(r.id, r.type): r for r in records.collect()}
    assert sorted(i for i, kind in found if kind == "skipped") == [3, 4, 5, 7]
    text, about = found[1, "conversion"], found[1, "metadata"]
    assert text.block == "A & b\nc\nde\nWARC/1.1\nend" == found[6, "conversion"].block
    assert text.refers_to == about.refers_to == "<urn:uuid:1>" and text.record_id in about.block
    assert text.digest == "sha256:" + hashlib.sha256(text.block.encode()).hexdigest()
    assert about.source_digest in about.block and "http-header-content-type: text/html" in about.block
    assert text.digest_ok and found[2, "conversion"].digest_ok is False and found[8, "conversion"].block == "abcde"

    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    warc.write_warc(records, path)
    stored = warc.read_warc(spark, path).select(F.col("headers")["warc-record-id"], F.col("headers")["content-length"], "block").collect()
    assert sorted(tuple(r)[::2] for r in stored) == sorted((r.record_id, r.block) for r in found.values() if r.type != "skipped")
    assert all(int(r[1]) == len(r[2].encode()) for r in stored)


def test_a_head_without_end_tag_hides_no_text():
    page = "<html><head><title>T</title><style>p {}</style><meta name=a>%s<p>A</p><header>b</header>"
    for between in ("", "<body>", "</head><body>", "</head>"):
        assert warc.page_text(page % between) == "A\nb"


def test_repeated_headers_and_gzip_members_are_kept():
    http = b"Set-Cookie: a=1\r\nContent-Encoding: gzip\r\nSet-Cookie: b=2\r\n"
    for end in (b"", b"\0" * 8):
        about, text = warc.derive(response(gzip.compress(b"<p>one</p>") + gzip.compress(b"<p>two</p>") + end, http))
        assert text["block"] == "one\ntwo"
        assert [x for x in about["block"].split("\r\n") if "cookie" in x] == ["http-header-set-cookie: a=1", "http-header-set-cookie: b=2"]
