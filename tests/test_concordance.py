"""Phrases in their surroundings, against a search at every position, on made-up lines."""

import random
import re

import pytest

from tests.conftest import lines_df
from wordloom.operators.concordance import concordance


def places(queries, lines, width):
    out = []
    for words in {tuple(q.lower().split()) for q in queries if q and q.split()}:
        for line_no, line in enumerate(lines):
            terms = line.lower().split()
            for i in range(len(terms) - len(words) + 1):
                if tuple(terms[i:i + len(words)]) == words:
                    out.append((" ".join(words), line_no, i, " ".join(terms[max(i - width, 0):i]),
                                " ".join(terms[i + len(words):][:width])))
    return sorted(out)


@pytest.mark.parametrize("width", [0, 2, 5])
def test_every_place_is_found(spark, width):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "A", "c", "d"]) for _ in range(n))
    lines = [text(rng.randint(0, 25)) for _ in range(60)] + ["a " * 400, "", "rare b a"]
    queries = [text(rng.randint(1, 4)) for _ in range(30)] + ["a a a", "B a", "b A", "a rare", "unseen a", "", None, " ", text(40)]
    requests = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "request_id long, query string")
    found = concordance(requests, lines_df(spark, lines), width).collect()
    assert sorted((r.phrase, r.line_no, r.pos, r.before, r.after) for r in found) == places(queries, lines, width)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([(1, None)], "request_id long, query string")
    some = spark.createDataFrame([(1, "a")], "request_id long, query string")
    assert concordance(none, lines_df(spark, ["a"])).count() == 0
    assert concordance(some, lines_df(spark, [""])).count() == 0


def test_phrases_meet_lines_at_two_terms(spark):
    """Phrases that share a common term are not all compared with each place it stands at."""
    requests = spark.createDataFrame([(i, f"a b{i}") for i in range(9)], "request_id long, query string")
    found = concordance(requests, lines_df(spark, ["a " * 9 + " ".join(f"b{i} " * 20 for i in range(9))]))
    assert re.search(r"Join \[term#\w+, side#\w+, neighbour#\w+\]", found._jdf.queryExecution().executedPlan().toString())
    assert [(r.phrase, r.pos) for r in found.collect()] == [("a b0", 8)]
