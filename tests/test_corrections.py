"""Corrections of searched terms against the edit distance to every indexed term."""

import random

import pytest

from wordloom.operators.corrections import query_corrections


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def compare_all(queries, vocabulary):
    out = set()
    for term in {t for q in queries for t in q.split(" ") if t} - set(vocabulary):
        near = sorted((edits(term, v), -df, v.encode()) for v, df in vocabulary.items() if abs(len(v) - len(term)) < 3)
        best = (near[0][2].decode(), near[0][0], -near[0][1]) if near and near[0][0] <= 2 else (None, None, None)
        out.add((term, sum(term in q.split(" ") for q in queries), *best))
    return out


@pytest.mark.parametrize("alphabet, lengths", [("ab", (1, 7)), ("abcé😀", (9, 18)), ("xy", (11, 16))])
def test_suggestions_equal_a_search_of_the_whole_vocabulary(spark, alphabet, lengths):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(alphabet, k=rng.randint(*lengths)))
    vocabulary = {word(): rng.randint(1, 3) for _ in range(60)}

    def misspelt(text):
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", rng.choice(alphabet)]) + text[at + rng.randint(0, 1):]
        return text

    queries = [" ".join(misspelt(rng.choice(list(vocabulary))) for _ in range(3)) for _ in range(40)]
    requests = spark.createDataFrame([*enumerate(queries), (100, None), (101, "  ")], "request_id long, query string")
    found = query_corrections(requests, spark.createDataFrame(list(vocabulary.items()), "term string, df long"))
    assert {tuple(r) for r in found.collect()} == compare_all(queries, vocabulary)


def test_no_vocabulary_leaves_every_term_without_a_suggestion(spark):
    requests = spark.createDataFrame([(1, "Ab ab"), (2, "ab")], "request_id long, query string")
    found = query_corrections(requests, spark.createDataFrame([], "term string, df long"))
    assert [tuple(r) for r in found.collect()] == [("ab", 2, None, None, None)]
