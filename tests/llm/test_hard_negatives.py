"""Hard negatives against scores of all pairs, on small made-up vectors."""

import numpy as np
import pytest

from wordloom.llm.hard_negatives import MultiIndex, hard_negatives

SCHEMA = "vec_id long, label long, vector array<long>, score string"


def all_pairs(rows, every):
    out = set()
    for a, label, x in rows:
        if a % every:
            continue
        scored = sorted(((int(np.dot(x, y)), i, other) for i, other, y in rows if i != a), key=lambda s: (-s[0], s[1]))
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * positive <= 100 * s[0] <= 95 * positive][:3]
            out |= {(a, i, rank, j, positive, score) for rank, (score, j, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("shard_vectors, anchor_block", [(16_384, 16_384), (40, 7)])
def test_equal_to_all_pairs(spark, shard_vectors, anchor_block):
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (5, 7))
    vectors = centres[rng.integers(0, 5, 150)] + rng.integers(-9, 10, (150, 7))
    vectors[20:50] = vectors[5]  # many copies
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(150, None, [1] * 7), (151, 1, None), (152, 1, [None] * 7), (None, 1, [1] * 7), (3, 9, [0] * 7)]
    df = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, *rows[:9]]], SCHEMA)
    found = hard_negatives(df, df.where("vec_id % 5 = 0"), shard_vectors=shard_vectors, anchor_block=anchor_block)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, 5) and found.count() == len(all_pairs(rows, 5)) > 50


def test_shorter_vectors_and_empty_tables(spark):
    rows = [(0, 0, [4, 4, 4]), (1, 0, [4, 4]), (2, 1, [5]), (3, 1, []), (4, 1, [0, 1, 4])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert {tuple(r) for r in hard_negatives(df, df.where("vec_id = 0")).collect()} == {(0, 1, 1, 2, 32, 20), (0, 1, 2, 4, 32, 20)}
    assert hard_negatives(df.where("false"), df).count() == hard_negatives(df, df.where("false")).count() == 0


def test_cells_come_in_the_order_of_their_bounds():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-99, 99, (3_000, 8))
    index = MultiIndex(np.arange(3_000), np.zeros(3_000), vectors, cell_vectors=9)
    bounds, seen = [np.inf], []
    for start, stop, bound in index.visit(vectors[0].astype(float)):
        assert all(index.vectors[start:stop] @ vectors[0] <= bounds[-1])
        bounds.append(bound)
        seen.extend(range(start, stop))
    assert bounds == sorted(bounds, reverse=True) and sorted(seen) == list(range(3_000))
