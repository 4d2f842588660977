"""Bursts against all sets of days, on made-up lines."""

import datetime
import itertools
import math
import random
from collections import Counter

import numpy as np

from wordloom.operators import bursts


def runs(days):
    return [(g[0], g[-1]) for _, g in ((k, list(g)) for k, g in itertools.groupby(days, lambda d, c=itertools.count(): d - next(c)))]


def best_runs(gains, cost):
    sets = [s for n in range(len(gains) + 1) for s in itertools.combinations(range(len(gains)), n)]
    return runs(max(sets, key=lambda s: (round(sum(gains[d] for d in s) - cost * len(runs(s)), 9), -len(s))))


def test_best_of_all_sets_of_days():
    rng = np.random.default_rng(2)
    gains = np.concatenate([rng.normal(0, 2, (40, 8)), rng.integers(-2, 3, (40, 8))]).astype(float)
    for row, marked in zip(gains, bursts.burst_days(gains, 1.0)):
        found, best = runs(np.flatnonzero(marked).tolist()), best_runs(row, 1.0)
        total = lambda some: (round(sum(row[a:b + 1].sum() - 1.0 for a, b in some), 9), sum(b - a + 1 for a, b in some))
        assert total(found) == total(best)


def test_bursts_of_terms(spark):
    rng, rows = random.Random(4), []
    dates = [datetime.datetime(2026, 3, d, 23, 30, tzinfo=datetime.timezone.utc) for d in (1, 2, 3, 5, 6, 7, 20)]
    for i, date in enumerate(dates):
        for _ in range(30):
            words = ["all", "All"] + rng.choices("abcdefgh", k=2) + (["NEWS", "news"] if i in (2, 3) and rng.random() < 0.8 else [])
            rows.append((" ".join(words), date))
    rows += [("", dates[0]), (" .", datetime.datetime(2026, 3, 4, tzinfo=datetime.timezone.utc)), (None, dates[1])]
    found = {}
    for r in bursts.term_bursts(spark.createDataFrame(rows, "line string, written_at timestamp")).collect():
        found.setdefault(r.term, []).append((r.first_day, r.last_day, r.n_lines, round(r.weight, 9)))
    expected = {}
    for term in ["all", "news", *"abcdefgh"]:
        used = Counter(d for line, d in rows if line and term in line.lower().split())
        p = sum(used.values()) / 210
        if p < 0.5:
            gains = [used[d] * math.log(2) + (30 - used[d]) * math.log((1 - 2 * p) / (1 - p)) for d in dates]
            for a, b in best_runs(gains, math.log(7)):
                expected.setdefault(term, []).append((dates[a].date(), dates[b].date(), sum(used[d] for d in dates[a:b + 1]),
                                                      round(sum(gains[a:b + 1]), 9)))
    assert found == expected and found["news"][0][:2] == (datetime.date(2026, 3, 3), datetime.date(2026, 3, 5))


def test_no_lines(spark):
    assert bursts.term_bursts(spark.createDataFrame([], "line string, written_at timestamp")).count() == 0
