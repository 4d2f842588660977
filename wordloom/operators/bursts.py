"""Bursts: the runs of days in which a term is used about twice as often as usual.

A day speaks for a burst by the log-likelihood of its lines if the term's share
of lines were doubled, against its share over all days.  Each run costs the
logarithm of the number of days.  Of all sets of runs, a term gets the one with
the highest total, found by going through the days once for a block of terms.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import written
from wordloom.functions.text import term_tokens

# Ship the code that Python workers run with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Terms times days looked at together, which bounds a task's memory.
BLOCK_CELLS = 1 << 20
BURSTS = "array<struct<first:int,last:int,n_lines:bigint,weight:double>>"


def _better(score, days, other_score, other_days):
    return (score > other_score) | ((score == other_score) & (days < other_days))


def burst_days(gains: np.ndarray, run_cost: float) -> np.ndarray:
    """Which days lie in a burst: the runs with the highest total of gains less ``run_cost`` each.

    ``gains`` has a row for each term and a column for each day.  Equal totals
    go to the fewest days.
    """
    terms, n = gains.shape
    inside, outside = np.full(terms, -np.inf), np.zeros(terms)  # best totals that end in a run, and outside
    days_in, days_out = np.zeros(terms, int), np.zeros(terms, int)
    goes_on, ended = np.zeros((n, terms), bool), np.zeros((n + 1, terms), bool)
    for day in range(n):
        ended[day] = _better(inside, days_in, outside, days_out)
        goes_on[day] = ~_better(outside - run_cost, days_out, inside, days_in)
        longer = np.where(goes_on[day], inside, outside - run_cost) + gains[:, day]
        longer_days = np.where(goes_on[day], days_in, days_out) + 1
        outside, days_out = np.where(ended[day], inside, outside), np.where(ended[day], days_in, days_out)
        inside, days_in = longer, longer_days
    ended[n] = _better(inside, days_in, outside, days_out)
    marked, now = np.zeros((terms, n), bool), ended[n]
    for day in range(n - 1, -1, -1):
        marked[:, day] = now
        now = np.where(now, goes_on[day], ended[day])
    return marked


def _bursts(lines_per_day: np.ndarray):
    n, log_2 = len(lines_per_day), np.log(2)

    def run(days: pd.Series, counts: pd.Series) -> pd.Series:
        out, block = [], max(1, BLOCK_CELLS // n)
        for start in range(0, len(days), block):
            some = days.iloc[start:start + block]
            used = np.zeros((len(some), n))
            for row, (at, r) in enumerate(zip(some, counts.iloc[start:start + block])):
                used[row, at] = r
            p = used.sum(axis=1) / lines_per_day.sum()
            gains = used * log_2 + (lines_per_day - used) * np.log((1 - 2 * p) / (1 - p))[:, None]
            edges = np.diff(np.pad(burst_days(gains, np.log(n)), ((0, 0), (1, 1))).astype(np.int8), axis=1)
            found = [[] for _ in range(len(some))]
            for (row, first), (_, end) in zip(np.argwhere(edges == 1), np.argwhere(edges == -1)):
                found[row].append({"first": int(first), "last": int(end) - 1, "n_lines": int(used[row, first:end].sum()),
                                   "weight": float(gains[row, first:end].sum())})
            out += found
        return pd.Series(out, dtype=object)

    return run


def term_bursts(lines: DataFrame) -> DataFrame:
    """``term, first_day, last_day, n_lines, weight``: one row per burst.

    ``lines`` has ``line`` and the time ``written_at``, whose UTC date counts.
    Only days with a term exist, and those that follow each other are
    neighbours.  Terms in half of all lines or more can't double and are left
    out.  ``n_lines`` counts the burst's lines with the term, ``weight`` is its
    total gain.
    """
    terms = F.array_distinct(term_tokens("line"))
    dated = lines.select(F.floor(F.unix_seconds("written_at") / 86400).cast("int").alias("day"), terms.alias("terms")) \
        .where(F.size("terms") > 0)
    used = written(dated.select("day", F.explode("terms").alias("term")).groupBy("term", "day").agg(F.count(F.lit(1)).alias("r")), "term_days")
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()  # one row for each day
    spark, total = lines.sparkSession, sum(r.n for r in days)
    dates = spark.createDataFrame([(r.day, i) for i, r in enumerate(days)], "day int, at int")
    per_term = used.join(F.broadcast(dates), "day").groupBy("term").agg(
        F.collect_list("at").alias("days"), F.collect_list("r").alias("counts"), F.sum("r").alias("n")).where(2 * F.col("n") < total)
    found = per_term.select("term", F.explode(F.pandas_udf(_bursts(np.array([r.n for r in days], float)), BURSTS)("days", "counts")).alias("b"))
    date = lambda c: F.date_from_unix_date(F.element_at(F.array(*[F.lit(r.day) for r in days] or [F.lit(0)]), F.col(c) + 1))
    return found.select("term", date("b.first").alias("first_day"), date("b.last").alias("last_day"), "b.n_lines", "b.weight")
