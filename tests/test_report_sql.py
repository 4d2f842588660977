"""Every report against its SQL statement, run by DuckDB over the same tables."""

import os

import pytest

from tests.oracle import compare, duck_connection
from wordloom.plans import reports
from wordloom.plans.reports_sql import all_sql

FOLDERS = ["sf0.001", "odd"]
NAMES = sorted(all_sql())
# Reports that expand every position pair: on the dirty copy (as large as
# sf0.01) these take a minute each, so they run on the small scale only; the
# dirty copy's line rules are covered by line_terms and term_marginals.
PAIR_EXPANDING = {"ordered_pairs", "cooccurrence_pairs", "cooccurrence_pairs_by_corpus",
                  "cooccurrence_stripes", "cooccurrence_from_stripes", "relative_frequency",
                  "relative_frequency_by_corpus", "top_related_terms", "cooccurrence_pairs_job",
                  "cooccurrence_stripes_job", "relative_frequency_job",
                  "relative_frequency_partitioned_job", "pair_pmi"}
CASES = [(f, n) for f in FOLDERS for n in NAMES if not (f == "odd" and n in PAIR_EXPANDING)]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duck_connection(os.path.join(data_dir, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder,name", CASES)
def test_report_matches_sql(spark, data_dir, connections, folder, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, folder))
    ok, msg = compare(df, connections[folder], all_sql()[name])
    assert ok, msg
