"""Every query with a DuckDB statement gives the same rows as that statement."""

import pytest

from arenaloom.oracle import oracle_queries
from arenaloom.plans import history_jobs, name_jobs, record_jobs, warehouse_jobs
from arenaloom.streaming import series_stream
from arenaloom.testing import compare

ORDERED = {"team_match_counts", "tournament_match_counts", "tournaments_without_matches"}


def job(name):
    for mod in (record_jobs, warehouse_jobs, history_jobs, name_jobs, series_stream):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_duckdb(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = job(name)(spark, root)
    problems = compare(df, root, oracle_queries()[name], ordered=name in ORDERED)
    assert problems == []
