"""Every job with a SQL statement of its result matches it, run by DuckDB."""

import pytest

from starmart.plans import duckdb_sql
from starmart.plans import queries as jobs
from tests.compare import diff, duckdb_rows

NAMES = sorted(duckdb_sql.QUERIES)


def _check(spark, source_dir, name):
    df = getattr(jobs, name)(spark, source_dir)
    cols, expected = duckdb_rows(source_dir, duckdb_sql.QUERIES[name])
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


def test_every_sql_names_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name))
