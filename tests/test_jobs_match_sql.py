"""Every job that has a DuckDB statement returns the same rows as it."""

import pytest

from starmart import jobs
from starmart.plans import sql as mart_sql
from starmart.plans.sql.oracle import duckdb_connection
from tests.frames import same_bag

STATEMENTS = mart_sql.available()


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duckdb_connection(small_dir)), "odd": (odd_dir, duckdb_connection(odd_dir))}


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_statement(spark, connections, data, name):
    folder, con = connections[data]
    job = getattr(jobs, name)
    got = [tuple(r) for r in job(spark, folder).collect()]
    expected = con.execute(mart_sql.statement(name)).fetchall()
    ok, why = same_bag(got, expected)
    assert ok, why


def test_every_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
