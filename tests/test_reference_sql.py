"""Each job with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from skylag.jobs import feed_jobs, model_jobs, report_jobs, stream_jobs
from skylag.jobs.sql import available, reference_sql

from row_comparison import assert_same_rows

TABLES = ("flights", "raw_flight_data", "airports", "scheduled_flights")
MODULES = (model_jobs, report_jobs, feed_jobs, stream_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, medium_dir, name):
    df = job(name)(spark, medium_dir)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(medium_dir, reference_sql(name))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(odd_dir, reference_sql(name))
    assert_same_rows(actual, expected)
