"""Each report with a SQL statement of its result matches DuckDB on it."""

from __future__ import annotations

import os

import duckdb
import pytest

from storelens import jobs
from storelens.plans.report_sql import REPORT_SQL
from tests.compare import assert_same_rows

TABLES = ("app_listings", "listing_updates", "developer_accounts", "genre_catalog")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    actual = [tuple(r) for r in df.collect()]
    expected = duck.execute(REPORT_SQL[name]).fetchall()
    assert [f.name for f in df.schema.fields] == [d[0] for d in duck.execute(REPORT_SQL[name]).description]
    # 32-bit floats: compare after widening, to 6 decimals
    assert_same_rows(actual, expected, digits=6)
