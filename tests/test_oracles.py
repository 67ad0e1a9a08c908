"""Every query with a DuckDB statement of its result, compared row for row.

The statements restate the rules independently in SQL; both sides run over
the same export tables (the regular sf0.01 tables and the odd copy with
nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from issuelake import jobs
from issuelake.plans.oracle_sql import oracle_queries

ORACLES = oracle_queries()
TABLES = ["pr_exports", "issue_exports", "export_files", "export_archives", "pr_reviews"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


def _compare(spark, tables_dir, con, name):
    result = getattr(jobs, name)(spark, tables_dir)
    cur = con.execute(ORACLES[name])
    assert [c[0] for c in cur.description] == result.columns
    expected = _rows(cur.fetchall())
    got = _rows(result.collect())
    assert got == expected


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_regular_tables(spark, sf001, duck_sf, name):
    _compare(spark, sf001, duck_sf, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, name):
    _compare(spark, odd, duck_odd, name)
