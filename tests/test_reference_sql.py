"""Each job that has reference SQL returns the same rows as DuckDB on the same tables."""

import datetime as dt
import importlib
import os
from collections import Counter

import duckdb
import pytest

from wattpanel.jobs import reference_sql
from wattpanel.sources.landing import LANDED_TABLES

JOB_MODULES = ["warehouse", "sources", "quality", "modeling", "imputation"]


def job(name):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"wattpanel.jobs.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def normalise(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    expected = Counter(tuple(normalise(v) for v in r) for r in con.sql(reference_sql()[name]).fetchall())
    got = Counter(tuple(normalise(v) for v in r) for r in job(name)(spark, folder).collect())
    assert got == expected
