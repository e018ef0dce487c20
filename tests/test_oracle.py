"""Each job with an oracle statement must return the same rows as DuckDB does over the raw tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from arlake.plans import jobs, loads, warehouse
from arlake.plans.oracle import oracle_queries
from arlake.sources.schemas import RAW_SCHEMAS

ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        # sums of doubles may differ in their last bits with the summation order
        return float(f"{v:.9g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


# sf0.01, and the small copy with NULLs, repeated rows and repeated keys when present.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables not present")
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, tables, name):
    folder, duck = tables
    cur = duck.execute(ORACLES[name])
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)
    job = next(getattr(module, name) for module in (jobs, loads, warehouse) if hasattr(module, name))
    df = job(spark, folder)
    assert sorted(df.columns) == sorted(cols)
    got = sorted((tuple(_norm(v) for v in row) for row in df.select(*cols).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
