"""Shared fixtures: a local Spark session, DuckDB over the same Parquet tables, and a result comparator.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from quarry.session import build_session

TABLES = ["products", "sessions", "ad_clicks", "weather", "motor", "daily_demand", "taxi_gps", "taxi_orders",
          "meter_readings", "meter_links", "logic_nodes", "holidays", "embeddings", "lineitem"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    session = build_session("quarry-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_rows_match(actual, expected, rel=1e-6, digits=6):
    """Order-insensitive comparison with a relative tolerance on floats."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(spark, job, sql, scale="sf0.001", rel=1e-6):
    folder = data_dir(scale) if scale != "odd" else os.path.join(data_root(), "odd")
    df = job(spark, folder)
    cols = df.columns
    actual = [tuple(r) for r in df.collect()]
    con = duck_for(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns {cols} != oracle {names}"
    expected = res.fetchall()
    assert_rows_match(actual, expected, rel=rel)
    return actual
