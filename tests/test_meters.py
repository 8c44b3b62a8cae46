"""Meter jobs against DuckDB statements and a plain-Python roll-up."""

import pandas as pd
import pytest

from quarry.operators.aggregates import hierarchy_rollup
from quarry.plans import meters as me
from tests.conftest import assert_rows_match, compare_with_sql, data_dir, data_root

CASES = [
    (me.meter_forecast_grid, me.METER_FORECAST_GRID_SQL),
    (me.meter_week_pivot, me.METER_WEEK_PIVOT_SQL),
    (me.meter_week_unpivot, me.METER_WEEK_UNPIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(spark, job, sql, scale, rel=1e-5)


def brute_rollup(folder):
    r = pd.read_parquet(f"{folder}/meter_readings.parquet")
    r = r[r["data_value"].notna() & (r["data_value"] != -1.0)]
    r["date"] = r["data_time"].dt.date
    vals = r.groupby(["meter", "date"])["data_value"].mean()
    links = pd.read_parquet(f"{folder}/meter_links.parquet")
    first = dict(links[links["link_order"] == 1][["meter", "c_logic_id"]].itertuples(index=False))
    nodes = pd.read_parquet(f"{folder}/logic_nodes.parquet")
    base = dict(zip(nodes["c_logic_id"], nodes["base_value"]))
    children = {}
    for n, p in zip(nodes["c_logic_id"], nodes["parent_id"]):
        if pd.notna(p):
            children.setdefault(int(p), []).append(int(n))
    dates = sorted({d for _, d in vals.index})
    out = []
    for d in dates:
        msum = {}
        for (m, dd), v in vals.items():
            if dd == d and m in first:
                msum[first[m]] = msum.get(first[m], 0.0) + v
        memo = {}

        def value(n):
            if n in memo:
                return memo[n]
            b = base[n]
            own = None if (pd.isna(b) and n not in msum) else (0.0 if pd.isna(b) else b) + msum.get(n, 0.0)
            if own is None:
                kids = [value(c) for c in children.get(n, [])]
                kids = [k for k in kids if k is not None]
                own = sum(kids) if kids else None
            memo[n] = own
            return own
        for n in base:
            out.append((int(n), d, value(n)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_node_rollup_matches_python(spark, scale):
    folder = data_dir(scale) if scale != "odd" else f"{data_root()}/odd"
    actual = [tuple(r) for r in me.meter_node_rollup(spark, folder).collect()]
    assert_rows_match(actual, brute_rollup(folder))


def test_deep_hierarchy_rolls_up(spark):
    depth = 70
    edges = spark.createDataFrame([(i, i - 1 if i else None) for i in range(depth)], "node int, parent int")
    own = spark.createDataFrame([(i, 5.0 if i == depth - 1 else None) for i in range(depth)], "node int, own double")
    assert {tuple(r) for r in hierarchy_rollup(own, edges).collect()} == {(i, 5.0) for i in range(depth)}
