import numpy as np
import pytest

from quarry.operators.quantiles import exact_quantiles, group_quantiles, quantile_row


def test_quantiles_match_numpy_for_every_group(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(rng.integers(0, 40)) if i % 7 else None, int(rng.integers(-5, 5))) for g in ("a", "b", None) for i in range(101)]
    frame = spark.createDataFrame([*rows, ("c", None, 3), ("d", None, None)], "g string, x double, k int")
    got = {(r.g, r["column"]): r.quantiles for r in exact_quantiles(frame, ["x", "k"], [0, 0.1, 0.25, 0.5, 0.99, 1], ["g"]).collect()}
    for group in ("a", "b", None):
        for i, column in ((1, "x"), (2, "k")):
            values = [r[i] for r in rows if r[0] == group and r[i] is not None]
            assert got.pop((group, column)) == pytest.approx(np.quantile(values, [0, 0.1, 0.25, 0.5, 0.99, 1]))
    assert got == {("c", "k"): [3.0] * 6}


def test_columns_without_values(spark):
    frame = spark.createDataFrame([(1, 1.0, None), (1, 2.0, None)], "g int, x double, y double")
    assert [tuple(r) for r in quantile_row(frame, ["x", "y"], 0.5, "m_{col}").collect()] == [(1.5, None)]
    assert [tuple(r) for r in quantile_row(frame.limit(0), ["x"], 0.5).collect()] == [(None,)]
    assert [tuple(r) for r in group_quantiles(frame, ["g"], ["x"], 0.5).collect()] == [(1, 1.5)]
