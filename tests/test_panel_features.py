import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import panel as pn
from quarry.operators.panel_features import STATISTICS, panel_features
from quarry.plans.demand import demand_panel_features
from tests.conftest import assert_rows_match, data_dir


def by_windows(df, lags, windows, periods):
    """The same features, each as a window function of its own."""
    keys, order = ["id"], ["t"]
    df = pn.fill_directional(df, keys, order, "x", name="_f")
    df = df.withColumns({f"_p{p}": e for p, e in zip(periods, pn.pct_change_columns(keys, order, "_f", periods).values())})
    cols = pn.lag_columns(keys, order, "x", lags, name="x_lag_{n}")
    for w in windows:
        cols |= pn.rolling_columns(keys, order, "x", w, STATISTICS, name="x_roll{w}_{stat}")
    for p in periods:
        cols[f"x_pct{p}"] = F.col(f"_p{p}")
        cols |= pn.rolling_columns(keys, order, f"_p{p}", p, STATISTICS, shift=0, name="x_pct{w}_{stat}")
    return df.select("id", "t", "x", *[e.alias(n) for n, e in cols.items()])


def test_equal_to_window_functions(spark):
    # Invented series: gaps, zeros, equal values in a row, one long series that is cut, short ones and a null key.
    rng = random.Random(4)
    rows = [(i, t, rng.choice([None, 0.0, 2.0, 2.0, 5.5, round(rng.uniform(1, 90), 2)]) if t % 40 > 12 else 7.0)
            for i, n in ((1, 130), (2, 9), (3, 1), (None, 20)) for t in range(n)]
    frame = spark.createDataFrame(rows, "id int, t int, x double")
    lags, windows, periods = [1, 15], [2, 3, 4, 14], [1, 2, 5, 14]
    got = panel_features(frame, ["id"], ["t"], ["x"], lags, windows, periods, chunk_rows=40)
    want = by_windows(frame, lags, windows, periods)
    assert got.columns == want.columns
    assert_rows_match(got.collect(), want.collect())
    assert panel_features(frame.limit(0), ["id"], ["t"], ["x"]).count() == 0
    with pytest.raises(ValueError):
        panel_features(frame.withColumn("x_lag_1", F.lit(1)), ["id"], ["t"], ["x"])


def test_demand_features_of_every_day(spark):
    table = demand_panel_features(spark, data_dir())
    assert len(table.columns) == 3 + 245
    days = spark.read.parquet(f"{data_dir()}/daily_demand.parquet").distinct()
    assert table.count() == days.count()
