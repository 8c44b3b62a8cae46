"""Motor jobs against DuckDB statements, and the linear fits against NumPy."""

import numpy as np
import pandas as pd
import pytest

from quarry.plans import motor as mt
from quarry.plans import motor_forecast as mf
from quarry.sources.schemas import MOTOR_SENSORS
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (mt.motor_pad_truncate_history, mt.MOTOR_PAD_TRUNCATE_HISTORY_SQL),
    (mt.motor_anchor_window_features, mt.MOTOR_ANCHOR_WINDOW_FEATURES_SQL),
    (mt.motor_recent_and_targets, mt.MOTOR_RECENT_AND_TARGETS_SQL),
    (mt.motor_zscore_flags, mt.ZSCORE_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(spark, job, sql, scale, rel=1e-5)


def test_training_anchors_reach_the_start_of_each_series(spark):
    df = pd.read_parquet(f"{data_dir()}/motor.parquet").drop_duplicates()
    pm = df.set_index(["session_id", "rank"])["pm"].to_dict()
    want = {(s, r) for s, r in pm if r == 13 or r >= 25 and r % 12 == 1}
    got = {(r.session_id, r.anchor): r for r in mf.motor_anchor_dataset(spark, data_dir()).collect()}
    assert max(a for _, a in want) > 361 and set(got) == want
    for (s, a), row in got.items():
        assert row.split == {13: "test", 25: "valid"}.get(a, "train")
        for name, rank in (("day_1", a), ("day_12", a + 11), ("y_1", a - 1), ("y_12", a - 12)):
            value = pm.get((s, rank))
            assert row[name] == (None if value is None or np.isnan(value) else pytest.approx(value)), (s, a, name)


def _design():
    df = pd.read_parquet(f"{data_dir()}/motor.parquet").drop_duplicates()
    df = df.dropna(subset=["pm", *MOTOR_SENSORS])
    return df[MOTOR_SENSORS].to_numpy(np.float64), df["pm"].to_numpy(np.float64)


def test_ols_matches_lstsq(spark):
    x, y = _design()
    coef = {r["term"]: r["coef"] for r in mt.motor_linear_regression(spark, data_dir()).collect()}
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)
    assert coef["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for name, b in zip(MOTOR_SENSORS, beta[1:]):
        assert coef[name] == pytest.approx(b, rel=1e-5, abs=1e-6)


def _objective(x, y, b0, b, alpha, r):
    res = y - b0 - x @ b
    return res @ res / (2 * len(y)) + alpha * (r * np.abs(b).sum() + (1 - r) / 2 * b @ b)


def _coordinate_descent(x, y, alpha, r, iters=20000):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    n = len(y)
    b = np.zeros(x.shape[1])
    norms = (xc ** 2).sum(0) / n
    for _ in range(iters):
        b_old = b.copy()
        for j in range(len(b)):
            rj = yc - xc @ b + xc[:, j] * b[j]
            z = xc[:, j] @ rj / n
            b[j] = np.sign(z) * max(abs(z) - alpha * r, 0) / (norms[j] + alpha * (1 - r))
        if np.max(np.abs(b - b_old)) < 1e-13:
            break
    return ym - xm @ b, b


@pytest.mark.parametrize("l1_ratio", [0.0, 0.5, 1.0])
def test_penalized_reaches_optimum(spark, l1_ratio):
    x, y = _design()
    alpha = 0.1
    coef = {r["term"]: r["coef"] for r in mt.motor_penalized_regression(spark, data_dir(), alpha, l1_ratio).collect()}
    ours = _objective(x, y, coef["intercept"], np.array([coef[c] for c in MOTOR_SENSORS]), alpha, l1_ratio)
    b0, b = _coordinate_descent(x, y, alpha, l1_ratio)
    best = _objective(x, y, b0, b, alpha, l1_ratio)
    assert ours <= best * (1 + 1e-6) + 1e-12


def test_all_horizons_are_forecast_in_one_pass(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.sql import functions as F
    rows = spark.range(40).select(F.col("id").alias("session_id"), *[(F.col("id") * (i + 1) % 7).cast("double").alias(c) for i, c in enumerate(mf.FEATURES)])
    data = VectorAssembler(inputCols=mf.FEATURES, outputCol="features").transform(rows)
    models = {h: LinearRegression(labelCol="y").fit(data.withColumn("y", F.col("level") * h)) for h in (1, 2)}
    out = mf.predict_direct(models, rows)
    assert out._jdf.queryExecution().executedPlan().toString().count("Range") == 1
    level = {r.session_id: r.level for r in rows.collect()}
    got = out.collect()
    assert len(got) == 80 and all(abs(r.pm - level[r.session_id] * (1 + r.horizon)) < 1e-6 for r in got)
