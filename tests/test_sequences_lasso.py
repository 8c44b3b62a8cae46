import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import lasso as la
from quarry.plans import sequences as sq
from quarry.sources.schemas import MOTOR_SENSORS
from tests.conftest import data_root


@pytest.mark.parametrize("chunk", [512, 60])
def test_motor_samples_match_a_plain_cut(spark, monkeypatch, chunk):
    monkeypatch.setattr(sq, "CHUNK", chunk)
    columns = ["pm", *MOTOR_SENSORS]
    rows = spark.read.parquet(f"{data_root()}/odd/motor.parquet").select("session_id", "rank", *columns).distinct().collect()
    series = {}
    for r in rows:
        series.setdefault(r[0], {})[r[1]] = list(r[2:])
    wanted = {}
    for key, steps in series.items():
        m = max(steps)
        for split, anchors in (("train", range(m - 39, 37, -3)), ("validation", [25]), ("test", [13])):
            for a in anchors:
                if all(r in steps for r in range(a, a + 40)):
                    later = [steps.get(r, [None])[0] for r in range(a - 1, a - 13, -1)]
                    wanted[key, split, a] = [steps[r] for r in range(a + 39, a - 1, -1)], None if split == "test" else later
    got = {tuple(r[:3]): tuple(r[3:]) for r in sq.motor_sequence_samples(spark, f"{data_root()}/odd").collect()}
    assert got == wanted and wanted


def plain_lasso(x, y, alpha, sweeps=200_000):
    mean, middle = x.mean(0), y.mean()
    x, r = x - mean, y - middle
    b, size = np.zeros(x.shape[1]), (x * x).mean(0)
    for _ in range(sweeps):
        before = b.copy()
        for j in range(len(b)):
            r = r + x[:, j] * b[j]
            pull = (x[:, j] * r).mean()
            b[j] = np.sign(pull) * max(abs(pull) - alpha, 0) / size[j]
            r = r - x[:, j] * b[j]
        if np.abs(b - before).max() < 1e-12:
            break
    return b, middle - mean @ b


def test_lasso_matches_descent_on_the_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4)) * [1, 5, 0.2, 1] + [0, 100, 0, 3]
    x[:, 3] = x[:, 0] + 0.1 * x[:, 3]
    y = 2 * x[:, 0] - 0.3 * x[:, 1] + rng.normal(size=300)
    names = ["a", "b", "c", "d"]
    frame = spark.createDataFrame([(i % 3, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))] + [(1, None, 0.0, 0.0, 0.0, 9.0)],
                                  "fold int, a double, b double, c double, d double, y double")
    got = la.select_by_lasso(frame, names, "y", F.col("fold"), (1.0, 0.1, 0.01)).collect()
    errors = {}
    for alpha in (1.0, 0.1, 0.01):
        fit = plain_lasso(x, y, alpha)[0]
        assert np.allclose([r.coef for r in got if r.alpha == alpha], np.where(np.abs(fit) < 1e-6, 0, fit), atol=1e-7)
        parts = []
        for f in range(3):
            out = np.arange(300) % 3 == f
            b, b0 = plain_lasso(x[~out], y[~out], alpha)
            parts.append(((y[out] - b0 - x[out] @ b) ** 2).mean())
        errors[alpha] = np.mean(parts)
    assert {r.alpha for r in got if r.chosen} == {min(errors, key=errors.get)}
    assert all(r.selected == (r.coef != 0) for r in got)


def test_motor_sensors(spark):
    rows = la.lasso_feature_selection(spark, f"{data_root()}/odd").collect()
    assert len(rows) == 44 and len({r.alpha for r in rows if r.chosen}) == 1
    empty = spark.createDataFrame([], "x double, y double")
    assert [tuple(r) for r in la.select_by_lasso(empty, ["x"], "y", F.lit(0), (1.0,)).collect()] == [(1.0, "x", 0.0, False, None)]
