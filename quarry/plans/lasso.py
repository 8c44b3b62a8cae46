"""Feature selection by an L1-penalised regression, for all penalties and folds from one pass over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.moments import group_moments
from ..sources.schemas import MOTOR_SENSORS
from ..sources.tables import read_table

ALPHAS = (1.0, 0.1, 0.001, 0.0005)


def lasso(moments: np.ndarray, alpha: float, sweeps: int = 100_000) -> np.ndarray:
    """Intercept and coefficients that minimise ``(1/2n) sum (y - b0 - x b)^2 + alpha sum |b|``.

    Coordinate descent finds which coefficients stay and their signs. Those then follow exactly from a linear system, as
    soon as its solution meets the optimality conditions.
    """
    n = moments[0, 0]
    means = moments[0, 1:] / n
    centred = moments[1:, 1:] / n - np.outer(means, means)
    gram, target = centred[:-1, :-1], centred[:-1, -1]
    b = np.zeros(len(target))
    spread = np.diag(gram)
    usable = np.flatnonzero(spread > 1e-12 * (1 + means[:-1] ** 2))
    for sweep in range(1, sweeps + 1):
        for j in usable:
            pull = target[j] - gram[j] @ b + spread[j] * b[j]
            b[j] = np.sign(pull) * max(abs(pull) - alpha, 0) / spread[j]
        if sweep % 10 == 0:
            kept, sign = np.flatnonzero(b), np.sign(b)
            exact = np.zeros(len(b))
            exact[kept] = np.linalg.lstsq(gram[np.ix_(kept, kept)], target[kept] - alpha * sign[kept], rcond=None)[0]
            rest = np.abs(target - gram @ exact)[usable]
            if (np.sign(exact) == sign).all() and (rest <= alpha * (1 + 1e-9) + 1e-12).all():
                b = exact
                break
    return np.concatenate([[means[-1] - means[:-1] @ b], b])


def squared_error(moments: np.ndarray, fit: np.ndarray) -> float:
    """Mean squared error of a fit on the rows behind ``moments``."""
    weights = np.append(fit, -1.0)
    return weights @ moments @ weights / moments[0, 0]


def select_by_lasso(df: DataFrame, features: list[str], label: str, fold, alphas=ALPHAS) -> DataFrame:
    """``alpha``, ``feature``, ``coef``, ``selected`` and ``chosen``: whether this penalty has the smallest mean error over the
    folds, each predicted by a fit on the others. Nearly equal errors go to the larger penalty.

    Rows with a null count nowhere. ``fold`` is a column of few values. With fewer than two folds ``chosen`` is null.
    """
    moments = group_moments(df.dropna(subset=[*features, label]), features, label, fold)
    rows, errors = [], {}
    total = sum(moments.values())
    for alpha in alphas:
        fit = lasso(total, alpha)[1:] if moments else np.zeros(len(features))
        rows += [(alpha, f, float(c) if abs(c) >= 1e-6 else 0.0) for f, c in zip(features, fit)]
        if len(moments) > 1:
            errors[alpha] = np.mean([squared_error(m, lasso(total - m, alpha)) for m in moments.values()])
    best = max((a for a, e in errors.items() if e <= min(errors.values()) * (1 + 1e-9)), default=None)
    out = df.sparkSession.createDataFrame(rows, "alpha double, feature string, coef double")
    chosen = F.lit(None).cast("boolean") if best is None else F.col("alpha") == best
    return out.withColumns({"selected": F.col("coef") != 0, "chosen": chosen})


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The motor sensors that a lasso of rotor temperature keeps; whole series form the five folds."""
    return select_by_lasso(read_table(spark, data_dir, "motor").distinct(), MOTOR_SENSORS, "pm", F.col("session_id") % 5)
