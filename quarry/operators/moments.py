"""Linear fits from sums of products, gathered per group in one pass over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_moments(df: DataFrame, features: list[str], label: str, group: Column) -> dict:
    """Per value of ``group`` (of which there must be few) the sums of all products of 1, the features and the label, as a
    square matrix. Fits on any union of groups follow from the sum of their matrices, without another pass."""
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in (*features, label)]]
    n = len(columns)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = df.groupBy(group.alias("_group")).agg(*[F.sum(columns[i] * columns[j]).alias(f"_{i}_{j}") for i, j in pairs])
    found = {}
    for row in sums.collect():
        matrix = np.zeros((n, n))
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = row[f"_{i}_{j}"]
        found[row["_group"]] = matrix
    return found


def ridge(moments: np.ndarray, towards: np.ndarray, weight: float = 1.0) -> np.ndarray:
    """Intercept and coefficients of least squares, pulled to ``towards`` with the weight of so many rows."""
    return np.linalg.solve(moments[:-1, :-1] + weight * np.eye(len(moments) - 1), moments[:-1, -1] + weight * towards)


def linear(features: list[str], fit: np.ndarray) -> Column:
    """The fit applied to a row."""
    return sum((F.col(c) * float(b) for c, b in zip(features, fit[1:])), F.lit(float(fit[0])))
