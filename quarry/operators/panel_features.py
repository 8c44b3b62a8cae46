"""Wide feature sets of panels: lags, rolling statistics and statistics of relative changes, computed together.

A window expression per feature would give Spark some thirty frames for every input column. Here each row gets its recent
values as one array, with a single pass over the series, and all statistics come from these arrays in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .panel import chunked_series, fill_directional, step_window

STATISTICS = ("min", "max", "median", "std", "mean", "skew", "kurt", "var")


def window_statistics(values: np.ndarray) -> dict[str, np.ndarray]:
    """``STATISTICS`` of every row of a matrix, NaN where one of its values is missing. Spread and shape are those of
    samples: skewness needs three values, kurtosis four, and neither exists for equal values."""
    n = values.shape[1]
    mean = values.mean(1)
    ordered = np.sort(values, 1)
    missing = np.isnan(ordered[:, -1])
    low, high = np.where(missing, np.nan, ordered[:, 0]), ordered[:, -1]
    off = values - mean[:, None]
    square = off * off
    second, third, fourth = square.mean(1), (square * off).mean(1), (square * square).mean(1)
    second = np.where(low == high, 0.0, second)
    nothing = np.full(len(values), np.nan)
    var = second * n / (n - 1) if n > 1 else nothing
    spread = np.where(second > 0, second, np.nan)
    return {
        "min": low, "max": high, "median": np.where(missing, np.nan, (ordered[:, (n - 1) // 2] + ordered[:, n // 2]) / 2),
        "std": np.sqrt(var), "mean": mean,
        "skew": third / spread ** 1.5 * np.sqrt(n * (n - 1)) / (n - 2) if n > 2 else nothing,
        "kurt": ((n + 1) * (fourth / spread ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) if n > 3 else nothing,
        "var": var}


def features_of_past(past: np.ndarray, filled: np.ndarray, lags: Sequence[int], windows: Sequence[int],
                     periods: Sequence[int], shift: int) -> dict[str, np.ndarray]:
    """Features by name from matrices whose column k holds the value k steps back; NaN is missing."""
    out = {f"lag_{k}": past[:, k] for k in lags}
    with np.errstate(all="ignore"):
        for w in windows:
            out |= {f"roll{w}_{s}": v for s, v in window_statistics(past[:, shift:shift + w]).items()}
        for p in periods:
            base = filled[:, p:2 * p]
            change = filled[:, :p] / np.where(base == 0, np.nan, base) - 1
            out[f"pct{p}"] = change[:, 0]
            out |= {f"pct{p}_{s}": v for s, v in window_statistics(change).items()}
    return out


def panel_features(df: DataFrame, keys: list[str], order: list[str], cols: list[str], lags: Sequence[int] = range(1, 16),
                   windows: Sequence[int] = range(2, 15), periods: Sequence[int] = range(1, 15), shift: int = 1,
                   chunk_rows: int = 1_000_000) -> DataFrame:
    """Add features of the recent past of each of ``cols`` within the series of ``keys``, 245 per column by default.

    ``<col>_lag_<k>``: the value k rows back. ``<col>_roll<w>_<statistic>``: over the w rows that end ``shift`` rows back.
    ``<col>_pct<p>``: the relative change over p rows, after each gap took the last known value, and
    ``<col>_pct<p>_<statistic>`` over the last p such changes. A feature is null unless all its values are known; a change
    from 0 isn't. NaN counts as missing.

    Long series are cut into chunks of ``chunk_rows`` rows that carry the rows before them, so that each fits a task; only
    the filling of gaps passes over a series in one piece, holding one value.
    """
    reach = max([0, *lags, *(shift + w - 1 for w in windows)]) + 1
    filled_reach = 2 * max([0, *periods])
    plain = df
    for i, c in enumerate(cols):
        value = F.col(c).cast("double")
        plain = plain.withColumn(f"_value{i}", F.when(~F.isnan(value), value))
        plain = fill_directional(plain, keys, order, f"_value{i}", name=f"_filled{i}")
    chunks = chunked_series(plain, keys, order, max(reach, filled_reach), chunk_rows)
    steps = step_window([*keys, "_chunk"], order)

    def past(name: str, many: int):
        return F.array(*[F.lag(name, k).over(steps) for k in range(many)]).alias(f"{name}_past")

    rows = chunks.select("_core", *df.columns, *[past(f"_value{i}", reach) for i in range(len(cols))],
                         *[past(f"_filled{i}", filled_reach) for i in range(len(cols))]).filter("_core").drop("_core")
    kept, width = len(df.columns), len(cols)
    none = np.zeros((0, reach)), np.zeros((0, filled_reach))
    names = [f"{c}_{n}" for c in cols for n in features_of_past(*none, lags, windows, periods, shift)]
    if taken := set(names) & set(df.columns):
        raise ValueError(f"the table has these columns already: {sorted(taken)}")

    def matrix(column: pa.Array, many: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), many)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(width):
                history = matrix(batch.column(kept + i), reach), matrix(batch.column(kept + width + i), filled_reach)
                found += features_of_past(*history, lags, windows, periods, shift).values()
            yield pa.RecordBatch.from_arrays(batch.columns[:kept] + [pa.array(v, pa.float64(), from_pandas=True) for v in found],
                                             batch.schema.names[:kept] + names)

    return rows.mapInArrow(run, StructType(df.schema.fields + [StructField(name, DoubleType()) for name in names]))
