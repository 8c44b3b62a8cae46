"""Bins of a column chosen by how well they separate a label: chi-square merging and best-KS splitting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9


def chi_square(rows: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Statistic of every two neighbouring bins by hit or miss; 0 where a total is 0."""
    a, c = hits[:-1].astype(float), hits[1:].astype(float)
    b, d = (rows - hits)[:-1].astype(float), (rows - hits)[1:].astype(float)
    below = (a + b) * (c + d) * (a + c) * (b + d)
    return np.divide((a + b + c + d) * (a * d - b * c) ** 2, below, out=np.zeros(len(a)), where=below > 0)


def merge_by_chi_square(rows: np.ndarray, hits: np.ndarray, n: int) -> np.ndarray:
    """First value of each bin: starting from single values, the most alike neighbours merge until ``n`` bins are left."""
    starts = np.arange(len(rows))
    while len(starts) > n:
        alike = chi_square(rows, hits)
        i = int(np.argmax(alike <= alike.min() + TIE))
        rows, hits = (np.concatenate([x[:i], [x[i] + x[i + 1]], x[i + 2:]]) for x in (rows, hits))
        starts = np.delete(starts, i + 1)
    return starts


def split_by_ks(rows: np.ndarray, hits: np.ndarray, n: int) -> np.ndarray:
    """First value of each bin: starting from one bin, the largest that can be split is cut where the cumulative shares of
    hits and misses differ most."""
    starts, misses = [0], rows - hits
    while len(starts) < n:
        ends = [*starts[1:], len(rows)]
        able = [(-rows[a:b].sum(), a, b) for a, b in zip(starts, ends) if b - a > 1 and hits[a:b].any() and misses[a:b].any()]
        if not able:
            break
        _, a, b = min(able)
        apart = np.abs(hits[a:b].cumsum() / hits[a:b].sum() - misses[a:b].cumsum() / misses[a:b].sum())[:-1]
        starts = sorted([*starts, a + 1 + int(np.argmax(apart >= apart.max() - TIE))])
    return np.array(starts)


METHODS = {"chi": merge_by_chi_square, "ks": split_by_ks}


def label_bins(df: DataFrame, cols: list[str], label: str, n: int = 5) -> DataFrame:
    """At most ``n`` bins of each whole-number column by both methods, with their range, ``rows`` and ``conversions`` (label 1).

    Rows without a label or a value don't count. The rows are first summed per distinct value; one task then bins a column,
    so a column should have no more distinct values than fit a task. Ties go to the lowest values.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("value")) for c in cols]))
    counts = (df.filter(F.col(label).isNotNull()).select(F.col(label).alias("_label"), values.alias("_v")).filter("_v.value is not null")
              .groupBy("_v.column", "_v.value").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_label") == 1).alias("hits")))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        value, rows, hits = (pdf[c].to_numpy() for c in ("value", "rows", "hits"))
        out = []
        for name, cut in METHODS.items():
            starts = cut(rows, hits, n)
            out.append(pd.DataFrame({
                "column": pdf["column"].iloc[0], "method": name, "bin": range(len(starts)), "lo": value[starts],
                "hi": value[np.append(starts[1:], len(value)) - 1], "rows": np.add.reduceat(rows, starts),
                "conversions": np.add.reduceat(hits, starts)}))
        return pd.concat(out)

    return counts.groupBy("column").applyInPandas(run, "column string, method string, bin int, lo int, hi int, rows long, conversions long")
