"""Blending and voting of several predictions; all row-local column expressions (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blend(df: DataFrame, preds, weights=None) -> DataFrame:
    """Mean, weighted sum (weights not renormalised) and log-average of prediction columns."""
    preds = list(preds)
    weights = list(weights) if weights else [1.0 / len(preds)] * len(preds)
    mean = sum(F.col(p) for p in preds) / len(preds)
    weighted = sum(F.col(p) * w for p, w in zip(preds, weights))
    positive = None
    for p in preds:
        c = F.col(p) > 0
        positive = c if positive is None else positive & c
    logavg = F.when(positive, F.exp(sum(F.log(F.col(p)) for p in preds) / len(preds)))
    return df.withColumns({"mean": mean, "weighted": weighted, "logavg": logavg})


def vote(df: DataFrame, preds, weights=None) -> DataFrame:
    """Plurality (ties by the smaller class), absolute majority (more than half of the votes, else NULL)
    and weighted vote (ties by the smaller class) over class-prediction columns."""
    preds = list(preds)
    weights = list(weights) if weights else [1.0] * len(preds)
    cands = F.array(*[F.col(p) for p in preds])

    def tally(c, ws):
        return sum(F.when(F.col(p) == c, F.lit(float(w))).otherwise(F.lit(0.0)) for p, w in zip(preds, ws))

    def best(ws):
        scored = F.transform(F.filter(cands, lambda c: c.isNotNull()),
                             lambda c: F.struct((-tally(c, ws)).alias("v"), c.alias("c")))
        return F.array_min(scored)["c"]

    ones = [1.0] * len(preds)
    plural = best(ones)
    n_votes = sum(F.col(p).isNotNull().cast("double") for p in preds)
    majority = F.when(tally(plural, ones) > n_votes / 2, plural)
    return df.withColumns({"plurality": plural, "majority": majority, "weighted": best(weights)})
