"""Moment corrections and safe arithmetic as column expressions.

Spark's ``skewness`` and ``kurtosis`` return the population coefficients g1 and g2. The sample-adjusted forms
used throughout this package (the adjusted Fisher-Pearson skewness and the bias-corrected excess kurtosis)
are derived from them with the sample size n.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col_(a), col_(b))


def adjusted_skew(g1: Column, n: Column, lo: Column | None = None, hi: Column | None = None) -> Column:
    """Adjusted Fisher-Pearson skewness from the population g1: g1 * sqrt(n(n-1)) / (n-2), n >= 3.

    ``lo`` / ``hi`` (min and max of the same values) make a constant input NULL instead of a rounding artefact.
    """
    n = n.cast("double")
    out = F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    if lo is not None and hi is not None:
        out = F.when(lo == hi, F.lit(None).cast("double")).otherwise(out)
    return out


def corrected_kurt(g2: Column, n: Column, lo: Column | None = None, hi: Column | None = None) -> Column:
    """Bias-corrected excess kurtosis from the population excess g2: ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)), n >= 4."""
    n = n.cast("double")
    out = F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    if lo is not None and hi is not None:
        out = F.when(lo == hi, F.lit(None).cast("double")).otherwise(out)
    return out


def skew_of(c, over=None) -> Column:
    """Adjusted skewness of column ``c`` as an aggregate, or over a window spec."""
    c = col_(c)
    parts = [F.skewness(c), F.count(c), F.min(c), F.max(c)]
    if over is not None:
        parts = [p.over(over) for p in parts]
    return adjusted_skew(parts[0], parts[1], parts[2], parts[3])


def kurt_of(c, over=None) -> Column:
    c = col_(c)
    parts = [F.kurtosis(c), F.count(c), F.min(c), F.max(c)]
    if over is not None:
        parts = [p.over(over) for p in parts]
    return corrected_kurt(parts[0], parts[1], parts[2], parts[3])


def finite_or_null(c) -> Column:
    """NaN and +-inf become NULL; NULL is the only missing value in this package."""
    c = col_(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)
