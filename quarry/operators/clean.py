"""Cleaning, imputation, scaling and outlier handling.

Fitted statistics are computed by one global aggregate (one row) and attached with a broadcast of that one
row, so fitting costs one pass over the data and applying it costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import finite_or_null, safe_div
from .quantiles import exact_quantiles, group_quantiles, quantile_row
from .relational import with_one_row


def normalize_missing(df: DataFrame, cols, sentinels=()) -> DataFrame:
    """NaN, +-inf and the given sentinel codes become NULL."""
    out = {}
    for c in cols:
        e = finite_or_null(c)
        if sentinels:
            e = F.when(F.col(c).isin(*sentinels), F.lit(None).cast("double")).otherwise(e)
        out[c] = e
    return df.withColumns(out)


def _statistics(df: DataFrame, cols, strategy: str, name: str, keys=()) -> DataFrame:
    """The fill value of each column, over the whole frame (one row) or per group. Texts take their most frequent value."""
    if strategy not in ("mean", "median", "mode"):
        raise ValueError(f"unknown fill strategy {strategy!r}")
    types = dict(df.dtypes)
    middle = [c for c in cols if strategy == "median" and types[c] != "string"]
    rest = [(F.avg(c) if strategy == "mean" and types[c] != "string" else F.mode(c, True)).alias(name.format(col=c))
            for c in cols if c not in middle]
    found = df.groupBy(*keys).agg(*rest) if rest else None
    if not middle:
        return found
    medians = group_quantiles(df, list(keys), middle, 0.5, name) if keys else quantile_row(df, middle, 0.5, name)
    if found is None:
        return medians
    return found.join(medians, list(keys), "left") if keys else with_one_row(found, medians)


def fill_constant(df: DataFrame, cols, numeric=0, text="0") -> DataFrame:
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(text if types[c] == "string" else numeric)
                                         .cast(types[c])) for c in cols})


def fill_statistic(df: DataFrame, cols, strategy: str = "mean", fit: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with a column statistic fitted on ``fit`` (default: the frame itself). 'mode' picks the
    most frequent value, ties by the smallest."""
    fit = fit if fit is not None else df
    types = dict(df.dtypes)
    out = with_one_row(df, _statistics(fit, cols, strategy, "_fill_{col}"))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(types[c])) for c in cols}).drop(
        *[f"_fill_{c}" for c in cols])


def fill_by_group(df: DataFrame, keys, cols, strategy: str = "mean") -> DataFrame:
    """Fill NULLs from the row's own group, falling back to the whole column when the group has no value."""
    types = dict(df.dtypes)
    grp = _statistics(df, cols, strategy, "_g_{col}", keys)
    out = with_one_row(df.join(grp, list(keys), "left"), _statistics(df, cols, strategy, "_a_{col}"))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_g_{c}").cast(types[c]),
                                          F.col(f"_a_{c}").cast(types[c])) for c in cols}).drop(
        *[f"_g_{c}" for c in cols], *[f"_a_{c}" for c in cols])


def fill_missing(df: DataFrame, cols, strategy: str, keys=None) -> DataFrame:
    if strategy == "constant":
        return fill_constant(df, cols)
    if strategy == "group":
        raise ValueError("use fill_by_group with the statistic to take per group")
    return fill_statistic(df, cols, strategy)


def scale(df: DataFrame, cols, kind: str = "standard", fit: DataFrame | None = None, inverse: bool = False,
          stats: DataFrame | None = None):
    """Standard (population std), min-max, max-abs, 'zscore' (sample std) or 'log1p' scaling.

    Returns (scaled frame, one-row statistics frame). A zero spread gives 0. ``inverse`` maps back with the
    given ``stats``.
    """
    fit = fit if fit is not None else df
    if kind == "log1p":
        fn = F.expm1 if inverse else F.log1p
        return df.withColumns({c: fn(F.col(c)) for c in cols}), None
    if stats is None:
        parts = []
        for c in cols:
            if kind == "standard":
                parts += [F.avg(c).alias(f"_a_{c}"), F.stddev_pop(c).alias(f"_b_{c}")]
            elif kind == "zscore":
                parts += [F.avg(c).alias(f"_a_{c}"), F.stddev_samp(c).alias(f"_b_{c}")]
            elif kind == "minmax":
                parts += [F.min(c).alias(f"_a_{c}"), (F.max(c) - F.min(c)).alias(f"_b_{c}")]
            elif kind == "maxabs":
                parts += [F.lit(0.0).alias(f"_a_{c}"), F.max(F.abs(c)).alias(f"_b_{c}")]
            else:
                raise ValueError(f"unknown scaling kind {kind!r}")
        stats = fit.agg(*parts)
    out = with_one_row(df, stats)
    exprs = {}
    for c in cols:
        a, b = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        if inverse:
            exprs[c] = F.col(c) * b + a
        else:
            exprs[c] = F.when(b == 0, F.when(F.col(c).isNotNull(), F.lit(0.0))).otherwise(safe_div(F.col(c) - a, b))
    out = out.withColumns(exprs).drop(*[f"_a_{c}" for c in cols], *[f"_b_{c}" for c in cols])
    return out, stats


def iqr_fences(df: DataFrame, col: str, scale_: float = 3.0) -> DataFrame:
    """One row: q1, q3 (exact, linear interpolation) and the fences lo, hi."""
    found = F.max("quantiles")
    q = exact_quantiles(df, [col], [0.25, 0.75]).agg(found[0].alias("q1"), found[1].alias("q3"))
    return q.select("q1", "q3", (F.col("q1") - scale_ * (F.col("q3") - F.col("q1"))).alias("lo"),
                    (F.col("q3") + scale_ * (F.col("q3") - F.col("q1"))).alias("hi"))


def iqr_filter(df: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Keep rows whose value lies within the fences, or is NULL."""
    j = with_one_row(df, fences.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi")))
    return j.filter(F.col(col).isNull() | F.col(col).between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def outlier_report(df: DataFrame, col: str, fences: DataFrame) -> DataFrame:
    """Per tail ('low', 'high'): fences, count strictly beyond, and their mean, min, max."""
    j = with_one_row(df.select(col), fences.select("lo", "hi"))
    x = F.col(col)
    rows = []
    for tail, cond in (("low", x < F.col("lo")), ("high", x > F.col("hi"))):
        rows.append(j.groupBy("lo", "hi").agg(
            F.count_if(cond).alias("count"), F.avg(F.when(cond, x)).alias("mean"),
            F.min(F.when(cond, x)).alias("min"), F.max(F.when(cond, x)).alias("max"))
            .select(F.lit(tail).alias("tail"), "lo", "hi", "count", "mean", "min", "max"))
    # Fences exist even for an empty table; join keeps the tail rows when no value exists.
    return rows[0].unionByName(rows[1])


def zscore_flags(df: DataFrame, col: str, threshold: float = 2.2) -> DataFrame:
    """z with the sample std; flag = |z| > threshold. A NULL or zero std fails the job."""
    st = df.agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_s"))
    st = st.withColumn("_s", F.when(F.col("_s").isNull() | (F.col("_s") == 0),
                                    F.raise_error(F.lit("zscore: standard deviation is null or zero")))
                       .otherwise(F.col("_s")))
    j = with_one_row(df.filter(F.col(col).isNotNull()), st)
    z = (F.col(col) - F.col("_m")) / F.col("_s")
    return j.withColumn("z", z).withColumn("flag", F.abs(F.col("z")) > threshold).drop("_m", "_s")


def clip(df: DataFrame, cols, lo=None, hi=None) -> DataFrame:
    """Clamp to [lo, hi]; NULL stays NULL (unlike greatest(NULL, 0))."""
    out = {}
    for c in cols:
        e = F.col(c)
        if lo is not None:
            e = F.when(e < lo, F.lit(lo)).otherwise(e)
        if hi is not None:
            e = F.when(e > hi, F.lit(hi)).otherwise(e)
        out[c] = e
    return df.withColumns(out)


INT_TYPES = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2**31, 2**31 - 1),
             ("bigint", -2**63, 2**63 - 1)]
FLOAT_MAX = 3.4028234663852886e38


def downcast_plan(df: DataFrame) -> DataFrame:
    """For each numeric column the narrowest type whose range strictly contains its min and max.

    One aggregate of min and max per column; the decision is a projection of that one row, unpivoted.
    """
    numeric = [(c, t) for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    row = df.agg(*[F.min(c).alias(f"mn_{i}") for i, (c, _) in enumerate(numeric)],
                 *[F.max(c).alias(f"mx_{i}") for i, (c, _) in enumerate(numeric)])
    parts = []
    for i, (c, t) in enumerate(numeric):
        mn, mx = F.col(f"mn_{i}"), F.col(f"mx_{i}")
        if t in ("float", "double"):
            new = (F.when(mn.isNull(), F.lit(t))
                   .when((mn > -FLOAT_MAX) & (mx < FLOAT_MAX), F.lit("float")).otherwise(F.lit("double")))
        else:
            new = F.when(mn.isNull(), F.lit(t))
            for name, lo, hi in INT_TYPES:
                new = new.when((mn.cast("decimal(20,0)") > F.lit(lo).cast("decimal(20,0)"))
                               & (mx.cast("decimal(20,0)") < F.lit(hi).cast("decimal(20,0)")), F.lit(name))
            new = new.otherwise(F.lit(t))
        parts.append(F.struct(F.lit(c).alias("column"), F.lit(t).alias("old_type"), new.alias("new_type")))
    return row.select(F.inline(F.array(*parts)))


def apply_downcast(df: DataFrame, plan: DataFrame) -> DataFrame:
    types = {r["column"]: r["new_type"] for r in plan.collect()}
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
