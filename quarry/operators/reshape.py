"""Exact quantiles without a single-task sort, and what builds on them: capped tails and the stability index;
also the Box-Cox transform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import prefix_sums
from .relational import with_one_row

# Shares of empty bins are raised to this, so that the logarithm stays finite.
LEAST_SHARE = 0.0001


def number(c) -> Column:
    """The column with NaN as null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def lower_quantile(df: DataFrame, col: str, share: float, name: str) -> DataFrame:
    """One row: the smallest value such that at least ``share`` of the non-null values are no larger."""
    counts = df.select(number(col).alias("v")).filter("v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    upto = with_one_row(prefix_sums(counts, "v", ["n"], exclusive=False), counts.agg(F.sum("n").alias("total")))
    # Rounding first keeps 0.07 x 100 at 7.
    return upto.filter(F.col("n_upto") >= F.round(F.col("total") * share, 6)).agg(F.min("v").alias(name))


def cap_tail(df: DataFrame, cols: list[str], share: float = 0.99) -> DataFrame:
    """Values above a column's ``share`` quantile become that quantile; nulls stay null and NaN becomes null."""
    out = df
    for c in cols:
        out = with_one_row(out, lower_quantile(df, c, share, "_cap"))
        out = out.withColumn(c, F.when(number(c) > F.col("_cap"), F.col("_cap")).otherwise(number(c))).drop("_cap")
    return out


def stability_index(df: DataFrame, expected: Column, cols: list[str], bins: int = 10) -> DataFrame:
    """Population stability index of each column between the rows where ``expected`` holds and the others.

    Bins end at the quantiles of the expected values. All columns share one sort of their distinct values; returns
    ``column``, ``n_expected``, ``n_actual`` and ``psi`` (null when a side has no values).
    """
    long = df.select(expected.alias("_side"), *[number(F.col(c).cast("double")).alias(c) for c in cols]).unpivot(
        "_side", cols, "column", "value")
    has = F.col("value").isNotNull()
    counts = long.groupBy("column", "value").agg(F.count_if(has & F.col("_side")).alias("e"),
                                                 F.count_if(has & ~F.col("_side")).alias("a"))
    upto = prefix_sums(counts.withColumn("_key", F.struct("column", "value")), "_key", ["e"], exclusive=False).drop("_key")
    totals = upto.groupBy("column").agg(F.min(F.col("e_upto") - F.col("e")).alias("base"), F.sum("e").alias("n_expected"),
                                        F.sum("a").alias("n_actual"))
    placed = upto.join(totals, "column")
    reached = (F.col("e_upto") - F.col("base")) * bins
    edges = placed.filter("e > 0").groupBy("column").agg(F.array_distinct(F.array(
        *[F.min(F.when(reached >= F.col("n_expected") * j, F.col("value"))) for j in range(1, bins)])).alias("edges"))
    binned = (placed.join(edges, "column", "left")
              .withColumn("bin", F.size(F.filter("edges", lambda x: x < F.col("value"))))
              .groupBy("column", "n_expected", "n_actual", "bin").agg(F.sum("e").alias("e"), F.sum("a").alias("a")))
    e, a = (F.greatest(F.try_divide(F.col(side), F.col(total)), F.lit(LEAST_SHARE))
            for side, total in (("e", "n_expected"), ("a", "n_actual")))
    both = (F.col("n_expected") > 0) & (F.col("n_actual") > 0)
    return binned.groupBy("column", "n_expected", "n_actual").agg(F.sum(F.when(both, (a - e) * F.log(a / e))).alias("psi"))


def box_cox(value: Column, power: Column) -> Column:
    return F.when(power == 0, F.log(value)).otherwise((F.pow(value, power) - 1) / power)


def box_cox_transform(df: DataFrame, col: str, missing: tuple = (), grid: tuple = tuple(i / 10 for i in range(-20, 21))
                      ) -> DataFrame:
    """Add ``lambda``, the most likely power of ``grid`` (ties: the smallest), and ``{col}_boxcox``.

    Values that are null, not finite, not above 0 or listed in ``missing`` get null. With fewer than two distinct
    usable values, both columns are null. All powers are judged in one aggregate.
    """
    value = F.when((F.col(col) > 0) & (F.col(col) < float("inf")) & ~F.col(col).isin(*missing), F.col(col))
    logs, n = F.sum(F.log(value)), F.count(value)
    fits = F.array(*[F.struct(((g - 1) * logs - n / 2 * F.log(F.var_pop(box_cox(value, F.lit(float(g)))))).alias("fit"),
                              F.lit(-float(g)).alias("less")) for g in grid])
    best = df.agg(F.when(F.min(value) < F.max(value), -F.array_max(fits)["less"]).alias("lambda"))
    return with_one_row(df, best).withColumn(f"{col}_boxcox", box_cox(value, F.col("lambda")))
