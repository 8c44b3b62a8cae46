"""Running totals and exact quantiles of large columns, without a sort in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def prefix_sums(df: DataFrame, order_col: str, weights, exclusive: bool = True) -> DataFrame:
    """Running totals of ``weights`` in ``order_col`` order (values must be unique), computed without a
    single-partition window: a range-partitioned sort, running sums inside each partition, and offsets from
    the (small) per-partition totals. Adds ``{w}_before`` (exclusive) or ``{w}_upto`` columns."""
    weights = list(weights)
    ordered = df.orderBy(order_col).withColumn("_mid", F.monotonically_increasing_id())
    # Written once: the partitions of a second evaluation could differ, and rows would miss their offsets.
    checkpoint_dir(df.sparkSession)
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).checkpoint()
    inner = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select("*", *[F.sum(w).over(inner).alias(f"_l_{w}") for w in weights])
    totals = ordered.groupBy("_pid").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    across = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{w}").over(across), F.lit(0)).alias(f"_o_{w}") for w in weights])
    out = local.join(F.broadcast(offs), "_pid")
    suffix = "before" if exclusive else "upto"
    exprs = {}
    for w in weights:
        upto = F.col(f"_o_{w}") + F.col(f"_l_{w}")
        exprs[f"{w}_{suffix}"] = upto - F.col(w) if exclusive else upto
    return out.withColumns(exprs).drop("_mid", "_pid", *[f"_l_{w}" for w in weights], *[f"_o_{w}" for w in weights])


def exact_quantiles(df: DataFrame, cols: list[str], shares: list[float], by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``by``, ``column`` and ``quantiles``, an array with the quantile of each of ``shares``, interpolated between neighbours.

    The rows are first summed per distinct value. All columns and groups then share one distributed sort, so neither a long
    column nor a large group ends up in one task. A column without values has no row.
    """
    keys = [f"_by{i}" for i in range(len(by))]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    long = df.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], values.alias("_v")).select(*keys, "_v.*")
    counts = long.filter("value is not null").groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = prefix_sums(counts.withColumn("_key", F.struct(*keys, "column", "value")), "_key", ["n"], exclusive=False)
    group = F.struct(*keys, "column")
    upto = upto.select(group.alias("_group"), "value", "n", "n_upto")
    totals = upto.groupBy("_group").agg(F.min(F.col("n_upto") - F.col("n")).alias("base"), F.sum("n").alias("total"))
    placed = upto.join(totals, "_group").withColumn("reached", F.col("n_upto") - F.col("base"))

    def quantile(share: float) -> Column:
        place = F.lit(float(share)) * (F.col("total") - 1)
        low, high = (F.min(F.when(F.col("reached") > step, F.col("value"))) for step in (F.floor(place), F.ceil(place)))
        part = F.max(place - F.floor(place))
        return F.when(part == 0, low).otherwise((1 - part) * low + part * high)

    found = placed.groupBy("_group").agg(F.array(*[quantile(s) for s in shares]).alias("quantiles"))
    return found.select(*[F.col("_group")[k].alias(c) for k, c in zip(keys, by)], F.col("_group")["column"].alias("column"), "quantiles")


def quantile_row(df: DataFrame, cols: list[str], share: float, name: str = "{col}") -> DataFrame:
    """One row with the quantile of each column; null for a column without values."""
    return exact_quantiles(df, cols, [share]).agg(*[
        F.max(F.when(F.col("column") == c, F.col("quantiles")[0])).alias(name.format(col=c)) for c in cols])


def group_quantiles(df: DataFrame, by: list[str], cols: list[str], share: float, name: str = "{col}") -> DataFrame:
    """One row per group that has a value in any column, with the quantile of each."""
    return exact_quantiles(df, cols, [share], by).groupBy(*by).agg(*[
        F.max(F.when(F.col("column") == c, F.col("quantiles")[0])).alias(name.format(col=c)) for c in cols])
