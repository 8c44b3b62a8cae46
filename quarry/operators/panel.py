"""Window features on long panels (one row per entity and time step).

All windows are partitioned by the entity key, so one shuffle on the key serves every feature of a stage;
expressions that share a window spec are planned into one Window operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import adjusted_skew, col_, corrected_kurt, safe_div
from ..session import checkpoint_dir
from .quantiles import group_quantiles

ROLL_STATS = ("mean", "min", "max", "median", "std", "skew", "kurt")


def step_window(keys, order):
    return Window.partitionBy(*keys).orderBy(*order)


def reversed_running(keys, order):
    """The frame "this row and every later row" written as a running frame over descending order, which
    Spark evaluates in one pass (an unbounded-following frame is recomputed for every row)."""
    desc = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    return Window.partitionBy(*keys).orderBy(*desc).rowsBetween(Window.unboundedPreceding, 0)


def series_positions(df: DataFrame, keys, order, name: str = "_ord") -> DataFrame:
    """The 0-based position of every row within its entity in ``order``, without a per-entity window.

    Rows are range-sorted by (keys, order), so a long entity spreads over several partitions; each partition
    numbers its rows, and per entity the running total of its row counts in the earlier partitions (one
    small row per partition and entity) gives the offset."""
    keys, order = list(keys), list(order)
    checkpoint_dir(df.sparkSession)
    # The rows are sorted once and kept: a second sort could draw other range bounds and number rows differently.
    ordered = df.orderBy(*keys, *order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ordered.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = offsets.select(F.col("_pid").alias("_part"), F.struct(*keys).alias("_entity"), "_off", "_first")
    out = ordered.join(offsets, (F.col("_pid") == F.col("_part")) & F.struct(*keys).eqNullSafe(F.col("_entity")))
    return out.withColumn(name, F.col("_off") + F.col("_pos") - F.col("_first")).drop(
        "_mid", "_pid", "_pos", "_off", "_first", "_part", "_entity")


def chunked_series(df: DataFrame, keys, order, look_back: int, chunk_rows: int) -> DataFrame:
    """Cut each entity's series into chunks of ``chunk_rows`` rows and copy the last ``look_back`` rows of
    every chunk into the next one, so windows reaching at most ``look_back`` rows back can run per
    (entity, ``_chunk``) and still see their whole frame. ``_core`` marks the rows each chunk answers for;
    one hot entity becomes many bounded tasks instead of one."""
    if look_back >= chunk_rows:
        raise ValueError("chunk_rows must exceed the look-back")
    pos = series_positions(df, keys, order)
    home = F.floor(F.col("_ord") / chunk_rows)
    spill = F.col("_ord") % chunk_rows >= chunk_rows - look_back
    x = pos.withColumn("_home", home).withColumn(
        "_chunk", F.explode(F.when(spill, F.array(home, home + 1)).otherwise(F.array(home))))
    return x.withColumn("_core", F.col("_chunk") == F.col("_home")).drop("_home", "_ord")


def lag_columns(keys, order, col: str, lags, name: str = "{col}_lag_{n}") -> dict[str, Column]:
    w = step_window(keys, order)
    return {name.format(col=col, n=n): F.lag(col, n).over(w) for n in lags}


def rolling_columns(keys, order, col: str, window: int, stats=ROLL_STATS, shift: int = 1,
                    name: str = "roll{w}_{stat}") -> dict[str, Column]:
    """Statistics over the ``window`` rows ending ``shift`` rows before the current one (shift 0 includes
    it). Every statistic is NULL unless the frame holds ``window`` non-null values (pandas' full-window rule)."""
    frame = step_window(keys, order).rowsBetween(-(shift + window - 1), -shift)
    c = F.col(col)
    n = F.count(c).over(frame)
    lo, hi = F.min(c).over(frame), F.max(c).over(frame)
    full = n == window
    exprs = {
        "mean": F.avg(c).over(frame), "min": lo, "max": hi, "sum": F.sum(c).over(frame),
        "median": F.percentile(c, 0.5).over(frame), "std": F.stddev_samp(c).over(frame),
        "skew": adjusted_skew(F.skewness(c).over(frame), n, lo, hi),
        "kurt": corrected_kurt(F.kurtosis(c).over(frame), n, lo, hi),
        "var": F.var_samp(c).over(frame),
    }
    return {name.format(col=col, w=window, stat=s): F.when(full, exprs[s]) for s in stats}


def fill_directional(df: DataFrame, keys, order, col: str, direction: str = "forward",
                     name: str | None = None) -> DataFrame:
    """Forward fill (latest earlier non-null) or backward fill (next later non-null) within each entity."""
    name = name or col
    w = step_window(keys, order)
    if direction == "forward":
        expr = F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    elif direction == "backward":
        # A running frame over descending order: Spark recomputes an unbounded-following frame per row.
        expr = F.last(col, ignorenulls=True).over(reversed_running(keys, order))
    else:
        raise ValueError(f"unknown fill direction {direction!r}")
    return df.withColumn(name, expr)


def interpolate_linear(df: DataFrame, keys, time: str, col: str, name: str | None = None) -> DataFrame:
    """Linear interpolation in time between the nearest non-null values on both sides; NULL where a side
    is missing."""
    name = name or col
    w = step_window(keys, [time])
    t = F.unix_micros(F.col(time).cast("timestamp")).cast("double")
    known = F.when(F.col(col).isNotNull(), F.struct(t.alias("t"), F.col(col).alias("v")))
    prev = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.last(known, ignorenulls=True).over(reversed_running(keys, [time]))
    tmp = df.withColumn("_prev", prev).withColumn("_next", nxt).withColumn("_t", t)
    interp = F.when(F.col(col).isNotNull(), F.col(col)).when(
        F.col("_next.t") == F.col("_prev.t"), F.col("_prev.v")).otherwise(
        F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
        * (F.col("_t") - F.col("_prev.t")) / (F.col("_next.t") - F.col("_prev.t")))
    return tmp.withColumn(name, interp).drop("_prev", "_next", "_t")


def pct_change_columns(keys, order, col: str, periods, name: str = "pct_{p}") -> dict[str, Column]:
    """x / lag(x, p) - 1; NULL when either side is NULL or the lag is 0."""
    w = step_window(keys, order)
    return {name.format(p=p): safe_div(F.col(col), F.lag(col, p).over(w)) - 1 for p in periods}


def group_transform(df: DataFrame, keys, col: str, stats=("sum", "mean", "std", "median", "max", "min"),
                    name: str = "{stat}") -> DataFrame:
    """Per-group statistics placed on every row (aggregate + join: skew-safe partial aggregation)."""
    fns = {"sum": F.sum, "mean": F.avg, "std": F.stddev_samp, "max": F.max, "min": F.min, "count": F.count}
    stats_df = df.groupBy(*keys).agg(*[fns[s](col).alias(name.format(stat=s)) for s in stats if s != "median"])
    if "median" in stats:
        stats_df = stats_df.join(group_quantiles(df, list(keys), [col], 0.5, name.format(stat="median")), list(keys), "left")
    return df.join(stats_df, list(keys), "left").select(*df.columns, *[name.format(stat=s) for s in stats])


def densify_days(df: DataFrame, keys, date: str) -> DataFrame:
    """One row per entity and every day from its first to its last day (the grid, without values)."""
    span = df.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    return span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(date))


def densify_hours(df: DataFrame, keys, time: str) -> DataFrame:
    """One row per entity and every hour from its first to its last time. The days are dealt out before they become hours:
    one task may hold the ends of all entities, but not all of their hours."""
    span = df.groupBy(*keys).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    days = span.select(*keys, "_hi", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("_day"))
    hours = F.sequence("_day", F.least("_hi", F.col("_day") + F.expr("INTERVAL 23 HOURS")), F.expr("INTERVAL 1 HOUR"))
    return days.repartition(*keys, "_day").select(*keys, F.explode(hours).alias(time))


def densify_months(df: DataFrame, keys, month: str) -> DataFrame:
    span = df.groupBy(*keys).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    return span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month))
