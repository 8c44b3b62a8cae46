"""Electric-motor sensor series (``motor``): padding and truncation of histories, anchor-window features,
recent values and horizon targets, outlier flags and linear fits of rotor temperature.

The time axis runs backwards: ``rank`` counts steps before the end, ranks 1-12 are the future. A window
that "ends at the anchor" therefore covers ranks a .. a+n-1. Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import adjusted_skew, corrected_kurt
from ..operators import clean as cl
from ..sources.schemas import MOTOR_SENSORS
from ..sources.tables import output_folder, read_table, write_new

WINDOWS = (3, 6, 12, 24)
ANCHORS = (13, 25)
STATS = ("mean_diff", "mean", "median", "min", "max", "std", "sum", "skew", "kurt")
MOTOR_COLS = ["session_id", "rank", "max", "pm", *MOTOR_SENSORS]


def motor(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "motor").distinct()


def pad_history(df: DataFrame, length: int = 373) -> DataFrame:
    """Series whose largest rank is below length-1 get copies of their oldest row at ranks
    max+1 .. length-1; ``max`` then holds the new largest rank on all their rows."""
    oldest = df.groupBy("session_id").agg(F.max_by(F.struct(*df.columns), F.col("rank")).alias("_o"))
    short = oldest.filter(F.col("_o.rank") < length - 1)
    extra = short.select(F.col("_o.*"), F.explode(F.sequence(F.col("_o.rank") + 1, F.lit(length - 1))).alias("_r"))
    extra = extra.withColumn("rank", F.col("_r")).drop("_r").select(*df.columns)
    padded_ids = short.select("session_id", F.lit(True).alias("_padded"))
    out = df.unionByName(extra).join(padded_ids, "session_id", "left")
    return out.withColumn("max", F.when(F.col("_padded"), F.lit(length - 1)).otherwise(F.col("max"))).drop(
        "_padded").select(*df.columns)


def truncate_history(df: DataFrame, cutoff: int = -1, frac: float = 0.8) -> DataFrame:
    """Keep ranks <= cutoff; cutoff -1 means int(frac * max) of each series."""
    c = F.floor(F.col("max") * frac) if cutoff == -1 else F.lit(cutoff)
    return df.filter(F.col("rank") <= c)


def motor_pad_truncate_history(spark: SparkSession, data_dir: str, mode: str = "pad", length: int = 373,
                               cutoff: int = -1) -> DataFrame:
    """Pad short series into the past ('pad') or cut each series at a cutoff rank ('truncate')."""
    df = motor(spark, data_dir)
    if mode == "pad":
        return pad_history(df, length).select(*MOTOR_COLS)
    if mode == "truncate":
        return truncate_history(df, cutoff).select(*MOTOR_COLS)
    raise ValueError(f"unknown mode {mode!r}")


MOTOR_PAD_TRUNCATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM motor),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY rank DESC) AS rn FROM d) WHERE rn = 1),
e AS (SELECT o.session_id, CAST(r AS INT) AS rank, o.max, o.pm, """ + ", ".join(f"o.{c}" for c in MOTOR_SENSORS) + """
      FROM o, range(o.rank + 1, 373) t(r) WHERE o.rank < 372),
u AS (SELECT session_id, rank, max, pm, """ + ", ".join(MOTOR_SENSORS) + """ FROM d UNION ALL SELECT * FROM e)
SELECT session_id, rank, CASE WHEN session_id IN (SELECT session_id FROM o WHERE rank < 372) THEN 372 ELSE max END AS max,
       pm, """ + ", ".join(MOTOR_SENSORS) + " FROM u"


def anchor_test(anchors):
    """Whether a rank is an anchor. ``anchors`` lists them, or is itself such a test, which has no largest anchor."""
    return anchors if callable(anchors) else lambda rank: rank.isin(*anchors)


def anchor_window_features(df: DataFrame, col: str = "pm", anchors=ANCHORS, windows=WINDOWS,
                           decay: float = 0.9, name: str = "w{n}_{stat}") -> DataFrame:
    """Statistics of ``col`` over the n ranks ending at each anchor (ranks a .. a+n-1), and decayed sums.

    Of listed anchors, only ranks that some window touches are read (a range filter that reaches the scan); one
    window pass per series then serves every anchor and window length. A statistic is NULL unless all n
    ranks exist with a non-null value.
    """
    part = df.select("session_id", "rank", col)
    if not callable(anchors):
        part = part.filter(F.col("rank").between(min(anchors), max(anchors) + max(windows) - 1))
    w = Window.partitionBy("session_id").orderBy("rank")
    x = F.col(col)
    cols = {}
    for n in windows:
        fr = w.rangeBetween(0, n - 1)
        cnt = F.count(x).over(fr)
        full = cnt == n
        mn, mx = F.min(x).over(fr), F.max(x).over(fr)
        oldest = F.last(x).over(fr)
        exprs = {
            "mean_diff": (x - oldest) / (n - 1), "mean": F.avg(x).over(fr),
            "median": F.percentile(x, 0.5).over(fr), "min": mn, "max": mx, "std": F.stddev_samp(x).over(fr),
            "sum": F.sum(x).over(fr), "skew": adjusted_skew(F.skewness(x).over(fr), cnt, mn, mx),
            "kurt": corrected_kurt(F.kurtosis(x).over(fr), cnt, mn, mx),
        }
        for stat in STATS:
            cols[name.format(n=n, stat=stat)] = F.when(full, exprs[stat])
    for n in windows:
        fr = w.rangeBetween(0, n - 1)
        weighted = F.sum(x * F.pow(F.lit(decay), F.col("rank").cast("double"))).over(fr)
        cols[f"decay{n}"] = F.when(F.count(x).over(fr) == n,
                                   weighted / F.pow(F.lit(decay), F.col("rank").cast("double")))
    out = part.select("session_id", "rank", *[e.alias(k) for k, e in cols.items()])
    return out.filter(anchor_test(anchors)(F.col("rank"))).withColumnRenamed("rank", "anchor")


def motor_anchor_window_features(spark: SparkSession, data_dir: str, anchors=ANCHORS) -> DataFrame:
    """Window statistics and decayed sums of rotor temperature ending at each anchor rank."""
    return anchor_window_features(motor(spark, data_dir), "pm", anchors)


def _anchor_sql() -> str:
    parts = []
    for n in WINDOWS:
        fr = f"OVER (PARTITION BY session_id ORDER BY rank RANGE BETWEEN CURRENT ROW AND {n - 1} FOLLOWING)"
        full = f"count(pm) {fr} = {n}"
        e = {"mean_diff": f"(pm - last_value(pm) {fr}) / {n - 1}", "mean": f"avg(pm) {fr}",
             "median": f"quantile_cont(pm, 0.5) {fr}", "min": f"min(pm) {fr}", "max": f"max(pm) {fr}",
             "std": f"stddev_samp(pm) {fr}", "sum": f"sum(pm) {fr}", "skew": f"skewness(pm) {fr}",
             "kurt": f"kurtosis(pm) {fr}"}
        parts += [f"CASE WHEN {full} THEN {e[s]} END AS w{n}_{s}" for s in STATS]
    for n in WINDOWS:
        fr = f"OVER (PARTITION BY session_id ORDER BY rank RANGE BETWEEN CURRENT ROW AND {n - 1} FOLLOWING)"
        parts.append(f"CASE WHEN count(pm) {fr} = {n} THEN sum(pm * pow(0.9, rank)) {fr} / pow(0.9, rank) END AS decay{n}")
    return ("WITH d AS (SELECT DISTINCT * FROM motor), f AS (SELECT session_id, rank, " + ", ".join(parts)
            + " FROM d) SELECT * EXCLUDE (rank), rank AS anchor FROM f WHERE rank IN (13, 25)")


def _reorder_anchor_sql(sql: str) -> str:
    cols = ", ".join(f"w{n}_{s}" for n in WINDOWS for s in STATS) + ", " + ", ".join(f"decay{n}" for n in WINDOWS)
    return f"SELECT session_id, anchor, {cols} FROM ({sql})"


MOTOR_ANCHOR_WINDOW_FEATURES_SQL = _reorder_anchor_sql(_anchor_sql())


def recent_and_targets(df: DataFrame, col: str = "pm", anchors=ANCHORS, recent: int = 12,
                       horizon: int = 12) -> DataFrame:
    """Per series and anchor: the last ``recent`` values (day_1 is the anchor) and the next ``horizon``
    values as targets (y_h at rank a - h). Each row is expanded only to the anchors whose span it lies in."""
    spans = F.filter(F.sequence(F.col("rank") - (recent - 1), F.col("rank") + horizon), anchor_test(anchors))
    x = df.select("session_id", "rank", col, F.explode(spans).alias("anchor"))
    x = x.withColumn("_off", F.col("rank") - F.col("anchor"))
    aggs = [F.max(F.when(F.col("_off") == k - 1, F.col(col))).alias(f"day_{k}") for k in range(1, recent + 1)]
    aggs += [F.max(F.when(F.col("_off") == -h, F.col(col))).alias(f"y_{h}") for h in range(1, horizon + 1)]
    out = x.groupBy("session_id", "anchor").agg(F.max((F.col("_off") == 0).cast("int")).alias("_has"), *aggs)
    return out.filter(F.col("_has") == 1).drop("_has")


def motor_recent_and_targets(spark: SparkSession, data_dir: str, anchors=ANCHORS) -> DataFrame:
    """Last 12 rotor temperatures and next 12 targets per series and anchor rank."""
    out = recent_and_targets(motor(spark, data_dir), "pm", anchors)
    return out.select("session_id", "anchor", *[f"day_{k}" for k in range(1, 13)], *[f"y_{h}" for h in range(1, 13)])


MOTOR_RECENT_AND_TARGETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM motor), a AS (SELECT session_id, rank AS anchor FROM d WHERE rank IN (13, 25))
SELECT a.session_id, a.anchor, """ + ", ".join(
    f"max(CASE WHEN d.rank = a.anchor + {k - 1} THEN d.pm END) AS day_{k}" for k in range(1, 13)) + ", " + ", ".join(
    f"max(CASE WHEN d.rank = a.anchor - {h} THEN d.pm END) AS y_{h}" for h in range(1, 13)) + """
FROM a JOIN d ON d.session_id = a.session_id AND d.rank BETWEEN a.anchor - 12 AND a.anchor + 11
GROUP BY a.session_id, a.anchor
"""


def offset_window_features(df: DataFrame, col: str = "pm", anchors=ANCHORS, offsets=(3, 6, 9, 12),
                           windows=WINDOWS) -> DataFrame:
    """The anchor-window statistics as they stood ``o`` steps before each anchor (anchor rank a + o),
    suffixed ``_o{o}``; one pass computes all shifted anchors, then they are aligned to the anchor."""
    is_anchor = anchor_test(anchors)
    if callable(anchors):
        def shifted(rank):
            return F.exists(F.array(*[rank - o for o in offsets]), is_anchor)
    else:
        shifted = sorted({a + o for a in anchors for o in offsets})
    feats = anchor_window_features(df, col, shifted, windows)
    out = None
    for o in offsets:
        part = feats.withColumn("anchor", F.col("anchor") - o).filter(is_anchor(F.col("anchor")))
        part = part.select("session_id", "anchor", *[F.col(c).alias(f"{c}_o{o}") for c in feats.columns
                                                    if c not in ("session_id", "anchor")])
        out = part if out is None else out.join(part, ["session_id", "anchor"], "full")
    return out


def motor_offset_window_features(spark: SparkSession, data_dir: str, anchors=ANCHORS) -> DataFrame:
    """Anchor-window statistics of rotor temperature 3, 6, 9 and 12 steps before each anchor."""
    return offset_window_features(motor(spark, data_dir), "pm", anchors)


def motor_zscore_flags(spark: SparkSession, data_dir: str, col: str = "pm", threshold: float = 2.2) -> DataFrame:
    """z-score (sample std) of rotor temperature per reading, flagged beyond the threshold."""
    out = cl.zscore_flags(motor(spark, data_dir), col, threshold)
    return out.select("session_id", "rank", "z", "flag")


ZSCORE_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM motor), s AS (SELECT avg(pm) AS m, stddev_samp(pm) AS sd FROM d)
SELECT session_id, rank, (pm - m) / sd AS z, abs((pm - m) / sd) > 2.2 AS flag FROM d, s WHERE pm IS NOT NULL
"""


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with rotor temperature and all eleven sensors present."""
    df = motor(spark, data_dir)
    return df.dropna(subset=["pm", *MOTOR_SENSORS])


def motor_linear_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordinary least squares of rotor temperature on the sensors (normal equations, aggregated on Spark)."""
    from ..operators.models import coefficient_table, fit_linear, predict_linear
    rows = regression_rows(spark, data_dir)
    model = fit_linear(rows, MOTOR_SENSORS, "pm")
    write_new(predict_linear(model, rows, MOTOR_SENSORS, "pm"), f"{output_folder(spark, out_dir, 'motor-fit')}/motor_ols_predictions")
    return coefficient_table(spark, model, MOTOR_SENSORS)


def motor_penalized_regression(spark: SparkSession, data_dir: str, alpha: float = 0.1,
                               l1_ratio: float = 0.5) -> DataFrame:
    """Ridge (l1_ratio 0), lasso (1) or elastic-net fit of rotor temperature on the unscaled sensors."""
    from ..operators.models import coefficient_table, fit_penalized
    rows = regression_rows(spark, data_dir)
    model = fit_penalized(rows, MOTOR_SENSORS, "pm", alpha, l1_ratio)
    return coefficient_table(spark, model, MOTOR_SENSORS)
