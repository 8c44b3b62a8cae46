"""Rotor-temperature forecasting for the motor series: a direct model per horizon, a recursive one-step
model, the stacked anchor dataset, and per-series ARIMA.

History features come from the 24 values ending at an anchor, gathered per series with a bounded window
(``collect_list`` over 24 rows), so a series is never collected whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import panel as pn
from ..session import checkpoint_dir
from ..sources.tables import output_folder, write_new
from . import motor as mt

HISTORY = 24
HORIZON = 12


def history_features(h: Column) -> dict[str, Column]:
    """Features of a history array (oldest first, newest last): the level and its differences to recent
    values and window means. Shared by training, direct and recursive scoring."""
    n = F.size(h)
    last = F.element_at(h, -1)

    def back(k):
        return F.when(n > k, last - F.element_at(h, -(k + 1))).otherwise(F.lit(0.0))

    def mean_last(k):
        s = F.slice(h, F.greatest(n - k + 1, F.lit(1)), F.least(n, F.lit(k)))
        return last - F.aggregate(s, F.lit(0.0), lambda a, x: a + x) / F.size(s)
    feats = {"level": last}
    feats.update({f"d{k}": back(k) for k in (1, 2, 3, 6, 11)})
    feats.update({f"m{k}": mean_last(k) for k in (3, 6, 12, 24)})
    return feats


FEATURES = ["level", "d1", "d2", "d3", "d6", "d11", "m3", "m6", "m12", "m24"]


def with_histories(df: DataFrame) -> DataFrame:
    """Per series and rank: the forward-filled pm, the history array ending at that rank and the next 12
    true values (``y_1`` is rank - 1)."""
    s = df.select("session_id", "rank", "pm")
    s = pn.fill_directional(s, ["session_id"], [F.col("rank").desc()], "pm", "forward", name="pmf")
    w = Window.partitionBy("session_id").orderBy(F.col("rank").desc())
    hist = F.collect_list("pmf").over(w.rowsBetween(-(HISTORY - 1), 0))
    out = s.withColumn("hist", hist)
    return out.withColumns({f"y_{h}": F.lead("pm", h).over(w) for h in range(1, HORIZON + 1)})


def known_series(df: DataFrame) -> DataFrame:
    future = df.filter(F.col("rank") <= HORIZON).groupBy("session_id").agg(F.count("pm").alias("_k"))
    return future.filter(F.col("_k") == HORIZON).select("session_id")


def series_to_forecast(df: DataFrame) -> DataFrame:
    future = df.filter(F.col("rank") <= HORIZON).groupBy("session_id").agg(F.count("pm").alias("_k"))
    return df.select("session_id").distinct().join(future, "session_id", "left").filter(
        F.coalesce(F.col("_k"), F.lit(0)) < HORIZON).select("session_id")


def training_rows(hist: DataFrame, series: DataFrame, min_anchor: int = HORIZON + 1) -> DataFrame:
    """Anchors at or above rank 13 of fully known series with a full history and all 12 targets."""
    rows = hist.join(series, "session_id", "left_semi").filter(
        (F.col("rank") >= min_anchor) & (F.size("hist") == HISTORY))
    for h in range(1, HORIZON + 1):
        rows = rows.filter(F.col(f"y_{h}").isNotNull())
    return rows.withColumns(history_features(F.col("hist")))


def fit_direct(train: DataFrame, reg: float = 1e-3) -> dict:
    """One linear model per horizon for the change from the anchor level."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train).persist()
    models = {}
    for h in range(1, HORIZON + 1):
        data = assembled.withColumn("target", F.col(f"y_{h}") - F.col("level"))
        models[h] = LinearRegression(featuresCol="features", labelCol="target", regParam=reg).fit(data)
    assembled.unpersist()
    return models


def predict_direct(models: dict, anchors: DataFrame) -> DataFrame:
    """(session_id, horizon, pm) from anchor rows carrying the history features. Every anchor meets all models in one pass."""
    x = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(anchors)
    for h, m in models.items():
        x = m.copy({m.predictionCol: f"_change{h}"}).transform(x)
    steps = [F.struct(F.lit(h).alias("horizon"), (F.col("level") + F.col(f"_change{h}")).alias("pm")) for h in models]
    return x.select("session_id", F.explode(F.array(*steps)).alias("_step")).select("session_id", "_step.*")


def _split_known(df: DataFrame, seed: int = 2023):
    known = known_series(df)
    hashed = known.withColumn("_v", F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(5)) == 0)
    return hashed.filter(~F.col("_v")).select("session_id"), hashed.filter(F.col("_v")).select("session_id")


def anchor_rows(hist: DataFrame, series: DataFrame, anchor: int = HORIZON + 1) -> DataFrame:
    return (hist.join(series, "session_id", "left_semi").filter((F.col("rank") == anchor) & (F.size("hist") > 0))
            .withColumns(history_features(F.col("hist"))))


def with_fallback(pred: DataFrame, df: DataFrame, series: DataFrame) -> DataFrame:
    """Every series to forecast gets all 12 horizons; missing predictions repeat the last known value at or
    above rank 13, or the series mean."""
    known = df.filter(F.col("rank") > HORIZON).groupBy("session_id").agg(
        F.min_by("pm", F.when(F.col("pm").isNotNull(), F.col("rank"))).alias("_last"), F.avg("pm").alias("_mean"))
    grid = series.select("session_id", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("horizon"))
    j = grid.join(pred, ["session_id", "horizon"], "left").join(known, "session_id", "left")
    return j.select("session_id", F.col("horizon").cast("int"),
                    F.coalesce("pm", "_last", "_mean", F.lit(0.0)).alias("pm"))


def motor_temperature_horizon_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rotor temperature for the next 12 steps of every series whose future is unknown (direct models). Written to ``out_dir``,
    by default a fresh folder below the shared one."""
    df = mt.motor(spark, data_dir)
    hist = with_histories(df).persist()
    models = fit_direct(training_rows(hist, known_series(df)))
    targets = series_to_forecast(df)
    pred = predict_direct(models, anchor_rows(hist, targets))
    return write_new(with_fallback(pred, df, targets), f"{output_folder(spark, out_dir, 'motor-forecast')}/forecasts")


def horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE over the 12 horizons on a held-out fifth of the known series, for the model and for repeating
    pm at rank 13. Training and validation series are disjoint."""
    df = mt.motor(spark, data_dir)
    hist = with_histories(df).persist()
    train_ids, valid_ids = _split_known(df)
    models = fit_direct(training_rows(hist, train_ids))
    anchors = anchor_rows(hist, valid_ids)
    pred = predict_direct(models, anchors)
    truth = anchors.select("session_id", F.col("level").alias("naive"),
                           F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"y_{h}").alias("y"))
                                               for h in range(1, HORIZON + 1)])).alias("_t")).select("session_id", "naive", "_t.*")
    j = truth.join(pred, ["session_id", "horizon"])
    return j.agg(F.avg(F.abs(F.col("pm") - F.col("y"))).alias("mae"), F.avg(F.abs(F.col("naive") - F.col("y"))).alias("naive_mae"),
                 F.countDistinct("session_id").alias("series"))


def fit_one_step(train: DataFrame, reg: float = 1e-3):
    """Linear model of the next step's change from the level."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train).withColumn(
        "target", F.col("y_1") - F.col("level"))
    return LinearRegression(featuresCol="features", labelCol="target", regParam=reg).fit(data)


def recursive(model, state: DataFrame, steps: int = HORIZON, checkpoint_every: int = 4) -> DataFrame:
    """Predict one step, append it to the history array, rebuild the features and repeat. The state is one
    row per series (a 24-value array); lineage is cut with a reliable checkpoint every few steps."""
    checkpoint_dir(state.sparkSession)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    preds = None
    cur = state.select("session_id", "hist")
    for h in range(1, steps + 1):
        x = assembler.transform(cur.withColumns(history_features(F.col("hist"))))
        step = model.transform(x).select("session_id", "hist", (F.col("level") + F.col("prediction")).alias("_p"))
        out = step.select("session_id", F.lit(h).alias("horizon"), F.col("_p").alias("pm"))
        preds = out if preds is None else preds.unionByName(out)
        nxt = F.concat(F.col("hist"), F.array("_p"))
        cur = step.select("session_id", F.slice(nxt, F.greatest(F.size(nxt) - HISTORY + 1, F.lit(1)), HISTORY).alias("hist"))
        if h % checkpoint_every == 0:
            cur = cur.checkpoint()
            preds = preds.checkpoint()
    return preds


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-step forecasts by applying the one-step model to its own predictions."""
    df = mt.motor(spark, data_dir)
    hist = with_histories(df).persist()
    model = fit_one_step(training_rows(hist, known_series(df)))
    targets = series_to_forecast(df)
    state = hist.join(targets, "session_id", "left_semi").filter(F.col("rank") == HORIZON + 1).filter(F.size("hist") > 0)
    return with_fallback(recursive(model, state), df, targets)


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    df = mt.motor(spark, data_dir)
    hist = with_histories(df).persist()
    train_ids, valid_ids = _split_known(df)
    model = fit_one_step(training_rows(hist, train_ids))
    anchors = anchor_rows(hist, valid_ids)
    pred = recursive(model, anchors.select("session_id", "hist"))
    truth = anchors.select("session_id", F.col("level").alias("naive"),
                           F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"y_{h}").alias("y"))
                                               for h in range(1, HORIZON + 1)])).alias("_t")).select("session_id", "naive", "_t.*")
    j = truth.join(pred, ["session_id", "horizon"])
    return j.agg(F.avg(F.abs(F.col("pm") - F.col("y"))).alias("mae"), F.avg(F.abs(F.col("naive") - F.col("y"))).alias("naive_mae"))


def motor_anchor_dataset(spark: SparkSession, data_dir: str, valid_anchor: int = 25, test_anchor: int = 13) -> DataFrame:
    """Training, validation and test rows: anchor windows (to the anchor only), offsets, recent values,
    statistics of the series up to the anchor and the 12 targets. Training anchors 37, 49, ... reach to the start
    of each series. Their targets lie at ranks 25 and above, so they never overlap the validation targets (13-24)."""
    df = mt.motor(spark, data_dir)

    def anchors(rank: Column) -> Column:
        return (rank == test_anchor) | (rank >= valid_anchor) & ((rank - valid_anchor) % HORIZON == 0)

    win = mt.anchor_window_features(df, "pm", anchors)
    off = mt.offset_window_features(df, "pm", anchors, offsets=(3, 6, 9, 12), windows=(3, 12))
    rec = mt.recent_and_targets(df, "pm", anchors)
    # Ranks at or above the anchor (its history), as a single-pass running frame over descending rank.
    w = Window.partitionBy("session_id").orderBy(F.col("rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
    stats = df.select("session_id", F.col("rank").alias("anchor"), F.avg("pm").over(w).alias("series_mean"),
                      F.stddev_samp("pm").over(w).alias("series_std"), F.min("pm").over(w).alias("series_min"),
                      F.max("pm").over(w).alias("series_max")).filter(anchors(F.col("anchor")))
    out = rec.join(win, ["session_id", "anchor"], "left").join(off, ["session_id", "anchor"], "left").join(
        stats, ["session_id", "anchor"], "left")
    split = F.when(F.col("anchor") == test_anchor, "test").when(F.col("anchor") == valid_anchor, "valid").otherwise("train")
    return out.withColumn("split", split)


ARIMA_SCHEMA = "product_id long, step int, forecast double, p int, d int, q int, aic double"


def _residuals(z: np.ndarray, order: int) -> np.ndarray:
    """One-step errors of a long autoregression; 0 where it has too little history."""
    x = np.column_stack([np.ones(len(z) - order)] + [z[order - k:len(z) - k] for k in range(1, order + 1)])
    return np.concatenate([np.zeros(order), z[order:] - x @ np.linalg.lstsq(x, z[order:], rcond=None)[0]])


def _design(z: np.ndarray, e: np.ndarray, p: int, q: int, first: int, last: int) -> np.ndarray:
    """Rows ``first`` to ``last`` of 1, the ``p`` values and the ``q`` errors before each."""
    return np.column_stack([np.ones(last - first)] + [z[first - k:last - k] for k in range(1, p + 1)]
                           + [e[first - k:last - k] for k in range(1, q + 1)])


class Arima:
    """ARIMA(p, d, q) by two-stage least squares: a long autoregression yields the errors, on which the second stage regresses
    next to the past values."""

    def __init__(self, y: np.ndarray, max_p: int = 6, max_d: int = 2, max_q: int = 6):
        """Choose the order by AIC. All orders are judged on the same steps, and by errors of ``y`` itself: differencing leaves
        one-step errors as they are."""
        n = len(y)
        self.long = max(1, min(12, n // 6))
        most = min(max(max_p, max_q), n // 12)
        first = max_d + self.long + most
        self.order, self.aic = (0, 0, 0), np.inf
        for d in range(max_d + 1):
            z = np.concatenate([np.zeros(d), np.diff(y, n=d)])
            e = np.concatenate([np.zeros(d), _residuals(z[d:], self.long)])
            for p in range(min(max_p, most) + 1):
                for q in range(min(max_q, most) + 1):
                    x = _design(z, e, p, q, first, n)
                    left = ((z[first:] - x @ np.linalg.lstsq(x, z[first:], rcond=None)[0]) ** 2).sum()
                    aic = (n - first) * np.log(max(left / (n - first), 1e-12)) + 2 * (p + q + 2)
                    if aic < self.aic - 1e-9:
                        self.order, self.aic = (p, d, q), aic

    def fit(self, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coefficients of the chosen order on ``y``, with the differenced values and their errors."""
        p, d, q = self.order
        z = np.diff(y, n=d)
        e, first = _residuals(z, self.long), self.long + max(p, q)
        return np.linalg.lstsq(_design(z, e, p, q, first, len(z)), z[first:], rcond=None)[0], z, e

    def forecast(self, y: np.ndarray, horizon: int, refit: bool = False) -> np.ndarray:
        """The next values. With ``refit`` the coefficients are fitted anew after every step, its forecast included."""
        p, d, q = self.order
        weights, z, e = self.fit(y)
        for _ in range(horizon):
            step = _design(np.append(z, 0), np.append(e, 0), p, q, len(z), len(z) + 1) @ weights
            # Undo the differences: the next value is the forecast plus the last value at every level.
            y = np.append(y, step[0] + sum(np.diff(y, n=k)[-1] for k in range(d)))
            if refit:
                weights, z, e = self.fit(y)
            else:
                z, e = np.append(z, step), np.append(e, 0.0)
        return y[-horizon:]


def _arima_series(pdf: pd.DataFrame, horizon: int, max_p: int, max_d: int, max_q: int, refit: bool) -> pd.DataFrame:
    y = pdf.sort_values("date")["label"].to_numpy(dtype=float)
    if len(y) < 24:  # too short for any order
        forecast, order, aic = np.repeat(y[-1] if len(y) else 0.0, horizon), (0, 0, 0), np.nan
    else:
        model = Arima(y, max_p, max_d, max_q)
        forecast, order, aic = model.forecast(y, horizon, refit), model.order, model.aic
    return pd.DataFrame({"product_id": int(pdf["product_id"].iloc[0]), "step": range(1, horizon + 1), "forecast": forecast,
                         **dict(zip("pdq", order)), "aic": aic})


def arima_forecast(spark: SparkSession, data_dir: str, horizon: int = 12, max_p: int = 6, max_d: int = 2, max_q: int = 6,
                   refit: bool = False) -> DataFrame:
    """Per product, ARIMA with the order chosen by AIC on the densified daily demand, 12 steps ahead, optionally refitted after
    each. Each product is one grouped ``applyInPandas`` call holding only that product's days."""
    from . import demand as dm
    daily = dm.demand_densify(spark, data_dir).select("product_id", "date", "label")
    return daily.groupBy("product_id").applyInPandas(
        lambda pdf: _arima_series(pdf, horizon, max_p, max_d, max_q, refit), ARIMA_SCHEMA)
