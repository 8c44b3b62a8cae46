"""Forecasting many series at once: hourly station temperature, monthly product demand, daily meter
values rolled up the area hierarchy, per-meter trend + weekly seasonality, and rotor temperature horizons.

Each forecaster is one job over all series (keyed aggregates and joins, or a grouped ``applyInPandas``
where a small per-series fit is needed), and each has a backtest that compares it with the naive
forecast the task names.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import with_one_row
from ..sources.tables import output_folder, read_table, write_new
from . import demand as dm
from . import meters as me
from . import weather as wx

# ---------------------------------------------------------------- hourly station temperature


def _ts(s: str):
    return F.lit(s).cast("timestamp_ntz")


def temperature_forecast(clean: DataFrame, cutoff: str, hours: int) -> DataFrame:
    """Forecast every station's temperature for ``hours`` hours from ``cutoff``, using rows before it.

    forecast(t) = last year's smoothed daily mean around t (a +-3 day window) + the current anomaly (the
    last 14 days against the same 14 days a year earlier) + the station's recent hour-of-day profile (last
    30 days). Missing parts fall back to the recent level, then to the station mean, so it is never NULL.
    """
    c = _ts(cutoff)
    hist = clean.filter(F.col("temperature").isNotNull() & (F.col("time") < c)).select(
        "station", "time", "temperature", F.to_date("time").alias("d"))
    daily = hist.groupBy("station", "d").agg(F.avg("temperature").alias("dm"))
    recent = hist.filter(F.col("time") >= c - F.expr("INTERVAL 30 DAYS"))
    prof = recent.join(daily, ["station", "d"]).groupBy("station", F.hour("time").alias("h")).agg(
        F.avg(F.col("temperature") - F.col("dm")).alias("profile"))
    last14 = hist.filter(F.col("time") >= c - F.expr("INTERVAL 14 DAYS")).groupBy("station").agg(
        F.avg("temperature").alias("level"))
    ly = hist.filter((F.col("time") >= F.add_months(c, -12) - F.expr("INTERVAL 14 DAYS"))
                     & (F.col("time") < F.add_months(c, -12))).groupBy("station").agg(F.avg("temperature").alias("ly_level"))
    station_mean = hist.groupBy("station").agg(F.avg("temperature").alias("smean"))
    stations = clean.select("station").distinct()
    grid = stations.select("station", F.explode(F.sequence(c, c + F.expr(f"INTERVAL {hours - 1} HOURS"),
                                                           F.expr("INTERVAL 1 HOUR"))).alias("time"))
    grid = grid.withColumn("_lyd", F.to_date(F.add_months(F.col("time"), -12))).withColumn("h", F.hour("time"))
    # Last year's daily mean smoothed over +-3 days: each day contributes to the 7 target days around it.
    spread = daily.select("station", F.explode(F.sequence(F.date_sub("d", 3), F.date_add("d", 3))).alias("_lyd"), "dm")
    ly_daily = spread.groupBy("station", "_lyd").agg(F.avg("dm").alias("ly_dm"))
    j = (grid.join(ly_daily, ["station", "_lyd"], "left").join(prof, ["station", "h"], "left")
         .join(last14, "station", "left").join(ly, "station", "left").join(station_mean, "station", "left"))
    anomaly = F.coalesce(F.col("level") - F.col("ly_level"), F.lit(0.0))
    base = F.coalesce(F.col("ly_dm") + anomaly, F.col("level"), F.col("smean"), F.lit(0.0))
    return j.select("station", "time", (base + F.coalesce("profile", F.lit(0.0))).alias("temperature"))


def station_temperature_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly temperature of every station for all of December 2021 (744 hours per station)."""
    out = temperature_forecast(wx.clean_weather(spark, data_dir), "2021-12-01 00:00:00", 744)
    return write_new(out, f"{output_folder(spark, out_dir, 'temperature')}/temperature_forecast")


def temperature_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2021-10-31 00:00:00",
                         hours: int = 744) -> DataFrame:
    """MAE of the forecast and of the same hour one year earlier on the held-out 31 days."""
    clean = wx.clean_weather(spark, data_dir)
    c = _ts(cutoff)
    truth = clean.filter(F.col("temperature").isNotNull() & (F.col("time") >= c)
                         & (F.col("time") < c + F.expr(f"INTERVAL {hours} HOURS"))).select("station", "time", F.col("temperature").alias("y"))
    fc = temperature_forecast(clean, cutoff, hours).withColumnRenamed("temperature", "f")
    last_year = clean.select("station", F.add_months("time", 12).alias("time"), F.col("temperature").alias("n"))
    j = truth.join(fc, ["station", "time"]).join(last_year, ["station", "time"], "left").filter(F.col("n").isNotNull())
    return j.agg(F.avg(F.abs(F.col("f") - F.col("y"))).alias("mae"), F.avg(F.abs(F.col("n") - F.col("y"))).alias("naive_mae"),
                 F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- monthly product demand

# Weights of the same month a year earlier, the rest being that of the last month; validation picks one.
SEASONAL_SHARES = (0.0, 1 / 3, 0.5, 2 / 3, 1.0)


def _month(s: str):
    return F.lit(s).cast("date")


def monthly_bases(dense: DataFrame, origin: str, horizons: int = 3) -> DataFrame:
    """What forecasts made at ``origin`` (the first forecast month) build on. Per product and ``horizon``: ``month``, the
    ``last`` month's units, and the ``seasonal`` ones of the same month a year earlier, or else the mean of the last three
    months. Both are at least 0."""
    o = _month(origin)
    lag = F.months_between(o, F.col("month")).cast("int")  # 1 = the month before the origin
    year_ago = F.array(*[F.max(F.when(lag == 13 - h, F.col("units"))) for h in range(1, horizons + 1)])
    stats = dense.filter(F.col("month") < o).groupBy("product_id").agg(
        F.max(F.when(lag == 1, F.col("units"))).alias("last"), F.avg(F.when(lag <= 3, F.col("units"))).alias("recent"),
        year_ago.alias("year_ago"))
    rows = stats.select("product_id", "last", "recent", F.posexplode("year_ago").alias("step", "seasonal"))
    return rows.select("product_id", (F.col("step") + 1).alias("horizon"), F.add_months(o, F.col("step")).alias("month"),
                       F.greatest(F.coalesce("last", F.lit(0.0)), F.lit(0.0)).alias("last"),
                       F.greatest(F.coalesce("seasonal", "recent", F.lit(0.0)), F.lit(0.0)).alias("seasonal"))


def _mixed(share: float):
    return share * F.col("seasonal") + (1 - share) * F.col("last")


def choose_share(dense: DataFrame, origins) -> float:
    """Rolling-origin validation: the seasonal share with the best mean accuracy over origins and horizons."""
    actual = dense.select("product_id", "month", F.col("units").alias("y"))
    tried = reduce(DataFrame.unionByName, [monthly_bases(dense, o).withColumn("origin", F.lit(o)) for o in origins])
    rows = tried.join(actual, ["product_id", "month"], "left").fillna(0.0, ["y"])
    errors = [F.sum(F.abs(_mixed(s) - F.col("y"))) for s in SEASONAL_SHARES]
    found = rows.groupBy("origin", "horizon").agg(F.sum("y").alias("y"), F.array(*errors).alias("errors")).filter("y > 0").collect()
    if not found:
        return 1.0
    return SEASONAL_SHARES[int(np.argmin(np.mean([np.array(r["errors"]) / r["y"] for r in found], axis=0)))]


def demand_forecast(daily: DataFrame, origin: str, validation_origins) -> DataFrame:
    """Forecast the three months from ``origin`` as a mean of the last month and the same month a year earlier, with the
    weights that did best at ``validation_origins``. Only days before ``origin`` count."""
    dense = dm.dense_monthly_units(daily.filter(F.col("date") < _month(origin)))
    return monthly_bases(dense, origin).select("product_id", "month", _mixed(choose_share(dense, validation_origins)).alias("units"))


def monthly_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units per product for January to March 2022; the weight of last year's season is picked by
    rolling-origin validation."""
    daily = dm.demand(spark, data_dir)
    out = demand_forecast(daily, "2022-01-01", ["2021-07-01", "2021-08-01", "2021-09-01", "2021-10-01"])
    return write_new(out, f"{output_folder(spark, out_dir, 'demand')}/demand_forecast")


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon accuracy on October to December 2021 (trained before October) against repeating the last month."""
    daily = dm.demand(spark, data_dir)
    fc = demand_forecast(daily, "2021-10-01", ["2021-05-01", "2021-06-01", "2021-07-01"])
    dense_all = dm.dense_monthly_units(daily)
    naive = monthly_bases(dm.dense_monthly_units(daily.filter(F.col("date") < _month("2021-10-01"))), "2021-10-01").select(
        "product_id", "month", "horizon", F.col("last").alias("naive"))
    j = naive.join(fc, ["product_id", "month"]).join(dense_all.select("product_id", "month", F.col("units").alias("y")),
                                                      ["product_id", "month"], "left").fillna(0.0, ["y"])
    per = j.groupBy("horizon").agg((1 - F.sum(F.abs(F.col("units") - F.col("y"))) / F.sum("y")).alias("acc"),
                                   (1 - F.sum(F.abs(F.col("naive") - F.col("y"))) / F.sum("y")).alias("naive_acc"))
    return per.agg(F.avg("acc").alias("acc"), F.avg("naive_acc").alias("naive_acc"))


# ---------------------------------------------------------------- meters

def meter_forecast(values: DataFrame, meters_: DataFrame, start: str, days: int = 7) -> DataFrame:
    """Per meter and date: the mean of the values 7, 14, 21 and 28 days earlier that exist (weekday
    seasonality), else the mean of the last 7 days before ``start``, else 0; floored at 0."""
    s = F.lit(start).cast("date")
    hist = values.filter(F.col("date") < s)
    dates = [dt.date.fromisoformat(start) + dt.timedelta(days=i) for i in range(days)]
    grid = meters_.select("meter", F.explode(F.array(*[F.lit(d) for d in dates])).alias("date"))
    # Each historic value feeds the target dates 7, 14, 21 and 28 days later (bounded fan-out of 4).
    fed = hist.select("meter", F.explode(F.array(*[F.date_add("date", 7 * k) for k in range(1, 5)])).alias("date"), "value")
    weekly = fed.filter(F.col("date") >= s).groupBy("meter", "date").agg(F.avg("value").alias("_w"))
    recent = hist.filter(F.col("date") >= F.date_sub(s, 7)).groupBy("meter").agg(F.avg("value").alias("_r"))
    j = grid.join(weekly, ["meter", "date"], "left").join(recent, "meter", "left")
    f = F.coalesce("_w", "_r", F.lit(0.0))
    return j.select("meter", "date", F.when(f < 0, F.lit(0.0)).otherwise(f).alias("value"))


def meter_area_forecast_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Meter forecasts for 2022-04-18 .. 2022-04-24, floored at 0, rolled up to every node of the hierarchy.
    ``out_dir`` receives the long table and a wide copy with a column per date."""
    values = me.meter_daily(spark, data_dir)
    ms = read_table(spark, data_dir, "meter_readings").select("meter").distinct()
    fc = meter_forecast(values, ms, "2022-04-18")
    nodes = read_table(spark, data_dir, "logic_nodes")
    out = me.node_rollup(fc, me.first_links(spark, data_dir), nodes, fc.select("date").distinct())
    folder = output_folder(spark, out_dir, "area-forecast")
    out = write_new(out, f"{folder}/area_forecast")
    wide = out.groupBy("c_logic_id").pivot("date").agg(F.first("value"))
    write_new(wide.toDF(*[c if c == "c_logic_id" else "d_" + c.replace("-", "_") for c in wide.columns]), f"{folder}/area_forecast_wide")
    return out


def meter_backtest(spark: SparkSession, data_dir: str, start: str = "2022-04-11") -> DataFrame:
    """Total absolute error over meters of the forecast and of repeating the previous week."""
    values = me.meter_daily(spark, data_dir)
    ms = values.select("meter").distinct()
    fc = meter_forecast(values, ms, start)
    prev = values.select("meter", F.date_add("date", 7).alias("date"), F.col("value").alias("naive"))
    truth = values.select("meter", "date", F.col("value").alias("y"))
    j = truth.join(fc, ["meter", "date"]).join(prev, ["meter", "date"], "left").fillna(0.0, ["naive"])
    return j.agg(F.sum(F.abs(F.col("value") - F.col("y"))).alias("error"), F.sum(F.abs(F.col("naive") - F.col("y"))).alias("naive_error"))


SEASONAL_SCHEMA = "meter long, date date, forecast double, lower double, upper double"


def _fit_trend_season(pdf: pd.DataFrame, start: dt.date, days: int) -> pd.DataFrame:
    """Ridge fit of value on [1, t, weekday dummies] over the history of one meter."""
    pdf = pdf.dropna(subset=["value"]).sort_values("date")
    meter = int(pdf["meter"].iloc[0])
    dates = [start + dt.timedelta(days=i) for i in range(days)]
    if len(pdf) < 14:
        m = float(pdf["value"].mean()) if len(pdf) else 0.0
        s = float(pdf["value"].std(ddof=1)) if len(pdf) > 1 else 0.0
        return pd.DataFrame({"meter": meter, "date": dates, "forecast": m, "lower": m - 1.96 * s, "upper": m + 1.96 * s})
    t0 = pd.Timestamp(start)

    def design(ds):
        ds = pd.to_datetime(pd.Series(ds))
        t = ((ds - t0).dt.days.to_numpy() / 7.0)
        wd = ds.dt.weekday.to_numpy()
        dummies = np.stack([(wd == k).astype(float) for k in range(1, 7)], axis=1)
        return np.column_stack([np.ones(len(ds)), t, dummies])
    x = design(pdf["date"])
    y = pdf["value"].to_numpy(dtype=float)
    lam = np.eye(x.shape[1]) * 1.0
    lam[0, 0] = 0.0
    beta = np.linalg.solve(x.T @ x + lam, x.T @ y)
    resid = y - x @ beta
    sd = float(np.std(resid, ddof=min(len(y) - 1, x.shape[1]))) if len(y) > x.shape[1] else float(np.std(resid))
    f = design(dates) @ beta
    return pd.DataFrame({"meter": meter, "date": dates, "forecast": f, "lower": f - 1.96 * sd, "upper": f + 1.96 * sd})


def seasonal_trend(values: DataFrame, start: str, days: int = 7) -> DataFrame:
    """Per meter, trend plus weekly seasonality fitted on its whole history (grouped applyInPandas: one
    value per day of one meter per call)."""
    s = dt.date.fromisoformat(start)
    hist = values.filter(F.col("date") < F.lit(s))
    return hist.groupBy("meter").applyInPandas(lambda pdf: _fit_trend_season(pdf, s, days), SEASONAL_SCHEMA)


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend + weekly seasonality forecast of each meter for the seven days after its history."""
    values = me.meter_daily(spark, data_dir)
    ms = read_table(spark, data_dir, "meter_readings").select("meter").distinct()
    fc = seasonal_trend(values, "2022-04-18")
    # Meters with no value in the window still get a row (their mean; 0 when they never report).
    grid = ms.select("meter", F.explode(F.array(*[F.lit(dt.date(2022, 4, 18) + dt.timedelta(days=i)) for i in range(7)])).alias("date"))
    means = values.groupBy("meter").agg(F.avg("value").alias("_m"))
    out = grid.join(fc, ["meter", "date"], "left").join(means, "meter", "left")
    fill = F.coalesce("_m", F.lit(0.0))
    return out.select("meter", "date", F.coalesce("forecast", fill).alias("forecast"), F.coalesce("lower", fill).alias("lower"),
                      F.coalesce("upper", fill).alias("upper"))


def seasonal_backtest(spark: SparkSession, data_dir: str, start: str = "2022-04-11") -> DataFrame:
    """Median over meters of the mean absolute percent error, for the model and the last-week repeat."""
    values = me.meter_daily(spark, data_dir)
    fc = seasonal_trend(values, start)
    prev = values.select("meter", F.date_add("date", 7).alias("date"), F.col("value").alias("naive"))
    truth = values.filter(F.col("value") != 0).select("meter", "date", F.col("value").alias("y"))
    j = truth.join(fc, ["meter", "date"]).join(prev, ["meter", "date"])
    per = j.groupBy("meter").agg(F.avg(F.abs((F.col("forecast") - F.col("y")) / F.col("y"))).alias("ape"),
                                 F.avg(F.abs((F.col("naive") - F.col("y")) / F.col("y"))).alias("naive_ape"))
    return per.agg(F.percentile("ape", 0.5).alias("mdape"), F.percentile("naive_ape", 0.5).alias("naive_mdape"))
