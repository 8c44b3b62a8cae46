"""Daily product demand: monthly roll-ups, densified days, moving averages, percent changes and
rolling-origin backtest folds. Exact repeated rows count once everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel as pn
from ..operators.panel_features import panel_features
from ..operators.splits import rolling_origin_folds as _rolling_origin
from ..sources.tables import read_table


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_demand").distinct()


def monthly_units(df: DataFrame) -> DataFrame:
    """Per product and calendar month: units (sum of non-null labels, 0 when all are null) and sale-day
    statistics."""
    return (df.withColumn("month", F.trunc("date", "month")).groupBy("product_id", "month").agg(
        F.coalesce(F.sum("label"), F.lit(0.0)).alias("units"), F.count(F.lit(1)).alias("days"),
        F.count("label").alias("labelled"), F.sum("is_sale_day").cast("long").alias("sale_days"),
        F.avg("is_sale_day").alias("sale_mean"), F.stddev_samp("is_sale_day").alias("sale_std")))


def demand_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand rolled up to calendar months with unit totals and sale-day statistics."""
    return monthly_units(demand(spark, data_dir))


DEMAND_MONTHLY_RESAMPLE_SQL = """
SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, coalesce(sum(label), 0.0) AS units,
       count(*) AS days, count(label) AS labelled, CAST(sum(is_sale_day) AS BIGINT) AS sale_days,
       avg(is_sale_day) AS sale_mean, stddev_samp(is_sale_day) AS sale_std
FROM (SELECT DISTINCT * FROM daily_demand) GROUP BY ALL
"""


def demand_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and every day from its first to its last row; missing days are 0."""
    daily = demand(spark, data_dir).groupBy("product_id", "date").agg(
        F.sum(F.coalesce("label", F.lit(0.0))).alias("label"), F.max("is_sale_day").alias("is_sale_day"))
    grid = pn.densify_days(daily, ["product_id"], "date")
    j = grid.join(daily.withColumn("_obs", F.lit(True)), ["product_id", "date"], "left")
    return j.select("product_id", "date", F.coalesce("label", F.lit(0.0)).alias("label"),
                    F.coalesce("is_sale_day", F.lit(0)).alias("is_sale_day"),
                    F.coalesce("_obs", F.lit(False)).alias("observed"))


DEMAND_DENSIFY_SQL = """
WITH d AS (SELECT product_id, date, sum(coalesce(label, 0)) AS label, max(is_sale_day) AS is_sale_day
           FROM (SELECT DISTINCT * FROM daily_demand) GROUP BY ALL),
g AS (SELECT product_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM d GROUP BY product_id)
SELECT g.product_id, g.date, coalesce(d.label, 0.0) AS label, coalesce(d.is_sale_day, 0) AS is_sale_day,
       d.product_id IS NOT NULL AS observed
FROM g LEFT JOIN d USING (product_id, date)
"""

MA_SPECS = [(3, 0), (6, 0), (12, 0), (3, 1), (6, 1), (12, 1), (3, 3), (12, 3), (3, 12), (12, 12)]


def dense_monthly_units(df: DataFrame) -> DataFrame:
    months = monthly_units(df).select("product_id", "month", "units")
    grid = pn.densify_months(months, ["product_id"], "month")
    return grid.join(months, ["product_id", "month"], "left").withColumn(
        "units", F.coalesce("units", F.lit(0.0)))


def demand_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of monthly units over 3, 6 and 12 months, unshifted and shifted by 1, 3, 12 months."""
    dense = dense_monthly_units(demand(spark, data_dir))
    w = pn.step_window(["product_id"], ["month"])
    cols = {}
    for win, shift in MA_SPECS:
        frame = w.rowsBetween(-(shift + win - 1), -shift)
        cols[f"ma_{win}_s{shift}"] = F.when(F.count(F.lit(1)).over(frame) == win, F.avg("units").over(frame))
    return dense.select("product_id", "month", "units", *[e.alias(n) for n, e in cols.items()])


DEMAND_MOVING_AVERAGES_SQL = """
WITH m AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, coalesce(sum(label), 0.0) AS units
           FROM (SELECT DISTINCT * FROM daily_demand) GROUP BY ALL),
g AS (SELECT product_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY product_id),
d AS (SELECT g.product_id, g.month, coalesce(m.units, 0.0) AS units FROM g LEFT JOIN m USING (product_id, month))
SELECT product_id, month, units, """ + ", ".join(
    f"CASE WHEN count(*) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN {s + w - 1} PRECEDING AND "
    f"{s} PRECEDING) = {w} THEN avg(units) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN {s + w - 1} "
    f"PRECEDING AND {s} PRECEDING) END AS ma_{w}_s{s}".replace("AND 0 PRECEDING", "AND CURRENT ROW")
    for w, s in MA_SPECS) + " FROM d"


def demand_pct_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change over 1 and 7 rows of forward-filled daily demand, and the 7-row mean and std of the
    7-row change."""
    df = demand(spark, data_dir).select("product_id", "date", "label")
    df = pn.fill_directional(df, ["product_id"], ["date"], "label", "forward", name="_x")
    df = df.withColumns(pn.pct_change_columns(["product_id"], ["date"], "_x", [1, 7]))
    roll = pn.rolling_columns(["product_id"], ["date"], "pct_7", 7, ("mean", "std"), shift=0,
                              name="pct_7_{stat}")
    return df.select("product_id", "date", "label", "pct_1", "pct_7", *[e.alias(n) for n, e in roll.items()])


DEMAND_PCT_CHANGE_FEATURES_SQL = """
WITH d AS (SELECT product_id, date, label,
             last_value(label IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
           FROM (SELECT DISTINCT * FROM daily_demand)),
p AS (SELECT *, x / nullif(lag(x, 1) OVER (PARTITION BY product_id ORDER BY date), 0) - 1 AS pct_1,
                x / nullif(lag(x, 7) OVER (PARTITION BY product_id ORDER BY date), 0) - 1 AS pct_7 FROM d)
SELECT product_id, date, label, pct_1, pct_7,
  CASE WHEN count(pct_7) OVER w = 7 THEN avg(pct_7) OVER w END AS pct_7_mean,
  CASE WHEN count(pct_7) OVER w = 7 THEN stddev_samp(pct_7) OVER w END AS pct_7_std
FROM p WINDOW w AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def demand_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with 245 features of each product's recent days: lags, rolling statistics, and statistics of the
    relative changes over 1 to 14 rows. Rolling statistics end a row earlier; changes include the row's own demand."""
    return panel_features(demand(spark, data_dir).select("product_id", "date", "label"), ["product_id"], ["date", "label"],
                          ["label"])


DEFAULT_CUTOFFS = ("2021-10-01", "2021-11-01", "2021-12-01")


def rolling_origin_folds(spark: SparkSession, data_dir: str, cutoffs=DEFAULT_CUTOFFS,
                         horizon_days: int = 31) -> DataFrame:
    """Backtest folds: rows and products before each cutoff, and within the horizon after it."""
    out = _rolling_origin(demand(spark, data_dir), "date", cutoffs, horizon_days, "product_id")
    return out.select("cutoff", "train_rows", "valid_rows", "train_products", "valid_products")


ROLLING_ORIGIN_FOLDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_demand),
c AS (SELECT CAST(x AS DATE) AS cutoff FROM (VALUES ('2021-10-01'), ('2021-11-01'), ('2021-12-01')) t(x))
SELECT cutoff, count(*) FILTER (WHERE date < cutoff) AS train_rows,
       count(*) FILTER (WHERE date >= cutoff AND date < cutoff + INTERVAL 31 DAY) AS valid_rows,
       count(DISTINCT product_id) FILTER (WHERE date < cutoff) AS train_products,
       count(DISTINCT product_id) FILTER (WHERE date >= cutoff AND date < cutoff + INTERVAL 31 DAY) AS valid_products
FROM c, d GROUP BY cutoff
"""
