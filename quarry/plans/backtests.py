"""Forecasts of item sales and product orders that are fitted anew at every origin of a backtest.

A sample is what was known before a period, beside the value of that period. The sums behind the fits are gathered per
period, so the fit of each origin is the sum over all earlier periods: no value of a later one can enter it, and the
samples are read once for all origins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.moments import group_moments, linear, ridge
from ..sources.tables import output_folder, read_table, write_new

SALES_MEASURES = ["views", "conversion_rate", "videos", "streams", "stream_sales", "video_sales", "video_creators",
                  "stream_creators", "label"]
BACKTEST_WEEKS, FORECAST_WEEK = (49, 50, 51), 52


def log_size(value: Column) -> Column:
    """Logarithm of an amount; a missing one counts as 0."""
    return F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0)))


def weekly_history(sales: DataFrame) -> DataFrame:
    """One row per item and week: each measure's mean over the rows reported, its values one and two weeks earlier
    (``{measure}_1``, ``{measure}_2``), and features of all earlier weeks."""
    weekly = sales.groupBy("item_id", "week").agg(*[F.avg(m).alias(m) for m in SALES_MEASURES])
    order = Window.partitionBy("item_id").orderBy("week")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    lags = {f"{m}_{k}": F.first(m).over(order.rangeBetween(-k, -k)) for m in SALES_MEASURES for k in (1, 2)}
    features = {f"past_{m}": log_size(F.last(m, ignorenulls=True).over(earlier)) for m in SALES_MEASURES}
    means = {f"mean_{n}": log_size(F.coalesce(F.avg("label").over(order.rangeBetween(-n, -1)),
                                              F.last("label", ignorenulls=True).over(earlier))) for n in (3, 8)}
    return weekly.withColumns({**lags, **features, **means, "latest": F.last("label", ignorenulls=True).over(earlier)})


def weekly_forecasts(history: DataFrame) -> DataFrame:
    """``item_id``, ``week``, ``forecast``, ``actual`` and ``latest`` (the item's last earlier sales) for the backtest weeks and
    the week to forecast."""
    features = ["past_label", "mean_3", "mean_8", *[f"past_{m}" for m in SALES_MEASURES[:-1]]]
    samples = history.filter("label is not null and latest is not null").withColumn("_size", log_size(F.col("label")))
    by_week = group_moments(samples.filter(F.col("week") < FORECAST_WEEK), features, "_size", F.col("week"))
    repeat = np.eye(len(features) + 1)[1]
    forecast = F.lit(None).cast("double")
    for week in (*BACKTEST_WEEKS, FORECAST_WEEK):
        known = sum((m for w, m in by_week.items() if w < week), np.zeros((len(features) + 2,) * 2))
        forecast = F.when(F.col("week") == week, F.expm1(linear(features, ridge(known, repeat)))).otherwise(forecast)
    return history.filter(F.col("week").isin(*BACKTEST_WEEKS, FORECAST_WEEK)).select(
        "item_id", "week", F.greatest(forecast, F.lit(0.0)).alias("forecast"), F.col("label").alias("actual"), "latest")


def weekly_sales_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales of every item in week 52, and in the three weeks before as if they weren't known yet.

    Written to ``out_dir`` (by default a fresh folder below the shared one): ``history`` with the measures of one and two weeks
    earlier, ``errors`` per backtest week beside those of repeating the latest sales, and ``forecasts`` of week 52.
    """
    folder = output_folder(spark, out_dir, "weekly-sales")
    history = write_new(weekly_history(read_table(spark, data_dir, "weekly_sales")), f"{folder}/history")
    forecasts = weekly_forecasts(history)
    error, repeated = (F.avg(F.abs(F.col(c) - F.col("actual"))) for c in ("forecast", "latest"))
    write_new(forecasts.filter(F.col("week") < FORECAST_WEEK).dropna(subset=["actual", "latest"]).groupBy("week").agg(
        error.alias("error"), repeated.alias("repeated_error"), F.count(F.lit(1)).alias("items")), f"{folder}/errors")
    write_new(forecasts.filter(F.col("week") == FORECAST_WEEK).select("item_id", "week", "forecast"), f"{folder}/forecasts")
    return forecasts.drop("latest")


HORIZONS = (1, 2, 3)
ORDER_FEATURES = ["latest", "mean_3", "mean_12", "mean_24", "year_ago", "two_years_ago", "end_stock"]


def month_number(year: int | Column, month: int | Column):
    return year * 12 + month - 1


# First months of the two quarters forecast: the last known one and the next.
QUARTERS = (month_number(2021, 10), month_number(2022, 1))


def monthly_statistics(stock: DataFrame) -> DataFrame:
    """Orders and changes of stock per product type and month."""
    change = F.col("end_stock") - F.col("start_stock")
    return stock.groupBy("type", "year", "month").agg(
        F.count("order").alias("orders_known"), F.sum("order").alias("order_sum"), F.avg("order").alias("order_mean"),
        F.stddev_samp("order").alias("order_std"), F.sum(change).alias("stock_change_sum"), F.avg(change).alias("stock_change_mean"))


def order_samples(stock: DataFrame) -> DataFrame:
    """What was known about each product one, two and three months before each month: ``product_id``, ``at`` (the month's
    number), ``order``, ``horizon``, ``latest_order`` and the logarithms of ``ORDER_FEATURES``.

    Every product also has the months to forecast, whether or not it has rows there."""
    known = stock.groupBy("product_id", month_number(F.col("year"), F.col("month")).alias("at")).agg(
        F.first("order", ignorenulls=True).alias("order"), F.first("end_stock", ignorenulls=True).alias("end_stock"))
    ahead = stock.select("product_id").distinct().withColumn("at", F.explode(F.array(*[F.lit(q + h) for q in QUARTERS for h in range(3)])))
    rows = known.unionByName(ahead.join(known, ["product_id", "at"], "left_anti"), allowMissingColumns=True)
    order = Window.partitionBy("product_id").orderBy("at")

    def seen(horizon: int) -> Column:
        # The months from the horizon backwards are known.
        past = order.rangeBetween(Window.unboundedPreceding, -horizon)
        latest = F.last("order", ignorenulls=True).over(past)
        usual = {n: F.coalesce(F.avg("order").over(order.rangeBetween(1 - n - horizon, -horizon)), latest) for n in (3, 12, 24)}
        then = {n: F.coalesce(F.first("order").over(order.rangeBetween(-n, -n)), usual[12]) for n in (12, 24)}
        values = [latest, *usual.values(), *then.values(), F.last("end_stock", ignorenulls=True).over(past)]
        return F.struct(F.lit(horizon).alias("horizon"), latest.alias("latest_order"),
                        *[log_size(v).alias(name) for name, v in zip(ORDER_FEATURES, values)])

    return rows.withColumn("seen", F.array(*[seen(h) for h in HORIZONS])).select("product_id", "at", "order", F.inline("seen"))


def order_forecasts(samples: DataFrame) -> DataFrame:
    """Orders of both quarters. For each horizon one fit gives the chance that a product is ordered at all and another the size
    of its orders; a product with a chance below one half is forecast 0."""
    learnt = samples.filter("order is not null and latest_order is not null").withColumns(
        {"_any": (F.col("order") > 0).cast("double"), "_size": log_size(F.col("order"))})
    group, width = F.struct("horizon", "at"), len(ORDER_FEATURES)
    chances = group_moments(learnt, ORDER_FEATURES, "_any", group)
    sizes = group_moments(learnt.filter("order > 0"), ORDER_FEATURES, "_size", group)
    forecast = F.lit(None).cast("double")
    for quarter in QUARTERS:
        for h in HORIZONS:
            chance, size = (ridge(sum((m for (horizon, at), m in found.items() if horizon == h and at < quarter),
                                      np.zeros((width + 2,) * 2)), towards)
                            for found, towards in ((chances, np.eye(width + 1)[0]), (sizes, np.eye(width + 1)[1])))
            amount = F.when(linear(ORDER_FEATURES, chance) < 0.5, 0.0).otherwise(F.expm1(linear(ORDER_FEATURES, size)))
            forecast = F.when((F.col("at") == quarter + h - 1) & (F.col("horizon") == h), amount).otherwise(forecast)
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    # A product that was never ordered before gets no order.
    return samples.withColumn("forecast", forecast).filter("forecast is not null").select(
        "product_id", "horizon", month.alias("month"),
        F.when(F.col("latest_order").isNull(), 0.0).otherwise(F.greatest("forecast", F.lit(0.0))).alias("forecast"),
        F.col("order").alias("actual"), F.coalesce("latest_order", F.lit(0.0)).alias("latest"))


def stock_horizon_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly orders of every product one, two and three months ahead, for the last known quarter and the next.

    Written to ``out_dir`` (by default a fresh folder below the shared one): ``statistics`` per type and month, ``accuracy`` per
    horizon and their mean (horizon null) beside that of repeating the last known order, and ``forecasts`` of 2022.
    """
    folder = output_folder(spark, out_dir, "stock-forecast")
    stock = read_table(spark, data_dir, "monthly_stock").distinct()
    write_new(monthly_statistics(stock), f"{folder}/statistics")
    forecasts = write_new(order_forecasts(order_samples(stock)), f"{folder}/all")
    accuracy = [(1 - F.sum(F.abs(F.col(c) - F.col("actual"))) / F.sum("actual")).alias(name)
                for c, name in (("forecast", "accuracy"), ("latest", "repeated_accuracy"))]
    per_horizon = forecasts.filter("month < '2022-01-01' and actual is not null").groupBy("horizon").agg(*accuracy)
    mean = per_horizon.agg(F.lit(None).cast("int").alias("horizon"), *[F.avg(c).alias(c) for c in ("accuracy", "repeated_accuracy")])
    write_new(per_horizon.unionByName(mean), f"{folder}/accuracy")
    write_new(forecasts.filter("month >= '2022-01-01'").select("product_id", "horizon", "month", "forecast"), f"{folder}/forecasts")
    return forecasts.drop("latest")
