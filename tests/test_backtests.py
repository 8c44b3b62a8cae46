import pytest
from pyspark.sql import functions as F

from quarry.plans import backtests as bt
from tests.conftest import data_dir, data_root


def test_weekly_sales_beat_the_latest_label(spark, tmp_path):
    folder = data_dir("sf0.01")
    got = bt.weekly_sales_backtest(spark, folder, str(tmp_path / "out")).collect()
    rows = spark.read.parquet(f"{folder}/weekly_sales.parquet")
    assert sorted((r.item_id, r.week) for r in got) == sorted(map(tuple, rows.filter("week >= 49").select("item_id", "week").distinct().collect()))
    assert all(r.forecast >= 0 for r in got)
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).collect()
    print(errors)
    assert sum(r.error * r["items"] for r in errors) < 0.95 * sum(r.repeated_error * r["items"] for r in errors)


def test_later_weeks_change_no_forecast(spark):
    sales = spark.read.parquet(f"{data_root()}/odd/weekly_sales.parquet")
    changed = sales.withColumns({m: F.when(F.col("week") < 50, F.col(m)).otherwise(F.col(m) * 3 + 1) for m in bt.SALES_MEASURES})
    a, b = (sorted(map(tuple, bt.weekly_forecasts(bt.weekly_history(s)).filter("week <= 50").select("item_id", "week", "forecast").collect()))
            for s in (sales, changed))
    assert a and [r[:2] for r in a] == [r[:2] for r in b] and all(x[2] == pytest.approx(y[2], rel=1e-9) for x, y in zip(a, b))


def test_stock_forecast_beats_the_last_order(spark, tmp_path):
    folder = data_dir("sf0.01")
    got = bt.stock_horizon_forecast(spark, folder, str(tmp_path / "out")).collect()
    products = spark.read.parquet(f"{folder}/monthly_stock.parquet").select("product_id").distinct().count()
    assert len(got) == 6 * products == len({(r.product_id, r.month) for r in got}) and all(r.forecast >= 0 for r in got)
    accuracy = {r.horizon: r for r in spark.read.parquet(str(tmp_path / "out" / "accuracy")).collect()}
    print(accuracy)
    assert accuracy[None].accuracy > accuracy[None].repeated_accuracy + 0.05


def test_orders_of_a_quarter_change_no_forecast_of_it(spark):
    stock = spark.read.parquet(f"{data_root()}/odd/monthly_stock.parquet").distinct()
    late = (F.col("year") == 2021) & (F.col("month") >= 10)
    changed = stock.withColumn("order", F.when(late, F.col("order") * 5 + 7).otherwise(F.col("order")))
    a, b = (sorted(map(tuple, bt.order_forecasts(bt.order_samples(s)).filter("month < '2022-01-01'").select(
        "product_id", "month", "forecast").collect())) for s in (stock, changed))
    assert a and [r[:2] for r in a] == [r[:2] for r in b] and all(x[2] == pytest.approx(y[2], rel=1e-9) for x, y in zip(a, b))
