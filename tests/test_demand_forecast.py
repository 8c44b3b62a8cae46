import pytest

from quarry.plans.forecasting import demand_backtest, monthly_demand_forecast
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_month(spark, scale):
    found = demand_backtest(spark, data_dir(scale)).first()
    assert found.acc > found.naive_acc


def test_three_months_of_every_product(spark, tmp_path):
    got = monthly_demand_forecast(spark, data_dir(), str(tmp_path / "out")).collect()
    products = spark.read.parquet(f"{data_dir()}/daily_demand.parquet").select("product_id").distinct().count()
    assert len({(r.product_id, r.month) for r in got}) == len(got) == 3 * products
    assert {r.month.isoformat() for r in got} == {"2022-01-01", "2022-02-01", "2022-03-01"} and all(r.units >= 0 for r in got)
