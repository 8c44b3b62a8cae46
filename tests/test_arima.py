import numpy as np
import pytest

from quarry.plans.motor_forecast import Arima, arima_forecast
from tests.conftest import data_dir


def made_up_series(n, ar=(), ma=(), d=0, seed=1):
    e = np.random.default_rng(seed).normal(size=n)
    z = np.zeros(n)
    for t in range(n):
        z[t] = e[t] + sum(a * z[t - k] for k, a in enumerate(ar, 1) if t >= k) + sum(m * e[t - k] for k, m in enumerate(ma, 1) if t >= k)
    for _ in range(d):
        z = z.cumsum()
    return z


# Two autoregressive terms can also stand for a difference and one term, so the last case allows only one.
@pytest.mark.parametrize("ar, ma, d, most", [((0.6, 0.3), (), 0, (2, 1, 1)), ((), (0.8,), 0, (2, 1, 1)), ((0.7,), (), 1, (1, 1, 0))])
def test_order_and_weights_are_recovered(ar, ma, d, most):
    y = made_up_series(5000, ar, ma, d)
    model = Arima(y, *most)
    assert model.order == (len(ar), d, len(ma))
    assert np.allclose(model.fit(y)[0][1:], [*ar, *ma], atol=0.05)


def test_forecast_of_a_trend_goes_on():
    y = 3.0 * np.arange(100) + np.random.default_rng(0).normal(size=100) / 100
    for refit in (False, True):
        assert np.allclose(Arima(y).forecast(y, 5, refit), 3.0 * np.arange(100, 105), atol=0.5)


def test_every_product_is_forecast(spark):
    rows = arima_forecast(spark, data_dir("sf0.001"), refit=True).collect()
    products = {r.product_id for r in rows}
    assert len(rows) == 12 * len(products) and all(np.isfinite(r.forecast) for r in rows)
