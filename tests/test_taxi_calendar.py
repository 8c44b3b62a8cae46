"""Taxi, calendar and supplier jobs against DuckDB statements, and the line fit against NumPy."""

import numpy as np
import pytest

from quarry.plans import calendar as cal
from quarry.plans import suppliers as sp
from quarry.plans import taxi as tx
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (tx.taxi_trace_cleaning, tx.TAXI_TRACE_CLEANING_SQL),
    (tx.taxi_movement_range, tx.TAXI_MOVEMENT_RANGE_SQL),
    (tx.gps_density_grid, tx.GPS_DENSITY_GRID_SQL),
    (tx.car_trajectories, tx.CAR_TRAJECTORIES_SQL),
    (tx.geohash_hotspots, tx.GEOHASH_HOTSPOTS_SQL),
    (tx.taxi_trip_day_type_summary, tx.TAXI_TRIP_DAY_TYPE_SUMMARY_SQL),
    (cal.holiday_calendar_distances, cal.HOLIDAY_CALENDAR_DISTANCES_SQL),
    (sp.supplier_growth_ratios, sp.SUPPLIER_GROWTH_RATIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(spark, job, sql, scale, rel=1e-5)


def test_gradient_descent_matches_numpy(spark):
    import pandas as pd
    out = tx.gradient_descent_line_fit(spark, data_dir()).orderBy("epoch").toPandas()
    df = pd.read_parquet(f"{data_dir()}/taxi_orders.parquet")[["PASS_MILE", "NOPASS_MILE"]].dropna()
    x, y = df["PASS_MILE"].to_numpy(np.float64), df["NOPASS_MILE"].to_numpy(np.float64)
    w = b = 0.0
    for i in range(50):
        e = w * x + b - y
        w, b = w - 1e-4 * np.mean(e * x), b - 1e-4 * np.mean(e)
        loss = np.mean((w * x + b - y) ** 2) / 2
        assert out["w"][i] == pytest.approx(w, rel=1e-9)
        assert out["b"][i] == pytest.approx(b, rel=1e-9, abs=1e-12)
        assert out["loss"][i] == pytest.approx(loss, rel=1e-9)


def test_geohash_golden(spark):
    from quarry.functions.geo import geohash
    df = spark.createDataFrame([(57.64911, 10.40744)], "lat double, lon double")
    assert df.select(geohash("lat", "lon", 8)).first()[0] == "u4pruydq"
