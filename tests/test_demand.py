"""Demand jobs against independent DuckDB statements of the same results."""

import pytest

from quarry.plans import demand as dm
from tests.conftest import compare_with_sql

CASES = [
    (dm.demand_monthly_resample, dm.DEMAND_MONTHLY_RESAMPLE_SQL),
    (dm.demand_densify, dm.DEMAND_DENSIFY_SQL),
    (dm.demand_moving_averages, dm.DEMAND_MOVING_AVERAGES_SQL),
    (dm.demand_pct_change_features, dm.DEMAND_PCT_CHANGE_FEATURES_SQL),
    (dm.rolling_origin_folds, dm.ROLLING_ORIGIN_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(spark, job, sql, scale, rel=1e-5)
