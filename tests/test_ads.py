"""Ads jobs against independent DuckDB statements of the same results."""

import pytest

from quarry.plans import ads
from tests.conftest import compare_with_sql

CASES = [
    (ads.ad_duplicate_position, ads.AD_DUPLICATE_POSITION_SQL),
    (ads.position_beta_prior_moments, ads.POSITION_BETA_PRIOR_MOMENTS_SQL),
    (ads.position_smoothed_rate, ads.POSITION_SMOOTHED_RATE_SQL),
    (ads.creative_daily_exposure, ads.CREATIVE_DAILY_EXPOSURE_SQL),
    (ads.ad_distinct_count_features, ads.AD_DISTINCT_COUNT_FEATURES_SQL),
    (ads.user_prior_day_history, ads.USER_PRIOR_DAY_HISTORY_SQL),
    (ads.train_test_value_share, ads.TRAIN_TEST_VALUE_SHARE_SQL),
    (ads.app_target_stats, ads.APP_TARGET_STATS_SQL),
    (ads.user_conditional_count, ads.USER_CONDITIONAL_COUNT_SQL),
    (ads.concat_train_test_clicks, ads.CONCAT_TRAIN_TEST_SQL),
    (ads.categorical_encodings, ads.CATEGORICAL_ENCODINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(spark, job, sql, scale)
