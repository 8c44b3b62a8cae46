"""Weather jobs against independent DuckDB statements of the same results."""

import pytest

from quarry.plans import weather as wx
from tests.conftest import assert_rows_match, compare_with_sql, data_dir

CASES = [
    (wx.weather_ingest_clean, wx.WEATHER_INGEST_CLEAN_SQL),
    (wx.weather_multi_grain_stats, wx.WEATHER_MULTI_GRAIN_STATS_SQL),
    (wx.weather_calendar_features, wx.WEATHER_CALENDAR_FEATURES_SQL),
    (wx.station_lag_rolling_features, wx.STATION_LAG_ROLLING_FEATURES_SQL),
    (wx.station_group_transforms, wx.STATION_GROUP_TRANSFORMS_SQL),
    (wx.temperature_gap_fill, wx.TEMPERATURE_GAP_FILL_SQL),
    (wx.weather_preprocess_chain, wx.WEATHER_PREPROCESS_CHAIN_SQL),
    (wx.fill_missing_values, wx.FILL_MISSING_VALUES_SQL),
    (wx.scale_columns, wx.SCALE_COLUMNS_SQL),
    (wx.time_series_folds, wx.TIME_SERIES_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(spark, job, sql, scale, rel=1e-5)


def test_chunked_lag_rolling_equals_whole_series(spark):
    whole = wx.station_lag_rolling_features(spark, data_dir("sf0.01"), chunk_rows=None)
    chunked = wx.station_lag_rolling_features(spark, data_dir("sf0.01"), chunk_rows=500)
    assert chunked.count() == whole.count()
    assert_rows_match([tuple(r) for r in chunked.collect()], [tuple(r) for r in whole.collect()], rel=1e-9)


def test_series_positions_are_dense_per_entity(spark):
    from pyspark.sql import functions as F

    from quarry.operators import panel as pn
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t")).repartition(7)
    pos = pn.series_positions(df, ["k"], ["t"]).collect()
    for r in pos:
        assert r["_ord"] == r["t"] // 3


def test_hours_of_one_station_come_from_several_tasks(spark):
    from pyspark.sql import functions as F

    from quarry.operators import panel as pn
    ends = spark.sql("SELECT 1 AS station, explode(array(timestamp_ntz'2021-01-01 05:00', timestamp_ntz'2021-03-01 03:00')) AS time")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hours = pn.densify_hours(ends, ["station"], "time").select("time", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(hours) == len({r.time for r in hours}) == 59 * 24 - 1
    assert len({r.task for r in hours}) > 1
