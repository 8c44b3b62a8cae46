"""Profiling jobs against DuckDB statements, plus golden cases."""

import pytest


def test_iqr_golden(spark):
    from quarry.operators import clean as cl
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, 16.0, 3.0]], "x double")
    f3 = cl.iqr_fences(df, "x", 3.0).first()
    f15 = cl.iqr_fences(df, "x", 1.5).first()
    assert (f3["lo"], f3["hi"]) == pytest.approx((-12.0, 21.25))
    assert (f15["lo"], f15["hi"]) == pytest.approx((-4.875, 14.125))
    kept = cl.iqr_filter(df, "x", cl.iqr_fences(df, "x", 1.5))
    assert sorted(r["x"] for r in kept.collect()) == [1.0, 2.0, 3.0, 4.0, 8.0]
