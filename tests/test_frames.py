"""Frame sequences: sample assembly and persistence error against DuckDB, and the record codec."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import frames as fr

from .conftest import compare_with_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frame_samples_and_error_matches_sql(spark, scale):
    compare_with_sql(spark, fr.frame_samples_and_error, fr.FRAME_SAMPLES_AND_ERROR_SQL, scale=scale)


def test_sample_windows_overlapping_stride(spark):
    frames = spark.range(10).select(F.col("id").alias("t"), F.col("id").alias("vec_id"),
                                    F.array(F.col("id").cast("double")).alias("pixels"))
    win = fr.sample_windows(frames, n_in=3, n_out=2, stride=2).collect()
    got = sorted((r["sample"], r["role"], r["step"], r["t"]) for r in win)
    want = sorted((s, "input" if o < 3 else "target", o + 1 if o < 3 else o - 2, 2 * s + o)
                  for s in range(3) for o in range(5))
    assert got == want


def test_record_codec_round_trip_and_channel_order(spark):
    rows = [("r1", c, [c, 255 - c, 0, 17]) for c in range(6)] + [("r2", 0, [1, 2, 3, 4])]
    frames = spark.createDataFrame(rows, "index string, channel int, pixels array<int>")
    packed = fr.pack_records(frames)
    back = fr.unpack_records(fr.parse_records(packed.select(F.col("record").alias("value"))))
    got = sorted((r["index"], r["channel"], r["variable"], r["step"], tuple(r["pixels"])) for r in back.collect())
    want = sorted((i, c, fr.VARIABLES[c % 3], c // 3 + 1, tuple(p)) for i, c, p in rows)
    assert got == want


def test_nowcast_repeats_last_step(spark):
    rows = [("r1", c, [c]) for c in range(6)]
    frames = spark.createDataFrame(rows, "index string, channel int, pixels array<int>")
    out = fr.repeat_last_frame(frames.withColumn("var_index", F.col("channel") % 3)
                               .withColumn("step", (F.col("channel") / 3).cast("int") + 1), horizon=4)
    got = {(r["channel"], tuple(r["pixels"])) for r in out.collect()}
    assert got == {(3 * s + v, (3 + v,)) for s in range(4) for v in range(3)}
