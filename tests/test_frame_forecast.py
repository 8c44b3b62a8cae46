import numpy as np

from quarry.plans import frame_forecast as ff
from tests.conftest import data_dir, data_root


def test_forecasts_cover_unknown_records_and_beat_the_last_frame(spark, tmp_path):
    for i, folder in enumerate((data_dir("sf0.001"), f"{data_root()}/odd")):
        got = ff.frame_sequence_forecast(spark, folder, str(tmp_path / str(i)))
        frames = [tuple(r) for r in spark.read.parquet(f"{folder}/frames.parquet").select("record", "variable", "step", "height", "width").collect()]
        known = {r for r, _, s, _, _ in frames if s > 20}
        wanted = {(r, v, s, h, w) for r, v, _, h, w in frames if r not in known for s in range(21, 41)}
        rows = got.collect()
        assert {tuple(r)[:5] for r in rows} == wanted and len(rows) == len(wanted)
        assert all(len(r.pixels) == r.height * r.width and 0 <= min(r.pixels) and max(r.pixels) <= 255 for r in rows)
        errors = spark.read.parquet(str(tmp_path / str(i) / "errors")).collect()
        assert {r.variable for r in errors} == {"precip", "radar", "wind"}
        print(errors)
        assert all(r.error < 0.5 * r.repeated_error for r in errors)


def test_drift_and_surroundings():
    rng = np.random.default_rng(0)
    wide = ff.surroundings(rng.uniform(0, 255, size=(60, 60)), 2)
    stack = np.stack([ff.shifted(wide, 0.3 * t, -0.2 * t)[20:44, 20:44] for t in range(20)])
    assert np.allclose(ff.drift(stack), (0.3, -0.2), atol=0.051)
    frame = np.arange(12.0).reshape(3, 4)
    assert ff.surroundings(frame, 1)[1, 1] == frame[:3, :3].mean() and ff.surroundings(frame, 1)[0, 0] == np.mean([0, 0, 1, 0, 0, 1, 4, 4, 5])
    lost = np.stack([np.full((1, 1), v) for v in (np.nan, 1, np.nan, 3)])
    assert ff.fill_lost(lost).ravel().tolist() == [1, 1, 1, 3]
