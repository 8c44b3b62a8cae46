import numpy as np

from quarry.llm import top_scores as ts
from tests.conftest import data_dir, data_root


def plain(rows, every, k, scale):
    """Brute force over (vec_id, vector) rows with distinct ids."""
    good = {i: np.floor(np.array(v, float) * scale).astype(int) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all()}
    for q in (i for i in good if i % every == 0):
        scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))


def test_tables_match_brute_force(spark):
    for folder in (data_dir("sf0.01"), f"{data_root()}/odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
        got = sorted(map(tuple, ts.nearest_vectors(spark, folder).collect()))
        assert got == sorted(plain(rows, 20, 20, 64)) and got


def test_ties_across_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_ROWS", 16)
    monkeypatch.setattr(ts, "QUERY_ROWS", 3)
    monkeypatch.setattr(ts, "SLICE_SCORES", 20)
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(i, rng.normal(size=2).tolist()) for i in range(60, 90)]
    rows += [(90, None), (100, [float("nan"), 1.0]), (110, [None, 1.0]), (120, []), (130, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]),
             (140, [0.0, 0.0]), (150, [-3000.5, 4000.25])]
    # Clashing column names must not disturb the search.
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, low int, rank int")
    got = sorted(map(tuple, ts.top_scores(frame, "vec_id % 10 = 0", k=7, scale=4).collect()))
    assert got == sorted(plain(rows, 10, 7, 4))
    assert ts.top_scores(frame.limit(0), "vec_id % 10 = 0").count() == 0


def test_repeated_ids_and_few_rows(spark):
    frame = spark.createDataFrame([(0, [2.0]), (0, [1.0]), (0, [1.0]), (1, [3.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, ts.top_scores(frame, "vec_id = 0", k=20, scale=1).collect()))
    assert got == [(0, 1, 1, 3), (0, 2, 2, 3)]
