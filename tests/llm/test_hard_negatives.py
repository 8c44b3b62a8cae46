import numpy as np

from quarry.llm import hard_negatives as hn
from tests.conftest import data_dir, data_root


def plain(rows, every, k, n, least, scale):
    """Brute force over (vec_id, vector, label) rows with distinct ids."""
    good = {i: (np.floor(np.array(v, float) * scale).astype(int), label) for i, v, label in rows
            if None not in (i, label) and v and None not in v and np.isfinite(np.array(v, float)).all()}
    for a, (x, label) in good.items():
        if a % every:
            continue
        scores = sorted((-int(x @ v), i, other) for i, (v, other) in good.items() if i != a and len(v) == len(x))
        for s, p, _ in [r for r in scores if r[2] == label][:k]:
            fits = [r for r in scores if r[2] != label and least * -s <= 100 * -r[0] <= 100 * -s]
            yield from ((a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits[:n], 1))


def test_tables_match_brute_force(spark):
    for folder in (data_dir("sf0.1"), f"{data_root()}/odd"):
        frame = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
        got = sorted(map(tuple, hn.hard_negatives(frame, "vec_id % 10 = 0").collect()))
        assert got == sorted(plain(map(tuple, frame.collect()), 10, 5, 5, 80, 256)) and got


def test_ties_groups_of_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "TREE_ROWS", 64)
    monkeypatch.setattr(hn, "QUERY_ROWS", 3)
    monkeypatch.setattr(hn, "LEAF_ROWS", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 4))
    rows = [(i, [1.0, 2.0, 0.0, 1.0], i % 2) for i in range(90)]
    rows += [(i, (centres[i % 6] + rng.normal(size=4) / 20).tolist(), i % 3) for i in range(90, 300)]
    rows += [(300, None, 1), (310, [1.0, None], 1), (320, [float("inf")] * 4, 1), (330, [1.0] * 4, None), (340, [], 1),
             (350, [1.0, 2.0], 1), (None, [9.0] * 4, 1), (360, [0.0] * 4, 0), (370, [-50.0, -60.0, 0.5, 70.0], 7)]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, low int, rank int")
    got = sorted(map(tuple, hn.hard_negatives(frame, "vec_id % 10 = 0", 4, 6, 50, 8).collect()))
    assert got == sorted(plain(rows, 10, 4, 6, 50, 8))
    assert hn.hard_negatives(frame.limit(0), "vec_id % 10 = 0").count() == 0


def test_tree_covers_every_row_and_skips_far_groups():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([c + rng.integers(-3, 4, size=(100, 8)) for c in rng.integers(-200, 200, size=(20, 8))])
    tree = hn.CoverTree(vectors)
    leaves = [tree.order[a:b] for (a, b), below in zip(tree.rows, tree.children) if not below]
    assert sorted(np.concatenate(leaves)) == list(range(len(vectors)))
    seen = []

    def allowed(i, j):
        seen.append(len(j))
        return np.ones((len(i), len(j)), bool)

    none = np.array([-2 ** 62]), np.array([2 ** 62])
    _, rows, scores = tree.best(vectors, vectors[:1], allowed, *none, 5)
    assert sorted(scores) == sorted(vectors @ vectors[0])[-5:] and sum(seen) < len(vectors) / 2
