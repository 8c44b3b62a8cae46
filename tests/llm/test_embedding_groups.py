import numpy as np

from quarry.llm import embedding_groups as eg
from tests.conftest import data_dir, data_root
from tests.llm.test_simhash import plain_components


def plain(rows, similarity=0.93):
    def usable(r):
        v = r[1]
        return (r[2] is not None and v is not None and len(v) and None not in v
                and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float)))
    good = [i for i, r in enumerate(rows) if usable(r)]
    vectors = {i: np.array(rows[i][1], float) for i in good}
    linked = [(i, j) for i in good for j in good if i < j and rows[i][2] == rows[j][2] and len(vectors[i]) == len(vectors[j])
              and vectors[i] @ vectors[j] / np.sqrt((vectors[i] @ vectors[i]) * (vectors[j] @ vectors[j])) >= similarity]
    label = plain_components(range(len(rows)), linked)
    ids = {}
    for i, r in enumerate(rows):
        ids.setdefault(label[i], []).append(r[0])
    for i, r in enumerate(rows):
        component = min((x for x in ids[label[i]] if x is not None), default=None)
        yield (r[0], sum(i in pair for pair in linked), component, r[0] == component)


def test_embeddings_match_brute_force(spark):
    for folder in (data_dir("sf0.01"), f"{data_root()}/odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select(
            "vec_id", "embedding", "label").collect()]
        got = sorted(map(tuple, eg.near_duplicate_vectors(spark, folder).collect()), key=str)
        assert got == sorted(plain(rows), key=str)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1),
            (6, None, 1), (7, [float("nan"), 1.0], 1), (8, [None, 1.0], 1), (9, [1.0, 0.0], None), (10, [], 1),
            (11, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.3], 1), (12, [float("inf"), 1.0], 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = sorted(map(tuple, eg.vector_groups(frame).collect()), key=str)
    assert got == sorted(plain(rows), key=str)
    assert eg.vector_groups(frame.limit(0)).count() == 0


def test_every_pair_at_the_limit_is_found():
    rng = np.random.default_rng(4)
    a = rng.normal(size=(2000, 64))
    a /= np.sqrt((a * a).sum(1))[:, None]
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(1)[:, None] * a
    side /= np.sqrt((side * side).sum(1))[:, None]
    near, far = 0.9301 * a + np.sqrt(1 - 0.9301 ** 2) * side, 0.9299 * a + np.sqrt(1 - 0.9299 ** 2) * side
    i, j = eg._similar(a, near, 0.93, 5)
    assert (i == j).sum() >= 1999
    assert not len(eg._similar(a, far, 0.93, 5)[0])
