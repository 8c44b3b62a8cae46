from collections import Counter

import numpy as np

from quarry.llm.sharding import communication_matrix, sharded_documents, shuffle_into_shards
from tests.conftest import data_dir, data_root


def test_matrix_has_exact_margins_and_the_right_mean():
    sizes = [5, 0, 40, 13]
    draws = np.array([communication_matrix(sizes, 7, seed) for seed in range(400)])
    assert (draws.sum(2) == sizes).all()
    assert set(draws.sum(1).ravel()) == {8, 9}
    assert np.allclose(draws.mean(0)[2], 40 * draws[0].sum(0) / 58, atol=0.3)


def test_rows_are_kept_and_slots_are_gapless(spark):
    for folder in (data_dir(), f"{data_root()}/odd"):
        rows = sharded_documents(spark, folder).collect()
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        assert Counter((r.doc_id, r.size) for r in rows) == Counter(
            (d.doc_id, len((d.text or "").encode()) + 1) for d in docs)
        counts = Counter(r.shard for r in rows)
        assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
        for shard, n in counts.items():
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_order_is_uniform_and_repeatable(spark):
    rows = spark.range(4000).withColumnRenamed("id", "part")
    first = shuffle_into_shards(rows, 4, seed=1, part_rows=50)
    got = {r.part: (r.shard, r.slot) for r in first.collect()}
    assert got == {r.part: (r.shard, r.slot) for r in shuffle_into_shards(rows, 4, seed=1, part_rows=50).collect()}
    low = [got[i] for i in range(2000)]
    assert abs(sum(s < 500 for _, s in low) - 1000) < 120
    assert all(abs(sum(s == k for s, _ in low) - 500) < 100 for k in range(4))


def test_repeated_rows_and_an_empty_table(spark):
    same = spark.createDataFrame([(None, "x")] * 37, "a int, row string")
    got = shuffle_into_shards(same, 5).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [7, 7, 7, 8, 8]
    assert shuffle_into_shards(same.limit(0), 5).count() == 0
