import numpy as np
from pyspark.sql import functions as F

from quarry.operators.aggregates import beta_prior_fixed_point
from quarry.operators.panel import series_positions
from quarry.operators.relational import expand_copies


def test_positions_are_exact_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(300_000, numPartitions=16).select(
            F.when(F.col("id") % 3 > 0, F.lit(1)).alias("station"), F.xxhash64("id").alias("t"))
        got = series_positions(rows, ["station"], ["t"]).groupBy("station").agg(
            F.count("_ord").alias("n"), F.count_distinct("_ord").alias("places"), F.max("_ord").alias("last"))
        assert sorted((r.n, r.places, r["last"]) for r in got.collect()) == [(100_000, 100_000, 99_999),
                                                                          (200_000, 200_000, 199_999)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_copies_are_numbered_through_all_chunks(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 1), ("c", 3)], "k string, n long")
    got = sorted(map(tuple, expand_copies(rows, "n", "i", chunk=4).collect()))
    assert got == [*(("a", i) for i in range(1, 11)), ("b", 1), *(("c", i) for i in range(1, 4))]


def test_beta_prior_follows_the_iteration(spark):
    n, s = np.array([5, 9, 5, 40, 7, 12]), np.array([1, 4, 0, 11, 7, 3])
    counts = spark.createDataFrame([(int(a), int(b)) for a, b in zip(n, s)], "n long, s long")
    a = b = 1.0

    def gain(k, prior):
        # psi(k + prior) - psi(prior) for a whole k
        return sum(1 / (prior + j) for j in range(k))

    for _ in range(25):
        d = sum(gain(k, a + b) for k in n)
        a, b = a * sum(gain(k, a) for k in s) / d, b * sum(gain(k, b) for k in n - s) / d
    got = beta_prior_fixed_point(counts, iters=25).first()
    assert got.rounds == 25 and np.allclose([got.alpha, got.beta], [a, b], rtol=1e-9)
    done = beta_prior_fixed_point(counts, iters=100_000).first()
    assert done.rounds < 100_000
