"""A uniform shuffle into shards of exact size, planned by a communication matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_columns, stored

# Rows of a source partition or of a shard's section are ordered in one task.
PART_ROWS = 200_000


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each part sends to each shard in a uniformly random shuffle: a multivariate hypergeometric
    draw per part from the places still free. Rows add up to the parts, columns to shard sizes that differ by at
    most one."""
    rng = np.random.default_rng(seed)
    total = sum(part_rows)
    free = np.full(shards, total // shards, np.int64)
    free[:total % shards] += 1
    matrix = np.zeros((len(part_rows), shards), np.int64)
    for i, rows in enumerate(part_rows):
        # The "marginals" method has no limit on the number of places.
        matrix[i] = rng.multivariate_hypergeometric(free, rows, method="marginals") if rows < free.sum() else free
        free -= matrix[i]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 7, part_rows: int = PART_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    The rows fall into parts by a seeded hash. The driver draws only the counts that each part sends to each
    shard. Every part then permutes its rows and deals them out by these counts, and every section of a shard
    permutes what it has received. The same rows, seed and sizes give the same result. Equal rows are
    interchangeable; nulls are ordinary values. An empty table gives an empty result.
    """
    spark, cols = rows.sparkSession, rows.columns
    if {"shard", "slot"} & set(cols):
        raise ValueError("the columns shard and slot are added here; rename those of the input")
    # Packed so that no column of the input can clash with those added below.
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row"))
    total = packed.count()
    parts = max(16, -(-total // part_rows))

    def draw(step: int):
        return F.xxhash64(F.lit(seed), F.lit(step), "row")

    placed = packed.withColumn("part", F.pmod(draw(0), F.lit(parts)).cast("int"))
    sizes = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    numbers = sorted(sizes)
    ends = np.cumsum(communication_matrix([sizes[p] for p in numbers], shards, seed), axis=1)
    bounds = spark.createDataFrame([(p, row) for p, row in zip(numbers, ends.tolist())],
                                   "part int, ends array<bigint>")
    local = Window.partitionBy("part").orderBy(draw(1), "row")
    dealt = (placed.withColumn("nth", F.row_number().over(local)).join(bounds, "part")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("nth"))))
             .withColumn("section", F.pmod(draw(2), F.lit(max(1, parts // shards))).cast("int"))
             .select("row", "shard", "section"))
    dealt = stored(dealt, "dealt")
    before = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy("shard", "section").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "section", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
    within = Window.partitionBy("shard", "section").orderBy(draw(3), "row")
    return (dealt.withColumn("nth", F.row_number().over(within)).join(begins, ["shard", "section"])
            .select("row.*", "shard", (F.col("begin") + F.col("nth") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one. ``size`` is the UTF-8 length of the text
    plus one; a null text has no bytes. ``law`` names what is even; ``grown_shard`` belongs to another law and
    stays null."""
    text = F.coalesce("text", F.lit(""))
    rows = read_columns(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
