"""Exact top-k search by inner product: score histograms locate every query's k-th score, then a filter takes the rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import read_columns, stored
from .vector_blocks import beside, integer_vectors, largest_product, matrix, products

BINS = 256
QUERY_ROWS, BLOCK_ROWS = 4096, 8192
# Scores held at once by a task.
SLICE_SCORES = 4_000_000


def _slices(q: pa.Table, r: pa.Table):
    """Scores of all pairs, some queries at a time; a query's own row is masked."""
    a, b, ids = matrix(q), matrix(r), r["vec_id"].to_numpy()
    step = max(1, SLICE_SCORES // len(b))
    for start in range(0, len(a), step):
        part = q.slice(start, step)
        own = part["vec_id"].to_numpy()[:, None] == ids
        yield part, products(a[start:start + step], b), own


def score_counts(brackets: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """``vec_id``, ``bin`` and ``n``: how many of each query's scores from ``low`` up to ``low + width * BINS`` fall
    into each bin of ``width`` scores.

    A block leaves out the bins below the one in which it alone reaches the ``left`` highest scores: the score sought
    can't lie there.
    """
    def run(q: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        for part, scores, own in _slices(q, r):
            place = (scores - part["low"].to_numpy()[:, None]) // width
            inside = (place >= 0) & (place < BINS) & ~own
            line, _ = np.nonzero(inside)
            counts = np.bincount(line * BINS + place[inside], minlength=len(place) * BINS).reshape(-1, BINS)
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            line, place = np.nonzero((counts > 0) & (above < part["left"].to_numpy()[:, None]))
            found.append(pa.table({"vec_id": part["vec_id"].to_numpy()[line], "bin": place, "n": counts[line, place]}))
        return pa.concat_tables(found)

    counts = beside(brackets, rows, run, "vec_id long, bin long, n long", QUERY_ROWS, BLOCK_ROWS)
    return counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))


def kth_scores(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``queries`` with ``low``, the k-th highest score of each (its lowest, if it has fewer), and ``left``, how many
    rows of exactly that score belong to the k highest."""
    bound = largest_product(rows)
    if bound >= 2 ** 62:
        raise ValueError("the vectors are too long for 64-bit scores")
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    brackets = queries.withColumns({"low": F.lit(-bound).cast("long"), "left": F.lit(k).cast("long")})
    by_score = W.partitionBy("vec_id").orderBy(F.col("bin").desc())
    while True:
        counts = score_counts(brackets, rows, width).withColumns({
            "reached": F.sum("n").over(by_score), "all": F.sum("n").over(W.partitionBy("vec_id"))})
        # Exactly one bin takes the running count to the number sought.
        chosen = counts.join(brackets, "vec_id").withColumn("left", F.least("left", "all")).filter(
            "reached >= left and reached - n < left")
        brackets = stored(chosen.select("vec_id", "vector", (F.col("low") + F.col("bin") * width).alias("low"),
                                        (F.col("left") - F.col("reached") + F.col("n")).alias("left")), "brackets")
        if width == 1:
            return brackets
        width //= BINS


def top_scores(embeddings: DataFrame, queries: str, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows of ``embeddings`` (``vec_id``,
    ``embedding``), exactly: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller ``vec_id``.

    ``queries`` is an SQL condition on ``vec_id``. Components are multiplied by ``scale`` and rounded down first, so
    scores are whole numbers and don't depend on the order of a sum. Every pass scores all pairs anew, block by block,
    and narrows each query's range of scores by a histogram summed over all blocks, until the k-th score is known. A
    last pass keeps the rows that reach it.

    Null, empty and non-finite vectors and rows without an id take no part. Of rows with one id, the smallest vector
    counts. Vectors of different lengths don't meet. A query with fewer than ``k`` other rows returns them all.
    """
    rows = stored(integer_vectors(embeddings, scale), "vectors")
    limits = kth_scores(rows.filter(queries), rows, k)

    def run(q: pa.Table, r: pa.Table) -> pa.Table:
        r = r.sort_by("vec_id")
        found = []
        for part, scores, own in _slices(q, r):
            low = part["low"].to_numpy()[:, None]
            level = (scores == low) & ~own
            # Rows are in order of id, so the first of equal scores are the ones to keep.
            keep = (scores > low) & ~own | level & (level.cumsum(1) <= part["left"].to_numpy()[:, None])
            line, other = np.nonzero(keep)
            found.append(pa.table({"query_id": part["vec_id"].to_numpy()[line], "vec_id": r["vec_id"].to_numpy()[other],
                                   "score": scores[line, other]}))
        return pa.concat_tables(found)

    reached = beside(limits, rows, run, "query_id long, vec_id long, score long", QUERY_ROWS, BLOCK_ROWS)
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (reached.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding against all others."""
    return top_scores(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"), "vec_id % 20 = 0")
