"""Integer vectors dealt into blocks, so that a stated set of queries can meet every other row block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def integer_vectors(embeddings: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``vec_id``, ``vector`` (each component times ``scale``, rounded down) and the columns ``keep``.

    Rows with a null in any of these, with an empty vector or with a null or non-finite component are left out. Of
    rows that share an id, the one with the smallest vector counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", *keep).dropna(
        subset=["vec_id", "embedding", *keep]).filter(usable & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.groupBy("vec_id").agg(F.min(F.struct(whole.alias("vector"), *keep)).alias("row")).select("vec_id", "row.*")


def beside(queries: DataFrame, rows: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
           query_rows: int, block_rows: int) -> DataFrame:
    """Apply ``run`` to every block of ``queries`` beside every block of ``rows`` whose vectors are as long.

    The hash of ``vec_id`` deals both sides into blocks of about the given sizes. A task holds one pair of blocks at a
    time, whatever the size of the tables.
    """
    n, m = (max(1, -(-side.count() // size)) for side, size in ((queries, query_rows), (rows, block_rows)))
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(k)).cast("int") for k in (n, m)]
    every = [F.explode(F.sequence(F.lit(0), F.lit(k - 1))) for k in (n, m)]
    keys = ["query_block", "row_block", "dims"]
    # Queries often are rows of the other table; new names for their columns keep the two sides apart.
    queries = queries.select([F.col(c).alias(c) for c in queries.columns])
    left = queries.withColumns({"query_block": own[0], "dims": F.size("vector")}).withColumn("row_block", every[1])
    right = rows.withColumns({"row_block": own[1], "dims": F.size("vector")}).withColumn("query_block", every[0])
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def run_pair(q: pa.Table, r: pa.Table) -> pa.Table:
        return run(q, r) if q.num_rows and r.num_rows else nothing

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run_pair, schema)


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of ``table`` as an integer matrix."""
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices.

    No partial sum exceeds the product of the norms, so floats are exact wherever that product fits their mantissa.
    """
    bound = np.sqrt((a.astype(float) ** 2).sum(1).max() * (b.astype(float) ** 2).sum(1).max())
    kind = np.float32 if bound < 2 ** 23 else np.float64 if bound < 2 ** 52 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def largest_product(rows: DataFrame) -> int:
    """A whole number that no inner product of two vectors of ``rows`` exceeds."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return int(rows.agg(F.max(square)).first()[0] or 0) + 1
