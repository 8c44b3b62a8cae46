"""Near-duplicate embeddings by counting collisions of one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import connected_components, read_columns, smallest_links, stored

PROJECTIONS = 16
BLOCK_ROWS = 1024
# Half the window around a query, in standard deviations of the distance between projections of a pair just
# similar enough: for counted projections, and for the one whose order decides which blocks meet at all.
WINDOW, ORDER_WINDOW = 2.0, 6.0
RECALL = 0.99999


def calibrated_count(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest collision count that a pair at the similarity limit still reaches with chance ``recall``."""
    p = erf(window / sqrt(2))
    reached, count = 0.0, projections + 1
    while reached < recall:
        count -= 1
        reached += comb(projections, count) * p ** count * (1 - p) ** (projections - count)
    return count


def _directions(dims: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dims]).normal(size=(dims, PROJECTIONS + 1))


def _vectors(column: pa.Array) -> list[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(flat, np.cumsum(np.diff(column.offsets.to_numpy()))[:-1])


def add_order(vectors: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, the projection of each unit vector on the first direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = [float((v := x.astype(float)) @ _directions(len(v), seed)[:, 0] / np.sqrt(v @ v))
                         for x in _vectors(batch.column("vector"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    return vectors.mapInArrow(run, "node long, label string, copies long, vector array<double>, place double")


def blocks_of(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Sorted vectors of one label and length as blocks of at most ``block_rows``: one row per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, dims = batch.column("label").to_pylist(), np.diff(batch.column("vector").offsets.to_numpy())
            cuts = [i for i in range(1, batch.num_rows) if label[i] != label[i - 1] or dims[i] != dims[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                for start in range(a, b, block_rows):
                    part = batch.slice(start, min(block_rows, b - start))
                    place = part.column("place").to_numpy()
                    data = np.concatenate(_vectors(part.column("vector"))).tobytes()
                    yield pa.RecordBatch.from_pylist([{
                        "label": label[start], "dims": int(dims[start]), "low": place.min(), "high": place.max(),
                        "nodes": part.column("node").to_pylist(), "copies": part.column("copies").to_pylist(),
                        "data": data}], schema)

    schema = pa.schema([("label", pa.string()), ("dims", pa.int64()), ("low", pa.float64()), ("high", pa.float64()),
                        ("nodes", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("data", pa.binary())])
    return vectors.mapInArrow(run, "label string, dims long, low double, high double, nodes array<long>, "
                                   "copies array<long>, data binary").withColumn("block", F.monotonically_increasing_id())


def _similar(a: np.ndarray, b: np.ndarray, similarity: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of at least ``similarity``: count the projections in which a row of
    ``b`` lies in the window around a row of ``a``, then verify the pairs that reach the calibrated count."""
    a, b = (x / np.sqrt((x * x).sum(1))[:, None] for x in (a, b))
    axes = _directions(a.shape[1], seed)[:, 1:]
    on_a, on_b = a @ axes, b @ axes
    # A little more than the window, for the rounding of projections.
    half = WINDOW * sqrt(2 - 2 * similarity) + 1e-9
    # Ranks on a line fit 16 bits unless the caller asks for huge blocks. A rank before the window wraps round to a
    # large number, so one comparison tests both ends.
    kind = np.uint16 if len(b) < 1 << 16 else np.uint32
    hits, ahead = np.zeros((len(a), len(b)), np.uint8), np.empty((len(a), len(b)), kind)
    inside = np.empty(hits.shape, bool)
    rank = np.empty(len(b), kind)
    for k in range(PROJECTIONS):
        order = np.argsort(on_b[:, k])
        rank[order] = np.arange(len(b), dtype=kind)
        first, last = (np.searchsorted(on_b[order, k], on_a[:, k] + end, side)
                       for end, side in ((-half, "left"), (half, "right")))
        np.subtract(rank, first.astype(kind)[:, None], out=ahead)
        np.less(ahead, (last - first).astype(kind)[:, None], out=inside)
        hits += inside.view(np.uint8)
    # One matrix product verifies all counted pairs of the blocks; those within its rounding of the limit are worked
    # out one by one, so that a pair's verdict doesn't depend on its block.
    product = a @ b.T
    i, j = np.nonzero((hits >= calibrated_count()) & (product >= similarity - 1e-9))
    keep = product[i, j] >= similarity + 1e-9
    close = np.flatnonzero(~keep)
    keep[close] = (a[i[close]] * b[j[close]]).sum(1) >= similarity
    return i[keep], j[keep]


def similar_vectors(vectors: DataFrame, similarity: float = 0.93, seed: int = 5, block_rows: int = BLOCK_ROWS
                    ) -> DataFrame:
    """Links among ``vectors`` (``node``, ``label``, ``copies``, ``vector``): ``node``, ``links`` (copies of other
    nodes linked to it) and ``other`` (a node it is linked to, directly or in steps).

    Sorting by one projection lets only blocks meet that lie close enough on it; a large label becomes many block
    pairs, each a small task that returns sums and a spanning set of links, never its pairs.
    """
    spark = vectors.sparkSession
    ordered = stored(add_order(vectors, seed), "projections")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = ordered.withColumn("dims", F.size("vector")).repartitionByRange(parts, "label", "dims", "place")
    blocks = stored(blocks_of(dealt.sortWithinPartitions("label", "dims", "place").drop("dims"), block_rows), "blocks")
    near = ORDER_WINDOW * sqrt(2 - 2 * similarity)
    a, b = (blocks.select(F.col("label"), F.col("dims"), *[F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high")])
            for s in "ab")
    met = a.join(b, ["label", "dims"]).filter("block_a <= block_b").filter(
        (F.col("low_b") - F.col("high_a") <= near) & (F.col("low_a") - F.col("high_b") <= near))
    load = [blocks.select(F.col("block").alias(f"block_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in ("nodes", "copies", "data")])
            for s in "ab"]
    pairs = (met.select("block_a", "block_b", "dims").join(load[0], "block_a").join(load[1], "block_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                x, y = (np.frombuffer(r[f"data_{s}"]).reshape(-1, r["dims"]) for s in "ab")
                left, right = _similar(x, y, similarity, seed)
                if r["block_a"] == r["block_b"]:
                    left, right = left[left < right], right[left < right]
                if not len(left):
                    continue
                nodes = [np.array(r[f"nodes_{s}"]) for s in "ab"]
                copies = [np.array(r[f"copies_{s}"], float) for s in "ab"]
                u, v = smallest_links(nodes[0][left], nodes[1][right])
                ends = np.concatenate([nodes[0][left], nodes[1][right]])
                found, inverse = np.unique(ends, return_inverse=True)
                links = np.bincount(inverse, np.concatenate([copies[1][right], copies[0][left]])).astype(np.int64)
                other = dict(zip(u.tolist(), v.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(links), pa.array([other.get(n, n) for n in found.tolist()], pa.int64())],
                    ["node", "links", "other"])

    return pairs.mapInArrow(run, "node long, links long, other long")


def vector_groups(embeddings: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Per row of ``embeddings`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links`` (other vectors of
    the label with a cosine of at least ``similarity``), ``component_id`` (smallest id reachable by links) and
    ``kept`` (the row with that id).

    Vectors that are null, empty, zero or hold a null or non-finite component, and those without a label, link with
    nothing. Equal vectors are merged before any comparison. Vectors of different lengths aren't compared. Where no
    row of a group has an id, ``component_id`` is null.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "vector", F.when(usable, F.col("embedding"))).select("vec_id", "label", "vector")
    merged = (rows.filter("vector is not null").groupBy("label", "vector")
              .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    nodes = stored(merged.withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = stored(similar_vectors(nodes.select("node", "label", "copies", "vector"), similarity), "links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("u"), F.col("other").alias("v")))
    member = (nodes.join(counts, "node", "left").join(groups, "node", "left")
              .select("label", "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select("label", "vector", "n_links", "component_id",
                                                   F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels, at a cosine of 0.93 or more."""
    return vector_groups(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
