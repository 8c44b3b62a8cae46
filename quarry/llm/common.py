"""Helpers shared by the corpus operators: text batches, stored intermediates and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir
from quarry.sources.tables import table_path

# Texts are turned into Python objects in runs of about this many bytes, whatever the size of the Arrow batch.
RUN_BYTES = 4_000_000


def read_columns(spark: SparkSession, data_dir: str, table: str, *cols: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*cols)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The lineage ends at the files, so later stages survive lost executors, and the planner knows the true size
    of the table when it decides on a broadcast. Every call writes a new folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_runs(batches: Iterator[pa.RecordBatch], column: int, run_bytes: int = RUN_BYTES
              ) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut Arrow batches into slices whose texts add up to about ``run_bytes``; yields each slice with its
    texts as a list. A single longer text forms a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if i > start and total + size > run_bytes:
                piece = batch.slice(start, i - start)
                yield piece, piece.column(column).to_pylist()
                start, total = i, 0
            total += int(size)
        piece = batch.slice(start)
        yield piece, piece.column(column).to_pylist()


def smallest_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer ones that join the same nodes: each node to the smallest one it can reach."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = inverse[:len(left)], inverse[len(left):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every node of ``edges`` (columns ``u`` and ``v``, long, both directions
    meant). Returns ``node`` and ``component``; nodes without an edge to another node are absent.

    Large-star and small-star steps alternate until every node has one link, straight to the smallest id of its
    component. Every step is a join and an aggregate over all edges, so no component is ever gathered in one task.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    while True:
        roles = pairs.select(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(False).alias("named")).unionByName(
            pairs.select(F.col("v").alias("node"), F.lit(0).alias("links"), F.lit(True).alias("named")))
        unsettled = roles.groupBy("node").agg(F.sum("links").alias("links"), F.max("named").alias("named"))
        if unsettled.filter("links > 1 or links = 1 and named").isEmpty():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))))
        pairs = small.filter("u <> v").distinct().checkpoint()
