"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives,
found with cover trees."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import stored
from .vector_blocks import beside, integer_vectors, largest_product, matrix, products

TREE_ROWS, QUERY_ROWS = 2048, 1024
# Groups of fewer rows aren't worth a node: one product verifies them all.
LEAF_ROWS = 32


class CoverTree:
    """A cover tree over candidate vectors, each extended by one component that gives all of them the same norm.

    Query vectors get a zero there. A smaller distance then means a higher inner product, so the distance to a node's
    centre and the node's covering radius bound the product of a query with every row below it. The radius halves from
    level to level.
    """

    def __init__(self, vectors: np.ndarray):
        square = (vectors.astype(float) ** 2).sum(1)
        self.norm = square.max()
        self.points = np.column_stack([vectors, np.sqrt(self.norm - square)])
        self.order = np.arange(len(vectors))
        self.centre, self.radius, self.children, self.rows = [], [], [], []
        pending = [(0, len(vectors), None, False)]
        while pending:
            start, stop, parent, leaf = pending.pop()
            node, rows = len(self.centre), self.order[start:stop]
            distance = np.sqrt(((self.points[rows] - self.points[rows[0]]) ** 2).sum(1))
            self.centre.append(rows[0])
            self.radius.append(distance.max())
            self.children.append([])
            self.rows.append((start, stop))
            if parent is not None:
                self.children[parent].append(node)
            stuck = parent is not None and self.radius[node] > 0.9 * self.radius[parent]
            if leaf or stuck or len(rows) <= LEAF_ROWS or not self.radius[node]:
                continue
            group = self._cover(rows, self.radius[node] / 2)
            sizes = np.bincount(group)
            # Small groups stay together as one leaf.
            group[sizes[group] < LEAF_ROWS] = len(sizes)
            by_group = np.argsort(group, kind="stable")
            self.order[start:stop] = rows[by_group]
            cuts = np.flatnonzero(np.diff(group[by_group], prepend=-1, append=len(sizes) + 1))
            if len(cuts) == 2 and group[by_group[0]] == len(sizes):
                continue
            pending += [(start + a, start + b, node, group[by_group[a]] == len(sizes)) for a, b in zip(cuts, cuts[1:])]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def _cover(self, rows: np.ndarray, radius: float) -> np.ndarray:
        """Number the rows by the first centre within ``radius``; centres lie further than that from each other."""
        points = self.points[rows]
        close = points @ points.T >= self.norm - radius ** 2 / 2
        group, free = np.empty(len(rows), np.int64), np.ones(len(rows), bool)
        number = 0
        for i in range(len(rows)):
            if free[i]:
                taken = close[i] & free
                taken[i] = True
                group[taken] = number
                free &= ~taken
                number += 1
        return group

    def best(self, vectors: np.ndarray, queries: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, k: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` highest products of every query that lie between ``low`` and ``high``, ties to the earlier row:
        numbers of queries and rows, and products.

        ``allowed(q, r)`` tells which pairs of query and row numbers count. Nodes are taken in order of the highest
        product they can hold. A query skips a node whose bounds lie outside its window or below its k-th product.
        """
        n = len(vectors)
        # One whole number orders hits by product, then by row.
        hits = np.full((len(queries), k), np.iinfo(np.int64).min)
        square = (queries.astype(float) ** 2).sum(1)

        def bounds(nodes, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            product = products(queries[live], vectors[self.centre[nodes]])
            twice = square[live][:, None] + self.norm
            distance, radius = np.sqrt(np.maximum(twice - 2 * product, 0)), self.radius[nodes]
            # Half a unit covers the rounding of distances; products are whole numbers.
            slack = 0.5 + 1e-9 * twice
            return ((twice - np.maximum(distance - radius, 0) ** 2) / 2 + slack, (twice - (distance + radius) ** 2) / 2 - slack)

        def push(nodes: list[int], live: np.ndarray) -> None:
            upper, lower = bounds(nodes, live)
            for j, node in enumerate(nodes):
                inside = (upper[:, j] >= low[live]) & (lower[:, j] <= high[live])
                if inside.any():
                    heapq.heappush(heap, (-upper[inside, j].max(), node, live[inside], upper[inside, j]))

        heap: list = []
        push([0], np.arange(len(queries)))
        while heap:
            _, node, live, upper = heapq.heappop(heap)
            live = live[upper >= hits[live, 0] // n]
            if not len(live):
                continue
            if self.children[node]:
                push(self.children[node], live)
                continue
            rows = self.order[slice(*self.rows[node])]
            product = products(queries[live], vectors[rows])
            fits = (product >= low[live][:, None]) & (product <= high[live][:, None]) & allowed(live[:, None], rows)
            found = np.where(fits, product * n + (n - 1 - rows), np.iinfo(np.int64).min)
            merged = np.concatenate([hits[live], found], axis=1)
            hits[live] = np.sort(np.partition(merged, -k, axis=1)[:, -k:], axis=1)
        query, place = np.nonzero(hits > np.iinfo(np.int64).min)
        hit = hits[query, place]
        return query, n - 1 - hit % n, hit // n


def best_in_window(queries: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every query, with the query's label or with another one.

    ``queries`` carry ``vec_id``, ``positive_id`` (told apart by it), ``vector``, ``label`` and the ends ``low`` and
    ``high`` of the scores allowed; ``rows`` carry ``vec_id``, ``vector`` and ``label``. Returns ``vec_id``,
    ``positive_id``, ``rank``, ``other_id`` and ``score``.
    """
    def run(q: pa.Table, r: pa.Table) -> pa.Table:
        r = r.sort_by("vec_id")
        ids, own, labels, own_labels = (t[c].to_numpy() for c in ("vec_id", "label") for t in (r, q))

        def allowed(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            return ((labels[j] == own_labels[i]) == same_label) & (ids[j] != own[i])

        vectors = matrix(r)
        i, j, score = CoverTree(vectors).best(vectors, matrix(q), allowed, q["low"].to_numpy(), q["high"].to_numpy(), k)
        return pa.table({"vec_id": own[i], "positive_id": q["positive_id"].to_numpy()[i], "other_id": ids[j], "score": score})

    found = beside(queries, rows, run, "vec_id long, positive_id long, other_id long, score long", QUERY_ROWS, TREE_ROWS)
    order = W.partitionBy("vec_id", "positive_id").orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other
    labels whose score lies between ``least`` percent of the positive's score and that score.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is an SQL condition on ``vec_id`` and
    ``label``. A score is the inner product with the anchor, of components multiplied by ``scale`` and rounded down;
    ties go to the smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, an empty vector or a null or non-finite component take no part. Of rows with
    one id, the smallest vector counts. Vectors of different lengths don't meet. A positive with a negative score
    has no negatives.
    """
    rows = stored(integer_vectors(embeddings, scale, "label"), "vectors")
    if largest_product(rows) >= 2 ** 50:
        raise ValueError("the vectors are too long for exact scores")
    start = rows.filter(anchors)
    every = {"positive_id": F.lit(0).cast("long"), "low": F.lit(-2 ** 62), "high": F.lit(2 ** 62)}
    found = stored(best_in_window(start.withColumns(every), rows, True, positives)
                   .select("vec_id", F.col("other_id").alias("positive_id"), F.col("score").alias("high")), "positives")
    # Whole-number division rounds towards zero, so only positive shares need rounding up.
    low = F.expr(f"if(high > 0, high * {least} + 99, high * {least}) div 100")
    windows = start.join(found.withColumn("low", low).filter("low <= high"), "vec_id")
    order = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return (best_in_window(windows, rows, False, negatives)
            .join(found, ["vec_id", "positive_id"])
            .withColumnsRenamed({"vec_id": "anchor_id", "other_id": "negative_id", "high": "positive_score",
                                 "score": "negative_score"}).select(*order))
