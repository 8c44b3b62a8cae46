"""Document quality scores from text statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_columns, stored, text_runs

FEATURES = 256
RIDGE = 1e-3
BINS = 1000
_CLASSES = [range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), b".,;:", b"!?", b"#$%&*+<=>@^_|~/\\{}[]",
            b"\n\r", b" \t", range(128, 256)]
_BYTE_CLASS = np.zeros((256, len(_CLASSES)))
for _i, _members in enumerate(_CLASSES):
    _BYTE_CLASS[list(_members), _i] = 1.0
STATISTICS = len(_CLASSES) + 9


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: lengths, shares of character classes, and how much words and lines repeat."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts @ _BYTE_CLASS / len(data)
    n, distinct = len(words), len(set(words))
    lines = [line for line in data.split(b"\n") if line]
    capitals = sum(map(bytes.isupper, words))
    return [*shares, np.log1p(len(data)), np.log1p(n), len(data) / n, distinct / n, np.log1p(distinct) / np.log1p(n),
            sum(map(eq, words, words[1:])) / n, capitals / n, len(set(lines)) / max(1, len(lines)),
            sum(w[-1:] in b".!?" for w in words) / n]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` (an array of numbers) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches, 1):
            stats = pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows.column(0), stats], ["doc_id", "stats"])

    cols = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return cols.mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel over the standardised statistics."""
        z = np.clip((stats - self.mean) / self.scale, -8, 8) @ self.frequencies + self.phases
        return np.hstack([np.cos(z) * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw_score(stats), self.cuts, self.chances), 0.0, 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def fit_quality(rows: DataFrame, features: int = FEATURES, ridge: float = RIDGE, seed: int = 11) -> QualityModel:
    """Fit on ``rows`` (``stats``, ``label`` 0 or 1). Every partition adds up its own normal equations, and only
    sums and at most a few thousand score bins reach the driver. Without any row all scores are 0.5."""
    spread = rows.select([F.avg(F.element_at("stats", i + 1)).alias(f"m{i}") for i in range(STATISTICS)]
                         + [F.stddev_pop(F.element_at("stats", i + 1)).alias(f"s{i}") for i in range(STATISTICS)])
    spread = np.array([v or 0.0 for v in spread.first()])
    rng = np.random.default_rng(seed)
    mean, scale = spread[:STATISTICS], np.where(spread[STATISTICS:] > 1e-9, spread[STATISTICS:], 1.0)
    model = QualityModel(mean, scale, rng.normal(0, 2 / np.sqrt(STATISTICS), (STATISTICS, features)),
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([0.5]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch.column(0)))
                total += z.T @ np.hstack([z, batch.column(1).to_numpy().astype(float)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(features + 1), pa.int32()),
                                          pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "row"])

    cells = (rows.select("stats", F.col("label").cast("int").alias("label")).mapInArrow(sums, "i int, row array<double>")
             .select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")))
    equations = np.zeros((features + 1, features + 2))
    for i, j, v in cells.collect():
        equations[i, j] = v
    seen = equations[-1, -2]
    if not seen:
        return model
    penalty = ridge * seen * np.eye(features + 1)
    penalty[-1, -1] = 0.0
    model.weights = np.linalg.solve(equations[:, :-1] + penalty + 1e-9 * np.eye(features + 1), equations[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw_score(np.stack(stats.to_numpy())) if len(stats) else [], dtype=float)

    bins = (rows.select(raw("stats").alias("raw"), "label").groupBy(F.round(F.col("raw") * BINS).alias("bin"))
            .agg(F.avg("raw").alias("raw"), F.avg(F.col("label").cast("double")).alias("label"),
                 F.count(F.lit(1)).cast("double").alias("weight")))
    steps = IsotonicRegression(weightCol="weight").fit(bins.withColumn("features", array_to_vector(F.array("raw"))))
    model.cuts, model.chances = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Every third document by a hash of its id; these never train a model."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that aren't held out; ``labels`` has ``doc_id`` and ``quality``."""
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label"))
    return fit_quality(stored(stats.filter(~held_out()).join(known, "doc_id").select("stats", "label"), "training"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1, the chance of quality 1) and
    ``predicted`` (score of at least 0.5).

    Only statistics of the text enter a score. Null and empty texts share the statistics of an empty text.
    """
    stats = stored(document_statistics(docs), "statistics")
    model = fit_on_labels(stats, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    model = fit_on_labels(document_statistics(docs), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts])))

    return docs.filter(score("text") >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                           read_columns(spark, data_dir, "labels", "doc_id", "quality"))
