"""Training samples for sequence models: overlapping windows cut from keyed series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import MOTOR_SENSORS
from ..sources.tables import read_table

# Windows that start in one chunk of a series are cut by one task.
CHUNK = 512


def sequence_samples(series: DataFrame, key: str, inputs: list[str], target: str, n_in: int, n_out: int,
                     starts: Callable[[int], dict[str, np.ndarray]]) -> DataFrame:
    """Windows of ``n_in`` steps and the ``n_out`` values of ``target`` that follow, from series whose ``rank`` counts down
    to the end.

    ``starts`` returns, for the length of a series, the first steps (0 is the oldest) of the windows of each split. A
    window needs a row for each of its steps; a later row may be missing, and its target is null. Returns ``key``,
    ``split``, ``anchor`` (the rank of the window's last step), ``inputs`` (a list per step, oldest first) and ``targets``.

    A long series is cut into chunks that share their edges, so no task holds more than ``CHUNK`` steps and one window.
    """
    length = series.groupBy(key).agg(F.max("rank").alias("_length"))
    edge = n_in + n_out - 1
    place = F.col("_length") - F.col("rank")
    chunks = F.sequence(F.greatest(F.lit(0), F.floor((place - edge) / CHUNK)), F.floor(place / CHUNK))
    columns = list(dict.fromkeys([*inputs, target]))
    rows = series.select(key, "rank", *columns).join(length, key).withColumn("_chunk", F.explode(chunks))

    def cut(table: pa.Table) -> pa.Table:
        total, first = table["_length"][0].as_py(), table["_chunk"][0].as_py() * CHUNK
        at = total - table["rank"].to_numpy() - first
        values = np.full((CHUNK + edge, len(columns)), np.nan)
        seen = np.zeros(len(values), bool)
        values[at] = np.column_stack([table[c].to_numpy().astype(float) for c in columns])
        seen[at] = True
        found = {"split": [], "anchor": [], "inputs": [], "targets": []}
        for split, begin in starts(total).items():
            for s in begin[(begin >= first) & (begin < first + CHUNK)] - first:
                if seen[s:s + n_in].all():
                    found["split"].append(split)
                    found["anchor"].append(total - first - s - n_in + 1)
                    found["inputs"].append(values[s:s + n_in, [columns.index(c) for c in inputs]])
                    found["targets"].append(values[s + n_in:s + n_in + n_out, columns.index(target)])
        n = len(found["split"])
        steps = pa.array(np.concatenate([x.ravel() for x in found["inputs"]] or [np.empty(0)]), from_pandas=True)
        nested = pa.ListArray.from_arrays(np.arange(n * n_in + 1, dtype=np.int32) * len(inputs), steps)
        targets = pa.array(np.concatenate(found["targets"] or [np.empty(0)]), from_pandas=True)
        return pa.table({key: pa.array([table[key][0].as_py()] * n, table[key].type), "split": pa.array(found["split"], pa.string()),
                         "anchor": pa.array(found["anchor"], pa.int32()),
                         "inputs": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * n_in, nested),
                         "targets": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * n_out, targets)})

    kind = series.schema[key].dataType.simpleString()
    return rows.groupBy(key, "_chunk").applyInArrow(
        cut, f"`{key}` {kind}, split string, anchor int, inputs array<array<double>>, targets array<double>")


def motor_sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of 40 steps of all measures and the next 12 rotor temperatures.

    Training windows end at least 38 steps before the end of their series, every third step. One window per series
    validates; the last one, whose targets are withheld, tests.
    """
    def starts(length: int) -> dict[str, np.ndarray]:
        return {"train": np.arange(0, max(0, length - 39 - 37), 3), "validation": np.array([length - 39 - 25]),
                "test": np.array([length - 39 - 13])}

    samples = sequence_samples(read_table(spark, data_dir, "motor"), "session_id", ["pm", *MOTOR_SENSORS], "pm", 40, 12, starts)
    return samples.withColumn("targets", F.when(F.col("split") != "test", F.col("targets")))
