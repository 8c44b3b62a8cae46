"""Forecasts of gridded weather frames by a regression on pixels, learned from records whose future is known.

For every variable and step ahead one linear map turns what a pixel and its surroundings looked like into its later
value. Patterns drift, so the map also sees the last frame moved on at the speed measured in the record itself. The
normal equations of all maps are summed over the pixels of all records; only these sums and the maps leave the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import output_folder, read_table, write_new
from .frames import squared_error_sum

STEPS = 20
FOLDS = 5
# Frames compared to measure the drift lie this many steps apart.
LAG = 10
# Pulls a map towards repeating the last frame where few pixels were seen.
RIDGE = 100.0


def frame_stack(table: pa.Table, first: int) -> np.ndarray:
    """Frames of ``STEPS`` steps from ``first`` on as (step, row, column); lost frames are NaN."""
    size = table["height"][0].as_py(), table["width"][0].as_py()
    stack = np.full((STEPS, *size), np.nan)
    for step, pixels in zip(table["step"].to_pylist(), table["pixels"]):
        if first <= step < first + STEPS:
            stack[step - first] = pixels.values.to_numpy(zero_copy_only=False).reshape(size)
    return stack


def fill_lost(stack: np.ndarray) -> np.ndarray:
    """Lost frames replaced by the one before, at the start by the one after."""
    seen = np.flatnonzero(~np.isnan(stack).any((1, 2)))
    return stack[seen[np.maximum(np.searchsorted(seen, np.arange(len(stack)), "right") - 1, 0)]]


def shifted(frame: np.ndarray, down: float, right: float) -> np.ndarray:
    """``frame`` moved by a fraction of pixels; the edges repeat."""
    for axis, by in ((0, down), (1, right)):
        n = frame.shape[axis]
        at = np.clip(np.arange(n) - by, 0, n - 1)
        low = np.floor(at).astype(int)
        share = (at - low).reshape((-1, 1) if axis == 0 else (1, -1))
        frame = frame.take(low, axis) * (1 - share) + frame.take(np.minimum(low + 1, n - 1), axis) * share
    return frame


def drift(stack: np.ndarray, reach: int = 8) -> tuple[float, float]:
    """Pixels per step by which patterns move down and right: the shift, up to ``reach`` pixels, at which frames ``LAG``
    steps apart agree best."""
    before, after = stack[:-LAG], stack[LAG:]
    height, width = stack.shape[1:]
    down, right = min(reach, height // 2), min(reach, width // 2)
    best = (np.inf, 0, 0)
    for y in range(-down, down + 1):
        for x in range(-right, right + 1):
            a = before[:, max(0, -y):height - max(0, y), max(0, -x):width - max(0, x)]
            b = after[:, max(0, y):height - max(0, -y), max(0, x):width - max(0, -x)]
            best = min(best, (((a - b) ** 2).mean(), y, x))
    return best[1] / LAG, best[2] / LAG


def surroundings(frame: np.ndarray, radius: int) -> np.ndarray:
    """Mean of the square around each pixel; the edges repeat."""
    size = 2 * radius + 1
    total = np.pad(np.pad(frame, radius, mode="edge"), ((1, 0), (1, 0))).cumsum(0).cumsum(1)
    return (total[size:, size:] - total[:-size, size:] - total[size:, :-size] + total[:-size, :-size]) / size ** 2


def pixel_features(stack: np.ndarray):
    """For each step ahead a matrix with a row per pixel; the first column is the last frame."""
    last, trend = stack[-1], stack[-1].mean() - stack[-LAG].mean()
    down, right = drift(stack)
    still = [last, stack[-2], stack[-3], stack[-6], stack[-LAG], stack.mean(0), *(surroundings(last, r) for r in (1, 2, 4)),
             np.full(last.shape, last.mean()), np.full(last.shape, trend), np.ones(last.shape)]
    for step in range(1, STEPS + 1):
        moved = [shifted(f, down * step, right * step) for f in (last, still[6], still[8])]
        yield np.stack([f.ravel() for f in still + moved], axis=1)


def frame_sums(frames: DataFrame) -> DataFrame:
    """Sums of products of the features, and of features and later pixels, per variable, fold and step ahead, one row
    per entry of the matrix."""
    def run(table: pa.Table) -> pa.Table:
        stack, future = frame_stack(table, 1), frame_stack(table, STEPS + 1)
        steps, sums = [], []
        if not np.isnan(stack).all():
            for step, x in enumerate(pixel_features(fill_lost(stack))):
                y = future[step].ravel()
                if not np.isnan(y).any():
                    steps.append(step)
                    sums.append((x.T @ np.column_stack([x, y])).ravel())
        return pa.table({"variable": pa.array([table["variable"][0].as_py()] * len(steps), pa.string()),
                         "fold": pa.array([table["fold"][0].as_py()] * len(steps), pa.int32()),
                         "step": pa.array(steps, pa.int32()), "sums": pa.array(sums, pa.list_(pa.float64()))})

    sums = frames.groupBy("record", "variable").applyInArrow(run, "variable string, fold int, step int, sums array<double>")
    return (sums.select("variable", "fold", "step", F.posexplode("sums").alias("entry", "part"))
            .groupBy("variable", "fold", "step", "entry").agg(F.sum("part").alias("total")))


def learn_maps(frames: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Maps (step by feature) per variable and fold, learned without that fold's records; fold -1 leaves out none.

    What comes to the driver has a fixed size per variable."""
    totals: dict[str, np.ndarray] = {}
    width = next(pixel_features(np.zeros((STEPS, 1, 1)))).shape[1]
    for r in frame_sums(frames).toLocalIterator():
        of = totals.setdefault(r["variable"], np.zeros((FOLDS, STEPS, width * (width + 1))))
        of[r["fold"], r["step"], r["entry"]] = r["total"]
    maps = {}
    for variable, folds in totals.items():
        for left_out in range(-1, FOLDS):
            part = folds.sum(0) - (folds[left_out] if left_out >= 0 else 0)
            part = part.reshape(STEPS, width, width + 1)
            pull = np.zeros(width)
            pull[0] = RIDGE
            maps[variable, left_out] = np.linalg.solve(part[:, :, :-1] + RIDGE * np.eye(width), (part[:, :, -1] + pull)[..., None])[..., 0]
    return maps


def forecast_frames(frames: DataFrame, maps: dict[tuple[str, int], np.ndarray]) -> DataFrame:
    """The ``STEPS`` frames that follow the first ``STEPS`` of every record and variable, by the maps of the record's
    fold. A variable that was never learned repeats its last frame."""
    def run(table: pa.Table) -> pa.Table:
        stack = frame_stack(table, 1)
        record, variable, fold, height, width = (table[c][0].as_py() for c in ("record", "variable", "fold", "height", "width"))
        repeat = np.eye(1, next(pixel_features(np.zeros((STEPS, 1, 1)))).shape[1])[0]
        weights = maps.get((variable, fold), np.tile(repeat, (STEPS, 1)))
        pixels = [np.clip(np.rint(x @ w), 0, 255).astype(np.int32) for x, w in zip(pixel_features(fill_lost(stack)), weights)]
        return pa.table({"record": pa.array([record] * STEPS, pa.int64()), "variable": [variable] * STEPS,
                         "step": pa.array(range(STEPS + 1, 2 * STEPS + 1), pa.int32()), "height": pa.array([height] * STEPS, pa.int32()),
                         "width": pa.array([width] * STEPS, pa.int32()), "pixels": pa.array(pixels, pa.list_(pa.int32()))})

    return frames.filter(F.col("step") <= STEPS).groupBy("record", "variable").applyInArrow(
        run, "record long, variable string, step int, height int, width int, pixels array<int>")


def forecast_errors(frames: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean squared pixel error per variable, of the forecasts and of the last frame repeated."""
    last = (frames.filter(F.col("step") <= STEPS).groupBy("record", "variable").agg(F.max_by("pixels", "step").alias("last")))
    later = frames.filter(F.col("step") > STEPS).dropDuplicates(["record", "variable", "step"])
    pairs = later.join(forecasts.select("record", "variable", "step", F.col("pixels").alias("guess")),
                       ["record", "variable", "step"]).join(last, ["record", "variable"])
    (error, n), (repeated, _) = (squared_error_sum(F.col("pixels"), F.col(c)) for c in ("guess", "last"))
    return pairs.groupBy("variable").agg((F.sum(error) / F.sum(n)).alias("error"), (F.sum(repeated) / F.sum(n)).alias("repeated_error"),
                                         F.count(F.lit(1)).alias("frames"))


def frame_sequence_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast steps 21 to 40 of every record and variable that has none of them.

    Records with a later step are known: the maps are learned from them, and each is also forecast by maps that never
    saw its fifth of the records. Written to ``out_dir`` (by default a fresh folder below the shared one): ``errors``,
    the held-out error per variable beside that of repeating the last frame, and ``forecasts``, which are returned.
    """
    frames = read_table(spark, data_dir, "frames")
    known = frames.groupBy("record").agg((F.max("step") > STEPS).alias("known"))
    fold = F.when(F.col("known"), F.pmod(F.xxhash64("record"), F.lit(FOLDS))).otherwise(-1).cast("int")
    frames = frames.join(known.select("record", fold.alias("fold")), "record")
    maps = learn_maps(frames.filter("fold >= 0"))
    folder = output_folder(spark, out_dir, "frame-forecast")
    write_new(forecast_errors(frames, forecast_frames(frames.filter("fold >= 0"), maps)), f"{folder}/errors")
    return write_new(forecast_frames(frames.filter("fold < 0"), maps), f"{folder}/forecasts")
