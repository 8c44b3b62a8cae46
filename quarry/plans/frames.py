"""Gridded frames: sample assembly, a persistence nowcast and its error, the JSON record codec used when
frames are served, and a streaming job that answers records as they arrive.

A frame is a flat array of pixels in row-major order. A frame sequence is a table of ``(t, vec_id,
pixels)`` with ``t`` the consecutive position in time. Everything below is joins, array expressions and
small per-record aggregates; no frame leaves the executors.

Served records look like ``{"index": ..., "Precip": {"precip_001.png": "<base64>", ...}, "Radar": {...},
"Wind": {...}}``: per variable, the frames of steps 1..n as base64 of raw 8-bit pixels (URL-safe alphabet
accepted). Channel ``i`` of a record stack is variable ``i % 3`` and step ``i // 3 + 1``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ..operators.relational import dense_index
from ..session import scratch_path
from ..sources.tables import read_table

# Variables of a served record, in channel order: channel i belongs to VARIABLES[i % 3].
VARIABLES = ["Precip", "Radar", "Wind"]


def frame_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding vectors read as one frame sequence in ``vec_id`` order: ``t, vec_id, pixels``."""
    emb = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("pixels"))
    return dense_index(emb, ["vec_id"], name="t", dtype="long")


def sample_windows(frames: DataFrame, n_in: int = 20, n_out: int = 20, stride: int = 20) -> DataFrame:
    """Assign frames to samples: sample s takes frames ``stride*s .. stride*s+n_in-1`` as input and the next
    ``n_out`` as target, for every s whose target still fits in the sequence.

    Returns ``sample, role ('input'|'target'), step (1-based within the role), t, vec_id, pixels``. A frame
    belongs to at most ``ceil((n_in + n_out) / stride)`` samples, so the expansion is bounded."""
    n = frames.agg(F.max("t").alias("m")).first()["m"]
    if n is None:
        return frames.select(F.lit(None).cast("int").alias("sample"), F.lit(None).cast("string").alias("role"),
                             F.lit(None).cast("int").alias("step"), "t", "vec_id", "pixels").limit(0)
    last_sample = (n + 1 - n_in - n_out) // stride
    span = n_in + n_out
    lo = F.greatest(F.lit(0), F.ceil((F.col("t") - F.lit(span - 1)) / F.lit(stride)).cast("int"))
    hi = F.least(F.lit(last_sample), F.floor(F.col("t") / F.lit(stride)).cast("int"))
    x = frames.filter(F.lit(last_sample) >= 0).withColumn("sample", F.explode(
        F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))))
    offset = F.col("t") - F.col("sample") * stride
    return x.select("sample", F.when(offset < n_in, "input").otherwise("target").alias("role"),
                    F.when(offset < n_in, offset + 1).otherwise(offset - n_in + 1).cast("int").alias("step"),
                    "t", "vec_id", "pixels")


def squared_error_sum(a, b):
    """Sum of squared pixel differences over the pixels present in both frames, and how many there were."""
    d = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    present = F.filter(d, lambda v: v.isNotNull())
    return F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v), F.size(present)


def persistence_error(frames: DataFrame, n_in: int = 20, n_out: int = 20, stride: int = 20) -> DataFrame:
    """Pixel mean squared error of the forecast that repeats each sample's last input frame over its
    ``n_out`` target frames: ``sample, first_vec_id, mse``."""
    win = sample_windows(frames, n_in, n_out, stride)
    last = win.filter((F.col("role") == "input") & (F.col("step") == n_in)).select(
        "sample", F.col("pixels").alias("_last"))
    first = win.filter((F.col("role") == "input") & (F.col("step") == 1)).select(
        "sample", F.col("vec_id").alias("first_vec_id"))
    target = win.filter(F.col("role") == "target").join(last, "sample", "left")
    s, n = squared_error_sum(F.col("pixels"), F.col("_last"))
    per = target.select("sample", F.coalesce(s, F.lit(0.0)).alias("_s"), F.coalesce(n, F.lit(0)).alias("_n"))
    err = per.groupBy("sample").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return first.join(err, "sample", "left").select(
        F.col("sample").cast("int"), F.col("first_vec_id").cast("long"),
        F.try_divide(F.col("_s"), F.col("_n")).alias("mse"))


def frame_samples_and_error(spark: SparkSession, data_dir: str, n_in: int = 20, n_out: int = 20,
                            stride: int = 20) -> DataFrame:
    """Persistence-forecast error of every complete sample of the embedding frame sequence."""
    return persistence_error(frame_sequence(spark, data_dir), n_in, n_out, stride)


# ---------------------------------------------------------------- served record codec

RECORD_SCHEMA = StructType([StructField("index", StringType())] +
                           [StructField(v, MapType(StringType(), StringType())) for v in VARIABLES])
SERVED_RECORD_SCHEMA = StructType([StructField("index", StringType())] +
                                  [StructField(v, MapType(StringType(), ArrayType(StringType()))) for v in VARIABLES])


def decode_pixels(b64):
    """Base64 (standard or URL-safe) of raw bytes -> array<int> of 0..255 pixel values."""
    hexed = F.hex(F.unbase64(F.translate(b64, "-_", "+/")))
    pairs = F.regexp_extract_all(hexed, F.lit("([0-9A-F]{2})"), 1)
    return F.transform(pairs, lambda h: F.conv(h, 16, 10).cast("int"))


def encode_pixels(pixels):
    """array of 0..255 pixel values -> base64 of the raw bytes, without the line breaks base64() inserts."""
    hexed = F.array_join(F.transform(pixels, lambda p: F.lpad(F.hex(F.greatest(F.lit(0), F.least(
        F.lit(255), F.round(p).cast("int")))), 2, "0")), "")
    return F.regexp_replace(F.base64(F.unhex(hexed)), r"[\r\n]", "")


def unpack_records(records: DataFrame, served: bool = False) -> DataFrame:
    """One row per frame of each record: ``index, variable, var_index, step, channel, pixels``.

    ``served`` records carry each value as a one-element list. The step is parsed from the frame name
    (``precip_007.png`` is step 7), never taken from the map's order."""
    parts = []
    for j, var in enumerate(VARIABLES):
        e = records.select("index", F.explode(F.col(var)).alias("name", "value"))
        value = F.element_at("value", 1) if served else F.col("value")
        parts.append(e.select("index", F.lit(var).alias("variable"), F.lit(j).alias("var_index"),
                              F.regexp_extract("name", r"(\d+)\D*$", 1).cast("int").alias("step"),
                              decode_pixels(value).alias("pixels")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("channel", (F.col("step") - 1) * len(VARIABLES) + F.col("var_index"))


def pack_records(frames: DataFrame) -> DataFrame:
    """Gather frames ``index, channel, pixels`` back into one JSON record per index: channel i goes to
    variable ``i % 3`` as step ``i // 3 + 1`` under the name ``{variable}_{step:03d}.png``."""
    var = F.element_at(F.array(*[F.lit(v) for v in VARIABLES]), (F.col("channel") % len(VARIABLES) + 1).cast("int"))
    step = (F.col("channel") / len(VARIABLES)).cast("int") + 1
    named = frames.select("index", var.alias("variable"),
                          F.format_string("%s_%03d.png", F.lower(var), step).alias("name"),
                          encode_pixels(F.col("pixels")).alias("value"))
    per_var = named.groupBy("index", "variable").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "value")))).alias("m"))
    wide = per_var.groupBy("index").agg(*[F.first(F.when(F.col("variable") == v, F.col("m")), ignorenulls=True).alias(v)
                                          for v in VARIABLES])
    empty = F.create_map().cast("map<string,string>")
    return wide.select("index", F.to_json(F.struct(F.col("index"), *[F.coalesce(F.col(v), empty).alias(v)
                                                                      for v in VARIABLES])).alias("record"))


def repeat_last_frame(frames: DataFrame, horizon: int = 20) -> DataFrame:
    """Persistence nowcast per record and variable: the last observed frame repeated for steps
    1..horizon, as ``index, channel, pixels`` in the training channel order."""
    last = frames.groupBy("index", "var_index").agg(F.max_by("pixels", "step").alias("pixels"))
    fut = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return fut.select("index", ((F.col("step") - 1) * len(VARIABLES) + F.col("var_index")).alias("channel"), "pixels")


def nowcast_records(records: DataFrame, horizon: int = 20, served: bool = False) -> DataFrame:
    """Decode records, forecast ``horizon`` future frames per variable, encode the answer records."""
    return pack_records(repeat_last_frame(unpack_records(records, served), horizon))


def parse_records(lines: DataFrame, served: bool = False) -> DataFrame:
    """JSON text (column ``value``) -> record columns."""
    schema = SERVED_RECORD_SCHEMA if served else RECORD_SCHEMA
    return lines.select(F.from_json("value", schema).alias("r")).select("r.*")


def nowcast_stream(spark: SparkSession, in_dir: str, out_dir: str, checkpoint: str | None = None,
                   horizon: int = 20, served: bool = False, available_now: bool = True):
    """Streaming job: JSON request records arriving in ``in_dir`` are answered with nowcast records in
    ``out_dir``. Each micro-batch is written under its batch id (overwrite), so a batch replayed after a
    failure replaces its own output instead of duplicating it. Returns the started query."""
    checkpoint = checkpoint or scratch_path(spark, f"nowcast-ckpt-{uuid.uuid4().hex}")
    lines = spark.readStream.format("text").option("maxFilesPerTrigger", 64).load(in_dir)

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = nowcast_records(parse_records(batch, served), horizon, served)
        out.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = lines.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


# Cross-check of frame_samples_and_error (20 in, 20 out, stride 20) over the embeddings table.
FRAME_SAMPLES_AND_ERROR_SQL = """
WITH seq AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS px, row_number() OVER (ORDER BY vec_id) - 1 AS t
             FROM embeddings),
m AS (SELECT max(t) AS mt FROM seq),
s AS (SELECT t // 20 AS sample, vec_id AS first_vec_id FROM seq, m WHERE t % 20 = 0 AND t + 39 <= mt),
d AS (SELECT s.sample,
             list_filter(list_transform(range(1, coalesce(greatest(len(g.px), len(l.px)), 0) + 1),
                                        lambda i: (g.px[i] - l.px[i]) * (g.px[i] - l.px[i])), lambda v: v IS NOT NULL) AS sq
      FROM s JOIN seq l ON l.t = 20 * s.sample + 19
             JOIN seq g ON g.t BETWEEN 20 * s.sample + 20 AND 20 * s.sample + 39)
SELECT CAST(s.sample AS INTEGER) AS sample, s.first_vec_id,
       sum(coalesce(list_sum(sq), 0)) / nullif(sum(len(sq)), 0) AS mse
FROM s LEFT JOIN d USING (sample)
GROUP BY s.sample, s.first_vec_id
"""
