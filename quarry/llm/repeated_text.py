"""Remove text that repeats an earlier passage, found at the sampled places of a difference cover.

The cover holds 8 of every 57 places, chosen so that two equal strings of 100 bytes have a sampled place at the same distance
from their starts, with 44 equal bytes behind it. So only starts shortly before a repeated sample are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_columns, stored

LENGTH = 100
# Every difference modulo 57 is the difference of two members.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
SHARED = LENGTH - PERIOD + 1
# Texts are packed into chunks of about this size; a slot holds the fingerprints of about so many bytes of text.
CHUNK_BYTES, SLOT_BYTES = 2_000_000, 8_000_000
BASE = 0x2545F4914F6CDD1D
# Spark then removes the shuffled files of a step as soon as its result is written.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SENT = "chunk long, slot int, hashes binary, copies int"
ANSWERS = "chunk long, slot int, bits binary, repeated int"


def pack_texts(docs: DataFrame) -> DataFrame:
    """All texts in the order of their ids, null last, as rows of ``chunk`` (ascending), ``ids``, ``sizes`` and ``data``. Rows
    that share an id share a chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        ids, texts, total = [], [], 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())), pa.array([b"".join(texts)], pa.binary())],
                ["chunk", "ids", "sizes", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if total >= CHUNK_BYTES and doc_id != ids[-1]:
                    yield chunk()
                    number, ids, texts, total = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text.as_py())
                total += len(texts[-1])
        if ids:
            yield chunk()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    return rows.orderBy(F.col("doc_id").asc_nulls_last()).mapInArrow(run, "chunk long, ids array<long>, sizes array<int>, data binary")


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse modulo 2^64."""
    steps = np.full((2, n), BASE, np.uint64)
    steps[1] = pow(BASE, -1, 1 << 64)
    steps[:, 0] = 1
    np.cumprod(steps, axis=1, out=steps)
    return steps[0], steps[1]


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the hash of any string in ``data`` is made of: running sums of the hashed bytes, and the inverse powers."""
    letters = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    letters = (letters ^ (letters >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    letters ^= letters >> np.uint64(32)
    powers, inverse = _powers(max(1 << 21, 1 << len(data).bit_length()))
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers[:len(data)], out=upto[1:])
    return upto, inverse


class _Strings:
    """The distinct strings of ``length`` bytes at some places of a chunk, in the order of their 64-bit fingerprints. Each slot
    holds a range of these."""

    def __init__(self, sums: tuple[np.ndarray, np.ndarray], places: np.ndarray, length: int, slots: int):
        upto, inverse = sums
        value = (upto[places + length] - upto[places]) * inverse[places]
        self.order = np.argsort(value)
        value = value[self.order]
        fresh = np.ones(len(value), bool)
        fresh[1:] = value[1:] != value[:-1]
        self.first = np.flatnonzero(fresh)
        self.group = np.cumsum(fresh) - 1
        self.value = value[self.first]
        slot = (self.value >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)
        self.begins = np.searchsorted(slot, np.arange(slots + 1, dtype=np.uint64))

    def ranges(self) -> Iterator[tuple[int, int, int]]:
        """Each slot that has strings, and where these begin and end."""
        return ((slot, a, b) for slot, (a, b) in enumerate(pairwise(self.begins.tolist())) if b > a)

    def sent(self, chunk: int, part: int = 0, parts: int = 1) -> pa.RecordBatch:
        """A row for each slot of a part, with its fingerprints and the number of those that the chunk has more than once."""
        copied = np.append(0, np.cumsum(self.copied()))
        rows = [(s, self.value[a:b].tobytes(), copied[b] - copied[a]) for s, a, b in self.ranges() if s % parts == part]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()),
             pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.int32())],
            ["chunk", "slot", "hashes", "copies"])

    def copied(self) -> np.ndarray:
        """Which distinct strings stand at several of the places."""
        return np.bincount(self.group, minlength=len(self.value)) > 1

    def answered(self, answers: list | None) -> np.ndarray:
        """The answer for each distinct string."""
        bits = {a["slot"]: a["bits"] for a in answers or []}
        found = [np.unpackbits(np.frombuffer(bits[s], np.uint8), count=b - a) for s, a, b in self.ranges()]
        return np.concatenate(found).astype(bool) if found else np.zeros(0, bool)

    def at_places(self, flags: np.ndarray) -> np.ndarray:
        """Flags in the present order, put back into the order of the places."""
        out = np.empty(len(flags), bool)
        out[self.order] = flags
        return out


def _room(sizes: np.ndarray) -> np.ndarray:
    """The bytes from each place to the end of its text; none in texts too short for a repeat."""
    ends = np.where(sizes >= LENGTH, np.cumsum(sizes), 0)
    return np.repeat(ends.astype(np.int32), sizes) - np.arange(sizes.sum(), dtype=np.int32)


def _samples(sums: tuple[np.ndarray, np.ndarray], room: np.ndarray, slots: int) -> tuple[np.ndarray, _Strings]:
    sampled = np.isin(np.arange(PERIOD), COVER)
    places = np.flatnonzero(np.resize(sampled, len(room)) & (room >= SHARED))
    return places, _Strings(sums, places, SHARED, slots)


def _starts(data: np.ndarray, room: np.ndarray, slots: int, answers: list | None) -> tuple[np.ndarray, _Strings]:
    """The places whose 100 bytes may occur elsewhere: a repeated sample follows within the cover's period."""
    sums = _sums(data)
    places, samples = _samples(sums, room, slots)
    repeated = samples.answered(answers) | samples.copied()
    marks = np.zeros(len(data) + PERIOD + 1, np.int32)
    marks[places[samples.at_places(repeated[samples.group])] + 1] = 1
    upto = np.cumsum(marks, dtype=np.int32)
    starts = np.flatnonzero((upto[PERIOD:-1] > upto[:-PERIOD - 1]) & (room >= LENGTH))
    return starts, _Strings(sums, starts, LENGTH, slots)


def _seen(sent: DataFrame, earlier: bool) -> DataFrame:
    """For each fingerprint sent by a chunk, one bit: whether another chunk, or an ``earlier`` one, has it too."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        sizes = rows["hashes"].str.len().to_numpy() // 8
        value = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
        order = np.argsort(value, kind="stable")
        same = value[order][1:] == value[order][:-1]
        flags = np.zeros(len(value), bool)
        flags[order[1:]] = same
        if not earlier:
            flags[order[:-1]] |= same
        parts = np.split(flags, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "slot": rows["slot"], "bits": [np.packbits(p).tobytes() for p in parts],
                             "repeated": rows["copies"] + [int(p.sum()) for p in parts]})

    return sent.groupBy("slot").applyInPandas(run, ANSWERS)


def _with_answers(chunks: DataFrame, **answers: DataFrame) -> DataFrame:
    for name, rows in answers.items():
        chunks = chunks.join(rows.groupBy("chunk").agg(F.collect_list(F.struct("slot", "bits")).alias(name)), "chunk", "left")
    return chunks


def _arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array(row["sizes"], np.int64)
    return np.frombuffer(row["data"], np.uint8), sizes, _room(sizes)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def repeated_samples(chunks: DataFrame, slots: int) -> DataFrame:
    """Which sampled strings of each chunk another chunk has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, _, room = _arrays(row)
            yield _samples(_sums(data), room, slots)[1].sent(row["chunk"])

    return _seen(chunks.select("chunk", "sizes", "data").mapInArrow(run, SENT), earlier=False)


def repeated_starts(chunks: DataFrame, samples: DataFrame, slots: int, part: int, parts: int) -> DataFrame:
    """Which strings of 100 bytes of each chunk an earlier chunk has too, for one part of the slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, _, room = _arrays(row)
            yield _starts(data, room, slots, row["samples"])[1].sent(row["chunk"], part, parts)

    rows = _with_answers(chunks.select("chunk", "sizes", "data"), samples=samples)
    return _seen(rows.mapInArrow(run, SENT), earlier=True)


def _cut(row: dict, slots: int) -> pa.RecordBatch:
    """The texts of a chunk without their repeats."""
    data, sizes, room = _arrays(row)
    starts, strings = _starts(data, room, slots, row["samples"])
    offsets = np.append(0, np.cumsum(sizes))
    # Rows that share an id aren't earlier than each other, so their places count from the same number.
    ids = row["ids"]
    base = np.zeros(len(ids), np.int64)
    for i in range(1, len(ids)):
        base[i] = base[i - 1] if ids[i] == ids[i - 1] else offsets[i]
    text = np.searchsorted(offsets, starts, "right") - 1
    place = (starts - offsets[text] + base[text])[strings.order]
    first = np.minimum.reduceat(place, strings.first) if len(place) else place
    repeats = starts[strings.at_places(strings.answered(row["starts"])[strings.group] | (place > first[strings.group]))]

    edges = np.zeros(len(data) + 1, np.int32)
    edges[repeats] += 1
    edges[repeats + LENGTH] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins = np.flatnonzero(gone & (border[:-1] | ~np.append(False, gone[:-1])))
    ends = np.flatnonzero(gone & (border[1:] | ~np.append(gone[1:], False))) + 1
    span = np.searchsorted(begins, offsets)
    own = offsets[np.searchsorted(offsets, begins, "right") - 1]
    left = np.append(0, np.cumsum(~gone))[offsets]
    spans = pa.StructArray.from_arrays([pa.array(begins - own, pa.int32()), pa.array(ends - own, pa.int32())], ["start", "end"])
    kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(np.diff(span)), kept,
         pa.ListArray.from_arrays(pa.array(span, pa.int32()), spans)],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a 100-byte string which also starts earlier: in a document with a smaller id, or
    further up in the same one.

    Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the
    remaining bytes) and ``spans``. Matches never cross texts, and strings are judged on the input. Null and empty texts
    have no bytes. Rows that share an id aren't earlier than each other. Rows without an id come last.

    Strings are told apart by 64-bit fingerprints: among n different ones, the chance that any two are confused is about
    n^2 / 2^65, below one in a hundred for a billion bytes of repeated text. The full strings are compared in as many parts as keep the
    fingerprints of one part below half the size of the texts.
    """
    spark = docs.sparkSession
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        chunks = stored(pack_texts(docs), "texts")
        size = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        slots = max(48, math.ceil(size / SLOT_BYTES))
        samples = stored(repeated_samples(chunks, slots), "samples")
        # About 7 starts of 8 bytes for each repeated sample.
        repeated = samples.agg(F.sum("repeated")).first()[0] or 0
        parts = min(slots, max(1, math.ceil(2 * 7 * 8 * repeated / max(size, 1))))
        starts = [stored(repeated_starts(chunks, samples, slots, part, parts), "starts") for part in range(parts)]
    finally:
        spark.conf.set(CLEANUP, before)
    found = starts[0]
    for more in starts[1:]:
        found = found.unionByName(more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _cut(row, slots)

    return _with_answers(chunks, samples=samples, starts=found).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, spans array<struct<start:int,end:int>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that an earlier text holds."""
    return remove_repeats(read_columns(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
