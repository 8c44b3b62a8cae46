"""Pack tokenised documents into fixed windows, with a plan solved on the histogram of piece lengths."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_columns, stored, text_runs
from .words import PieceCache, load_tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_PIECES = 500_000
_tokenizers: dict = {}


def _ids(path: str, cache_pieces: int) -> PieceCache:
    """Ids of words as little-endian 32-bit bytes. The tokenizer lasts from one task of a worker to the next; the words
    don't, as idle workers would hold on to their memory."""
    if path not in _tokenizers:
        _tokenizers[path] = load_tokenizer(path)

    def encode(pieces: list[str]) -> Iterator[bytes]:
        return (array("I", e.ids).tobytes() for e in
                _tokenizers[path].encode_batch_fast(pieces, add_special_tokens=False))
    return PieceCache(encode, cache_pieces)


def encode_document(text: str | None, cache: PieceCache, end_id: int) -> bytes:
    """The document's ids and the end id. The tokenizer drops white space, so words are encoded one by one."""
    words = (text or "").split(" ")
    end = array("I", [end_id]).tobytes()
    try:
        return b"".join(map(cache.__getitem__, words)) + end
    except KeyError:
        cache.learn(set(words))
        return b"".join(map(cache.__getitem__, words)) + end


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int, end_id: int, id_col: str, text_col: str,
                  keep_ids: bool, cache_pieces: int = CACHE_PIECES) -> DataFrame:
    """Documents as pieces of whole windows and one rest. ``part`` and ``nth`` number the pieces of one length
    within the task that made them."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _ids(tokenizer_path, cache_pieces)
        part, seen = TaskContext.get().partitionId(), Counter()
        for rows, texts in text_runs(batches, 1):
            at, out = [], []
            for row, text in enumerate(texts):
                ids = encode_document(text, cache, end_id)
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    size = len(piece) // 4
                    at.append(row)
                    out.append((start, size, zlib.crc32(piece), total, part, seen[size]) + (piece,) * keep_ids)
                    seen[size] += 1
            cols = list(zip(*out))
            arrays = [rows.column(0).take(pa.array(at, pa.int64()))] + [pa.array(c, pa.int64()) for c in cols[:6]]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(c, pa.binary()) for c in cols[6:]], names)

    cols = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = cols.schema["doc_id"].dataType.simpleString()
    return cols.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7])
                           + ", ids binary" * keep_ids)


def shallow_combinations(window: int) -> np.ndarray:
    """Lengths that fill a window exactly, two to four of them with at most two different ones; 0 pads a row."""
    a = np.arange(1, window)
    found = []
    for many in (1, 2, 3):
        rest = window - many * a
        keep = (rest > 0) & ((a <= rest) if many == 1 else (a != rest))
        row = np.zeros((keep.sum(), 4), np.int64)
        row[:, :many], row[:, many] = a[keep, None], rest[keep]
        found.append(row)
    return np.concatenate(found)


def solve_nonnegative(combos: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Repeat counts ``x >= 0`` that minimise ``|A x - counts|``, where column j of A counts the lengths of
    combination j. Projected gradient steps with momentum; A stays sparse."""
    used = combos > 0
    rows = np.bincount(combos.ravel(), minlength=len(counts))[1:]
    step = 1.0 / max(1, int(rows.max()) * used.sum(1).max())
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        have = np.bincount(combos.ravel(), np.repeat(y, combos.shape[1]), minlength=len(counts))
        gap = have - counts
        gap[0] = 0.0
        after = np.maximum(0.0, y - step * gap[combos].sum(1))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y, x = after + (before - 1) / t * (after - x), after
    return x


def plan_windows(counts: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Windows as (lengths, repeats) that use up ``counts[length]`` pieces of every length.

    Exact fillings come first, repeated as the least-squares solution says, rounded and never beyond what is
    left. The rest is packed greedily, longest first; equal fillings are made at once, so the work depends on the
    window and not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    if left.any():
        combos = shallow_combinations(window)
        repeats = solve_nonnegative(combos, left[:window].astype(float))
        for j in np.argsort(-repeats, kind="stable"):
            if repeats[j] < 0.5:
                break
            lengths = Counter(int(v) for v in combos[j] if v)
            times = min([int(round(repeats[j])), *(int(left[v]) // n for v, n in lengths.items())])
            if times > 0:
                plan.append((sorted(lengths.elements(), reverse=True), times))
                for v, n in lengths.items():
                    left[v] -= n * times
    while left.any():
        room, lengths = window, Counter()
        while room:
            fits = np.flatnonzero(left[:room + 1])
            fits = [v for v in fits[::-1][:1 + len(lengths)] if left[v] > lengths[v]]
            if not fits:
                break
            lengths[int(fits[0])] += 1
            room -= int(fits[0])
        times = min(int(left[v]) // n for v, n in lengths.items())
        plan.append((sorted(lengths.elements(), reverse=True), times))
        for v, n in lengths.items():
            left[v] -= n * times
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """For every place of the plan: key (length and first number of its pieces), first sequence, offset."""
    next_of, sequence, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append(((length << 44) + next_of[length], sequence, offset))
            next_of[length] += times
            offset += length
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows)))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens; each id lies in exactly one piece.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian 32-bit) on request.
    Only documents longer than a window are cut. A null or empty text holds just the end id. The tokenizer must
    drop white space. The driver handles a histogram of at most ``window`` lengths, whatever the number of rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, window, end_id, id_col, text_col, keep_ids), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(per_part.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0))), "lengths")
    counts = np.zeros(window + 1, np.int64)
    for row in before.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = _slots(plan_windows(counts, window)) if counts.any() else (np.zeros(0, np.int64),) * 3

    @F.pandas_udf("sequence_id long, offset long")
    def place(key: pd.Series) -> pd.DataFrame:
        keys, sequences, offsets = slots
        slot = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + key - keys[slot], "offset": offsets[slot]})

    # Only the numbers of a piece go through Python; its ids stay where they are.
    numbered = pieces.join(before.drop("n"), ["length", "part"]).withColumn(
        "slot", place(F.shiftleft("length", 44) + F.col("nth") + F.col("before")))
    return numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "slot.sequence_id", "slot.offset",
                           *["ids"] * keep_ids)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens. ``tokenizer_dir`` defaults to the environment
    variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                          os.path.join(folder, TOKENIZER_FILE))
