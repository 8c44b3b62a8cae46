"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import connected_components, read_columns, smallest_links, stored, text_runs

HASH_SEED = 42
# A bucket with more index rows than this is dealt over several tasks.
BUCKET_ROWS = 20_000
PAIR_BLOCK = 4_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer; 0 for a text without words.

    Only A-Z are lower-cased; words are separated by ASCII white space. A text with fewer words than a shingle
    counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = ends - np.fromiter(map(len, words), np.int64, len(words))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in
         zip(starts[:count].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > count, bitorder="little")
    return int(packed.view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` (tells apart rows that share an id) and ``fp``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches, 2):
            fps = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), fps], ["doc_id", "text_hash", "fp"])

    cols = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    return cols.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of ``max_bits + 1`` segments that cover 64 bits."""
    count = max_bits + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _keys(nodes: DataFrame, max_bits: int, probe: bool) -> DataFrame:
    """Rows by (segment, its value, next value). An index row holds its own values; a probe row is sent to every
    next value at most one bit away, which is all that the second step of a chain may cost."""
    parts = _segments(max_bits)
    value = [F.shiftrightunsigned("fp", at).bitwiseAND((1 << width) - 1) for at, width in parts]
    chains = F.array(*[F.struct(F.lit(i).alias("at"), v.alias("a"), value[(i + 1) % len(parts)].alias("b"))
                       for i, v in enumerate(value)])
    rows = nodes.select("fp", F.explode(chains).alias("c"))
    after = F.col("c.b")
    if probe:
        flips = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << b for b in range(max(w for _, w in parts)))]])
        rows = rows.select("fp", "c", F.explode(flips).alias("flip"))
        after = after.bitwiseXOR(F.col("flip"))
    return rows.select("fp", F.col("c.at").alias("at"), F.col("c.a").alias("a"), after.alias("b"),
                       F.lit(probe).alias("probe"))


def _dealt(nodes: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """Index and probe rows by bucket. The index rows of a crowded bucket are dealt over parts, and its probe
    rows go to every part, so no bucket is a single task's work."""
    index, probe = _keys(nodes, max_bits, False), _keys(nodes, max_bits, True)
    key = ["at", "a", "b"]
    crowded = stored(index.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > bucket_rows)
                     .withColumn("parts", F.ceil(F.col("n") / bucket_rows).cast("int")).drop("n"), "buckets")
    parts = F.coalesce("parts", F.lit(1))
    index = index.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("fp"), parts).cast("int"))
    probe = probe.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return (index.drop("parts").unionByName(probe.drop("parts"))
            .withColumn("bucket", F.xxhash64(*key, "part")).select("bucket", "probe", "fp", "at"))


def _ring_matches(x: np.ndarray, y: np.ndarray, at: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs keep every prefix of their chain within budget and differ in at most ``max_bits`` bits."""
    parts = _segments(max_bits)
    diff = x ^ y
    shifts = np.array([s for s, _ in parts], np.uint64)
    masks = np.array([(1 << w) - 1 for _, w in parts], np.uint64)
    ok, spent = np.ones(len(x), bool), np.zeros(len(x), np.int64)
    for step in range(len(parts)):
        seg = (at + step) % len(parts)
        live = np.flatnonzero(ok)
        part = (diff[live] >> shifts[seg[live]]) & masks[seg[live]]
        spent[live] += np.bitwise_count(part)
        ok[live] = spent[live] <= (step + 1) * max_bits // len(parts)
    return ok


def links(nodes: DataFrame, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``u``, ``v``) that join all fingerprints of ``nodes`` (``fp``, distinct) at most ``max_bits`` bits
    apart, directly or through each other.

    On a ring of ``max_bits + 1`` segments, two fingerprints within the limit have a start from which every
    run of ``k`` segments differs in at most ``k * max_bits / (max_bits + 1)`` bits: the first not at all, the
    first two in one bit. Rows meet on those two segments; the longer runs are checked before the whole
    fingerprints. Each bucket returns a spanning set of links instead of all its pairs.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must lie between 1 and 15")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        found_u: list[np.ndarray] = []
        found_v: list[np.ndarray] = []

        def match(table: pa.Table) -> None:
            bucket = table["bucket"].to_numpy()
            probe = table["probe"].to_numpy()
            node = table["fp"].to_numpy()
            fp = node.view(np.uint64)
            at = table["at"].to_numpy().astype(np.int64)
            index = np.flatnonzero(~probe)
            probes = np.flatnonzero(probe)
            first = np.searchsorted(bucket[index], bucket[probes], "left")
            count = np.searchsorted(bucket[index], bucket[probes], "right") - first
            probes, first, count = probes[count > 0], first[count > 0], count[count > 0]
            begin = 0
            total = np.cumsum(count)
            while begin < len(probes):
                done = total[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(total, done + PAIR_BLOCK, "right")))
                n = count[begin:end]
                p = np.repeat(probes[begin:end], n)
                i = index[np.repeat(first[begin:end] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                keep = node[p] < node[i]
                p, i = p[keep], i[keep]
                hit = _ring_matches(fp[p], fp[i], at[i], max_bits)
                if hit.any():
                    u, v = smallest_links(node[p[hit]], node[i[hit]])
                    found_u.append(u)
                    found_v.append(v)
                begin = end

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            held.clear()
            bucket = table["bucket"].to_numpy()
            cut = len(bucket) if last else int(np.searchsorted(bucket, bucket[-1], "left"))
            match(table.slice(0, cut))
            if cut < len(bucket):
                held.extend(table.slice(cut).combine_chunks().to_batches())
            if found_u:
                u, v = smallest_links(np.concatenate(found_u), np.concatenate(found_v))
                found_u.clear()
                found_v.clear()
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        rows = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
                if rows >= 500_000:
                    yield from flush(False)
                    rows = sum(b.num_rows for b in held)
        if held:
            yield from flush(True)

    dealt = _dealt(nodes, max_bits, bucket_rows)
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "u long, v long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly or in steps.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the smallest id
    of the group, and ``text_hash``, which tells apart rows that share an id. Null and empty texts have
    fingerprint 0 and are linked like any other. ``component_id`` is null where no row of the group has an id.

    Equal fingerprints are merged before any comparison, so a group of copies costs one row.
    """
    prints = stored(add_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "nodes")
    groups = connected_components(links(nodes.select("fp"), max_bits))
    member = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(member.join(names, "component").select("fp", "component_id"), "groups")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return simhash_groups(read_columns(spark, data_dir, "documents", "doc_id", "text"))
