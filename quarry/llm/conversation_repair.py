"""Repair of broken conversations: the cheapest edits that make roles alternate, found by divide and conquer.

After the edits a conversation is empty, or an optional system turn and pairs of a user and an assistant turn. Four
states tell how far it has come: nothing yet, after the system turn, after a user turn, after an assistant turn. What
a turn can do is a table of the cheapest edits from each state to each other one. A run of turns has such a table
too, so a long conversation is cut into chunks that are solved apart and joined by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60
# Chunks hold at most this many turns; a power of two.
CHUNK_TURNS = 512
SPACE = " \t\n\x0b\x0c\r"


class Table(NamedTuple):
    """Cheapest cost from state ``s`` to ``t`` at ``4 * s + t``, and the rank of its edits, as a string, among those
    that leave ``s``."""
    cost: tuple[int, ...]
    rank: tuple[int, ...]


def _after(state: int, initial: str) -> int | None:
    """The state after a turn of this role, or None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    if initial == "u":
        return USER if state != USER else None
    return ASSISTANT if initial == "a" and state == USER else None


@lru_cache(maxsize=None)
def turn_edits(initial: str, fault: str | None) -> tuple[Table, tuple[str | None, ...]]:
    """The table of one turn, and the edits behind each of its entries: inserted turns, then K, R or D."""
    best: list[tuple[int, str]] = [(NEVER, "")] * 16
    for start in STATES:
        state = start
        for inserted in range(3):
            ways = [(DELETE, "D", state)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                ways += [(extra, "K", _after(state, initial)), (REROLE + extra, "R", USER if state != USER else ASSISTANT)]
            for cost, edit, end in ways:
                if end is not None:
                    way = (cost + INSERT * inserted, "I" * inserted + edit)
                    best[4 * start + end] = min(best[4 * start + end], way)
            state = USER if state != USER else ASSISTANT
    ranks = [sorted(best[4 * s + t][1] for t in STATES).index(best[4 * s + u][1]) for s in STATES for u in STATES]
    return Table(tuple(c for c, _ in best), tuple(ranks)), tuple(e for _, e in best)


#: Turns inserted at the end to complete the last pair.
CLOSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
END = Table(tuple(INSERT * CLOSING[s] if t == ASSISTANT else NEVER for s in STATES for t in STATES), (0,) * 16)


@lru_cache(maxsize=1 << 14)
def _step(cost: tuple[int, ...], rank: tuple[int, ...], table: Table) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """Costs and ranks of the four states after one more table; the least cost is taken out and returned first.

    Edits that lead to different states differ before either string ends, so ranks order whole strings.
    """
    found = []
    for t in STATES:
        found.append(min((min(cost[s] + table.cost[4 * s + t], NEVER), rank[s], table.rank[4 * s + t]) for s in STATES))
    order = sorted(f[1:] for f in found)
    least = min(f[0] for f in found)
    return (least, tuple(f[0] - least if f[0] < NEVER else NEVER for f in found), tuple(order.index(f[1:]) for f in found))


def ahead(tables: list[Table], start: int) -> tuple[list[int], tuple[int, ...]]:
    """Cost of every state after ``tables`` from ``start``, and the rank of the edits that lead there."""
    total, cost, rank = 0, tuple(0 if s == start else NEVER for s in STATES), (0,) * 4
    for table in tables:
        least, cost, rank = _step(cost, rank, table)
        total += least
    return [c + total if c < NEVER else NEVER for c in cost], rank


@lru_cache(maxsize=1 << 14)
def _step_back(cost: tuple[int, ...], table: Table) -> tuple[int, tuple[int, ...]]:
    found = [min(min(table.cost[4 * s + t] + cost[t], NEVER) for t in STATES) for s in STATES]
    least = min(found)
    return least, tuple(f - least if f < NEVER else NEVER for f in found)


def behind(tables: list[Table], end: int) -> list[int]:
    """Cost from every state through ``tables`` to ``end``."""
    total, cost = 0, tuple(0 if s == end else NEVER for s in STATES)
    for table in reversed(tables):
        least, cost = _step_back(cost, table)
        total += least
    return [c + total if c < NEVER else NEVER for c in cost]


def crossings(tables: list[Table], start: int, end: int) -> list[int]:
    """The states between ``tables`` on the cheapest way from ``start`` to ``end``; among equal costs, on the way whose
    edits come first in ASCII order.

    Costs from the start and from the end meet in the middle. The best state there splits the work in two, so only two
    rows of four costs are held at a time.
    """
    if len(tables) < 2:
        return []
    middle = len(tables) // 2
    cost, rank = ahead(tables[:middle], start)
    rest = behind(tables[middle:], end)
    state = min(STATES, key=lambda s: (cost[s] + rest[s], rank[s]))
    return [*crossings(tables[:middle], start, state), state, *crossings(tables[middle:], state, end)]


def edits(turns: list[tuple[str, str | None]], start: int, end: int) -> tuple[list[str], list[int]]:
    """The edits of each turn (role initial and fault), and the state before each."""
    found = [turn_edits(*turn) for turn in turns]
    states = [start, *crossings([table for table, _ in found], start, end), end]
    return [ways[4 * s + t] for (_, ways), s, t in zip(found, states, states[1:])], states[:-1]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, with ``place``, a number that rises through all conversations, and without their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    ending = F.rtrim(text, F.lit(SPACE))
    keys = ["conv_id", "turn", "role", "head", "digest"]
    slim = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("head"), text_key(role, text),
        F.when(ending == "", "blank").when(~F.substring(ending, -1, 1).isin(*".!?"), "truncated").alias("fault"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(slim.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "digest", "fault",
        F.monotonically_increasing_id().alias("place")), "turns")


def text_key(role, text):
    return F.unhex(F.md5(F.concat(role, F.lit("\0"), text))).alias("digest")


def chunked(ordered: DataFrame) -> DataFrame:
    """At most ``CHUNK_TURNS`` turns of a conversation per row, and which of them are the first of their role and text.

    The first of equal turns are found by a sum over all turns and meet the others by their place, so a turn that fills
    a large share of a conversation gathers nowhere.
    """
    row = F.struct("place", "turn", "initial", "fault", "digest")
    first = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("first"))
    both = ordered.select("conv_id", "place", row.alias("row"), F.lit(None).cast("long").alias("first")).unionByName(
        first.select("conv_id", F.col("first").alias("place"), "first"), allowMissingColumns=True)
    chunk = F.shiftright("place", CHUNK_TURNS.bit_length() - 1).alias("chunk")
    return stored(both.groupBy("conv_id", chunk).agg(F.sort_array(F.collect_list("row")).alias("rows"),
                                                     F.collect_list("first").alias("firsts")), "chunks")


def _read_chunks(batch: pa.RecordBatch) -> Iterator[tuple[dict, list[dict]]]:
    for chunk in batch.to_pylist():
        firsts = set(chunk.pop("firsts"))
        for row in chunk["rows"]:
            if row["fault"] != "blank" and row["place"] not in firsts:
                row["fault"] = "duplicate"
        yield chunk, chunk.pop("rows")


def _legal(pair: str) -> bool:
    return pair in ("su", "ua", "au")


SUMMARY = ("conv_id long, chunk long, blank long, duplicate long, truncated long, illegal long, opens string, closes string, "
           "low long, high long, turns long, cost array<long>, rank array<int>")


def summaries(chunks: DataFrame) -> DataFrame:
    """Counts of each chunk and its table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk, rows in _read_chunks(batch):
                faults, initials = [r["fault"] for r in rows], [r["initial"] for r in rows]
                turns = {r["turn"] for r in rows} - {None}
                tables = [turn_edits(r["initial"], r["fault"])[0] for r in rows]
                ways = [ahead(tables, s) for s in STATES]
                found.append({**chunk, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                              "illegal": sum(not _legal(a + b) for a, b in zip(initials, initials[1:])),
                              "opens": initials[0], "closes": initials[-1], "low": min(turns, default=None),
                              "high": max(turns, default=None), "turns": len(turns),
                              "cost": [c for cost, _ in ways for c in cost], "rank": [r for _, rank in ways for r in rank]})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    long, text = pa.int64(), pa.string()
    kinds = [long] * 6 + [text] * 2 + [long] * 3 + [pa.list_(long), pa.list_(pa.int32())]
    schema = pa.schema(list(zip([c.split()[0] for c in SUMMARY.split(", ")], kinds)))
    return chunks.mapInArrow(run, SUMMARY)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long"


def joined(parts: DataFrame) -> DataFrame:
    """One row per conversation: its counts, its cost, and the states at the ends of each of its chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                parts = row["parts"]
                tables = [Table(tuple(p["cost"]), tuple(p["rank"])) for p in parts] + [END]
                states = [EMPTY, *crossings(tables, EMPTY, ASSISTANT)]
                turned = [p for p in parts if p["turns"]]
                # Turns rise from chunk to chunk, so only neighbours can share one.
                shared = sum(a["high"] == b["low"] for a, b in zip(turned, turned[1:]))
                gaps = turned[-1]["high"] - turned[0]["low"] + 1 - sum(p["turns"] for p in turned) + shared if turned else 0
                illegal = sum(not _legal(a["closes"] + b["opens"]) for a, b in zip(parts, parts[1:]))
                found.append({
                    "conv_id": row["conv_id"], "gaps": gaps, "illegal": illegal + sum(p["illegal"] for p in parts),
                    "cost": ahead(tables, EMPTY)[0][ASSISTANT],
                    **{f: sum(p[f] for p in parts) for f in ("blank", "duplicate", "truncated")},
                    "chunks": [{"chunk": p["chunk"], "start": s, "end": t, "closing": 0} for p, s, t in
                               zip(parts, states, states[1:])]})
                found[-1]["chunks"][-1]["closing"] = CLOSING[states[-1]]
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    end = pa.struct([("chunk", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("closing", pa.int32())])
    schema = pa.schema([(c.split()[0], pa.int64()) for c in REPORT.split(", ")] + [("chunks", pa.list_(end))])
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*parts.columns[1:]))).alias("parts"))
    return stored(whole.mapInArrow(run, f"{REPORT}, chunks array<struct<chunk: long, start: int, end: int, closing: int>>"),
                  "conversations")


def edited(chunks: DataFrame, ends: DataFrame) -> DataFrame:
    """The edits of every chunk as a string, and the turns that it keeps, gives another role or inserts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk, rows in _read_chunks(batch):
                ways, states = edits([(r["initial"], r["fault"]) for r in rows], chunk["start"], chunk["end"])
                kept = []

                def add(place: int, part: int, state: int, edit: str, digest: bytes | None) -> int:
                    """Note one turn of the result; returns the state after it."""
                    user = state != USER
                    role = None if edit == "K" else "user" if user else "assistant"
                    kept.append({"place": place, "part": part, "edit": edit, "role": role, "digest": digest})
                    return USER if user else ASSISTANT

                for row, way, state in zip(rows, ways, states):
                    for part, edit in enumerate(way):
                        if edit != "D":
                            state = add(row["place"], part, state, edit, None if edit == "I" else row["digest"])
                state = chunk["end"]
                for part in range(chunk["closing"]):
                    state = add(rows[-1]["place"], 3 + part, state, "I", None)
                found.append({"conv_id": chunk["conv_id"], "chunk": chunk["chunk"],
                              "audit": "".join(ways) + "I" * chunk["closing"], "kept": kept})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    turn = pa.struct([("place", pa.int64()), ("part", pa.int32()), ("edit", pa.string()), ("role", pa.string()),
                      ("digest", pa.binary())])
    schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("audit", pa.string()), ("kept", pa.list_(turn))])
    return stored(chunks.join(ends, ["conv_id", "chunk"]).mapInArrow(
        run, "conv_id long, chunk long, audit string, "
             "kept array<struct<place: long, part: int, edit: string, role: string, digest: binary>>"), "edits")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and mend it.

    The first result has a row per conversation: ``gaps`` (numbers missing between its turns), ``blank``, ``duplicate``
    (role and text seen earlier) and ``truncated`` turns (not ended by ``.``, ``!`` or ``?``), each turn counted by its
    first fault, ``illegal`` (neighbours whose roles may not follow each other), the ``cost`` of the repair and its
    ``audit``: K for a turn kept, R for one given another role (2), D for one deleted (3) and I for an empty one inserted
    (2), in order. A truncated turn that stays adds 1. Blank and duplicate turns are always deleted. Of the cheapest
    repairs, the one whose audit comes first in ASCII order is taken.

    The second has the turns after the repair: ``conv_id``, ``edit``, ``role`` and ``text``, in the order of ``place``
    and ``part``.

    Turns without a number come first. Turns of one number are ordered by role, then by the first 64 characters and a
    hash of their text. A null role or text counts as one space. Turns without a ``conv_id`` are left out.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    chunks = chunked(ordered_turns(turns))
    found = joined(summaries(chunks))
    changed = edited(chunks, found.select("conv_id", F.inline("chunks")))
    audits = changed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "audit"))).alias("parts")).select(
        "conv_id", F.array_join("parts.audit", "").alias("audit"))
    report = found.drop("chunks").join(audits, "conv_id")

    kept = changed.select("conv_id", F.inline("kept"))
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    # Turns that stay differ in role or text, so one copy of each text is enough.
    texts = (turns.filter("conv_id is not null").select("conv_id", role.alias("old_role"), text, text_key(role, text))
             .dropDuplicates(["conv_id", "digest"]))
    messages = kept.filter("digest is not null").join(texts, ["conv_id", "digest"]).select(
        "conv_id", "place", "part", "edit", F.coalesce("role", "old_role").alias("role"), "text").unionByName(
        kept.filter("digest is null").select("conv_id", "place", "part", "edit", "role", F.lit("").alias("text")))
    return report, messages


def conversation_hashes(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: the hash of the turns of each conversation as ``role:text``, one per line.

    Turns stream through the hash in order, so a long conversation needs no more memory than a short one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, values = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    if state:
                        ids.append(current)
                        values.append(state.hexdigest())
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, repaired_sha256 string"))
