import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import conversation_repair as cr

PAIRS = {"su", "ua", "au"}


def cheapest(turns):
    """Cost, audit and roles of the best repair of (initial, fault) turns, by a search that keeps whole strings."""
    best = {"": (0, "", ())}
    for initial, fault in [*turns, (None, None)]:
        # Up to two turns are inserted before each turn and at the end.
        for _ in range(2):
            for roles, (cost, audit, made) in list(best.items()):
                for new in "ua":
                    way = (cost + 2, audit + "I", (*made, new))
                    best[roles + new] = min(best.get(roles + new, way), way)
        if initial:
            after = {}
            for roles, (cost, audit, made) in best.items():
                ways = [(roles, (cost + 3, audit + "D", made))]
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    ways += [(roles + initial, (cost + extra, audit + "K", (*made, None)))]
                    ways += [(roles + r, (cost + 2 + extra, audit + "R", (*made, r))) for r in "ua"]
                for key, way in ways:
                    after[key] = min(after.get(key, way), way)
            best = after
        # Only the start of a legal conversation can become one.
        best = {k: v for k, v in best.items() if re.fullmatch(r"s?(ua)*u?", k)}
    return min(v for k, v in best.items() if re.fullmatch(r"(s?(ua)+)?", k))


def test_repairs_match_a_search_over_whole_strings():
    kinds = [(i, f) for i in ("s", "u", "a", "x") for f in (None, "truncated", "blank")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            tables = [cr.turn_edits(*t)[0] for t in turns] + [cr.END]
            state = [cr.EMPTY, *cr.crossings(tables, cr.EMPTY, cr.ASSISTANT)][-1]
            audit = "".join(cr.edits(list(turns), cr.EMPTY, state)[0]) if turns else ""
            cost = cr.ahead(tables, cr.EMPTY)[0][cr.ASSISTANT]
            assert (cost, audit + "I" * cr.CLOSING[state]) == cheapest(turns)[:2]


def plain(rows):
    """Report and hash per conversation, from (conv_id, turn, role, text) rows."""
    groups = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            groups.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, faults = set(), []
        for _, role, text in turns:
            end = text.rstrip(cr.SPACE)
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                          "truncated" if end[-1] not in ".!?" else None)
            seen.add((role, text))
        cost, audit, made = cheapest([(r[:1], f) for (_, r, _), f in zip(turns, faults)])
        numbers = {t for t, _, _ in turns} - {None}
        left, new, lines = iter(turns), iter(made), []
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(left)
            if edit != "D":
                lines.append(f"{ {'u': 'user', 'a': 'assistant', None: role}[next(new)]}:{text}")
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
               sum(a[1][:1] + b[1][:1] not in PAIRS for a, b in zip(turns, turns[1:])), cost, audit,
               hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def results(frame):
    report, messages = cr.repair_conversations(frame)
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return sorted(map(tuple, report.join(cr.conversation_hashes(messages), "conv_id", "left").select(columns).collect()))


# The chat turns below are made up for the test.
@pytest.mark.parametrize("chunk", [512, 2])
def test_odd_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(cr, "CHUNK_TURNS", chunk)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "system", "Be brief."), (3, None, None, None),
            (4, None, "user", "Hm?"), (4, 5, "assistant", "So"), (4, 9, "assistant", "Yes. \n"), (4, 9, "assistant", "Yes. \n"),
            (5, 2, "assistant", ""), (5, 1, "tool", "x"), (None, 1, "user", "Lost."), (6, 1, "user", "a" * 100000 + ".")]
    rows += [(7, i, ("user", "assistant", "system")[i * i % 3], "Same." if i % 2 else f"Turn {i // 3}" + "." * (i % 5 > 1))
             for i in range(40)]
    rows += [(8, 3, "user", "Again.")] * 20
    frame = spark.createDataFrame([(*r, 1, "z") for r in rows], "conv_id long, turn long, role string, text string, place int, edit string")
    assert results(frame) == sorted(plain(rows))
    assert results(frame.limit(0)) == []


def test_tables_match_the_plain_version(spark):
    from tests.conftest import data_dir, data_root
    for folder in (data_dir("sf0.01"), f"{data_root()}/odd"):
        frame = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
        # Faults made up for the test: some turns lose their text or their end.
        frame = frame.withColumn("text", F.expr("case crc32(text) % 7 when 0 then ' ' when 1 then concat(text, ' and') else text end"))
        assert results(frame) == sorted(plain(map(tuple, frame.collect())))
