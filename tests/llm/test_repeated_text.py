import hashlib
import random
from pathlib import Path

from quarry.llm.repeated_text import documents_without_repeats, remove_repeats
from quarry.session import checkpoint_dir
from tests.conftest import data_dir


def plain(docs):
    """Brute force over rows of (id, text) with different ids."""
    seen, out = set(), []
    for i, text in sorted(docs, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            piece = data[s:s + 100]
            if piece in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(piece)
        runs = sum(1 for k in range(len(data)) if gone[k] and (k == 0 or not gone[k - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_documents_match_brute_force(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, documents_without_repeats(spark, data_dir()).collect()), key=str)
    assert got == plain(docs)


def test_odd_texts(spark):
    # Invented texts: copies, shifted passages, periodic text, cuts inside characters, strings of exactly 99 and 100 bytes.
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdé ") for _ in range(260))
    exact = "".join(rng.choice("xyz") for _ in range(100))
    texts = [passage, passage, "1" + passage[3:200] + "!", "ab" * 400, None, "", "", exact[:99], exact[:99], "é" + exact + "é",
             exact, exact + exact, "22" + passage + passage, "ü" * 120, "xü" + "ü" * 130, "c" * 100, "c" * 99, "c" * 101]
    docs = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, size int")
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                  for r in remove_repeats(frame).collect()), key=str)
    assert got == plain(docs)
    assert remove_repeats(frame.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, passage), (1, passage), (None, passage)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(twice).collect()) == [0, 0, len(passage.encode())]


def test_scratch_space_stays_near_the_size_of_the_texts(spark):
    # Invented texts of random letters; some share a passage.
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=500))
    docs = [(i, "".join(rng.choices("abcdefghijklmnop ", k=3000)) + passage * (i % 10 == 0)) for i in range(400)]
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    removed = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).agg({"n_removed": "sum"}).first()[0]
    assert removed == sum(row[2] for row in plain(docs))
    written = set(folder.rglob("*.parquet")) - before
    assert sum(f.stat().st_size for f in written if f.is_file()) < 2 * sum(len(t) for _, t in docs)


def test_repeats_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.repeated_text.CHUNK_BYTES", 700)
    monkeypatch.setattr("quarry.llm.repeated_text.SLOT_BYTES", 500)
    # Invented texts: passages of a few letters, put together in different orders.
    rng = random.Random(8)
    parts = ["".join(rng.choices("abcü ", k=rng.randint(60, 180))) for _ in range(300)]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 5)))) for i in range(120)]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got), key=str) == plain(docs)
