import hashlib
import re

from quarry.llm.decontamination import contaminated_documents, contamination, quoted_windows
from tests.conftest import data_dir, data_root

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))


def plain(docs, items):
    windows = {}
    for i, text in items:
        w = split(text)
        for s in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[s:s + 10]), set()).add(str(i))
    sizes = {len(w) for w in windows}
    for i, text in docs:
        w, hit, found = split(text), set(), set()
        for size in sizes:
            for s in range(len(w) - size + 1):
                if (k := tuple(w[s:s + size])) in windows:
                    hit.update(range(s, s + size))
                    found |= windows[k]
        yield (i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


def test_documents_match_brute_force(spark):
    for folder in (data_dir("sf0.01"), f"{data_root()}/odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        got = sorted((tuple(r)[:6] for r in contaminated_documents(spark, folder).collect()), key=str)
        assert got == sorted(plain(docs, items), key=str)
        assert any(r[5] for r in got) and not all(r[5] for r in got)


def test_odd_rows(spark):
    # Invented texts: overlaps, repeated words, short items, other scripts, nulls and equal items.
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, "Short ITEM"), (3, "a a a"), (4, None),
             (5, "..."), (6, "short item"), (10, "É漢 x"), (None, "unnamed item here")]
    docs = [(1, "Zero one two three, four five six seven eight nine TEN eleven twelve short item"), (2, "a a a a b a a"),
            (3, None), (4, ""), (5, "short. item"), (6, "é漢 x É漢 X"), (7, "one two three four five six seven eight nine"),
            (7, "short item"), (None, "short item"), (8, "word " * 30_000 + "a a a")]
    d = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, word int")
    b = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, window int")
    named = [r for r in items if r[0] is not None]
    assert sorted((tuple(r)[:6] for r in contamination(d, b).collect()), key=str) == sorted(plain(docs, named), key=str)
    assert contamination(d.limit(0), b).count() == 0
    assert not any(r.contaminated for r in contamination(d, b.limit(0)).collect())


def test_many_windows_find_the_same(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir()}/benchmark.parquet").select("item_id", "text")

    def found(limit):
        return sorted((r.doc_id, r.start, r.end, sorted(r.item_ids))
                      for r in quoted_windows(docs, items, broadcast_bytes=limit).collect())

    assert found(64_000_000) == found(-1) != []
