import os
import struct
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.packing import TOKENIZER_FILE, pack_documents, packed_sequences, plan_windows
from tests.conftest import data_dir, data_root

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def check(rows, docs, window):
    """Pieces hold each document's ids once and lie side by side in their sequences."""
    expected = defaultdict(list)
    for d in docs:
        expected[d.doc_id].append(ids_of(d.text))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        places[r.sequence_id].append((r.offset, r.length))
    wanted = {i: sorted((s, len(x[s:s + window]), zlib.crc32(struct.pack(f"<{len(x[s:s + window])}I", *x[s:s + window])),
                         len(x)) for x in many for s in range(0, len(x), window)) for i, many in expected.items()}
    assert {i: sorted(p) for i, p in pieces.items()} == wanted
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= window
    assert sorted(places) == list(range(len(places)))
    return sum(len(x) for many in expected.values() for x in many) / (len(places) * window)


def test_documents_are_packed_with_little_padding(spark):
    for folder in (data_dir(), f"{data_root()}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        assert check(packed_sequences(spark, folder).collect(), docs, 2048) > 0.98


def test_odd_documents(spark):
    # Invented texts: none, empty, white space, a special string, combining accents, a long text.
    texts = [None, "", " \n\t ", "a <|endoftext|> b", "é ́e Σ ΑΣ", "many Words, here's " * 900, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, PATH, window=64, keep_ids=True).collect()
    check(rows, docs.collect(), 64)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    for window, n in ((16, 5), (64, 3000), (256, 40_000)):
        counts = np.bincount(np.minimum(window, rng.geometric(3 / window, n)), minlength=window + 1)
        plan = plan_windows(counts, window)
        used = np.zeros(window + 1, np.int64)
        for lengths, times in plan:
            assert 0 < sum(lengths) <= window and times > 0
            np.add.at(used, lengths, times)
        assert (used == counts).all()
        full = sum(times for _, times in plan) * window
        assert n < 100 or (counts * np.arange(window + 1)).sum() / full > 0.99
