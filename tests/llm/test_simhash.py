import random

import xxhash

from quarry.llm.common import connected_components
from quarry.llm.simhash import fingerprint, links, near_duplicate_documents, simhash_groups
from tests.conftest import data_dir, data_root


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes) > 0)


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_matches_definition():
    for text in [None, "", " \t\n", "One", "a b c", "A b\x0bC  d", "É a É b é c d e", "x " * 50 + "y z q"]:
        assert fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text), text


def test_links_join_every_close_pair(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(300)}
    for v in list(values)[:120]:
        for bits in (1, 2, 4, 4, 5):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values |= {0, 1, 3, (1 << 64) - 1, 1 << 63}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame([(v,) for v in signed], "fp long")
    close = [(a, b) for a in signed for b in signed
             if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 4]
    assert len(close) > 400
    expected = plain_components(signed, close)
    for bucket_rows in (20_000, 1):
        found = [(r.u, r.v) for r in links(nodes, 4, bucket_rows).collect()]
        assert plain_components(signed, found) == expected


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(300, 300)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}}


def test_groups_of_odd_documents(spark):
    # Invented texts: copies, a near copy, nulls, empty texts and repeated ids.
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long, 1), (3, long, 1), (9, long + " end", 1), (4, None, 1), (2, "", 1), (8, "solo text", 1),
            (8, "solo text", 1), (None, "nobody owns this text at all", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (4, 2), (2, 2), (8, 8), (8, 8), (None, None)], key=str)
    assert simhash_groups(docs.limit(0)).count() == 0


def test_documents_match_brute_force(spark):
    for folder in (data_dir(), f"{data_root()}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs]
        distinct = sorted({p for _, p in prints})
        label = plain_components(distinct, [(a, b) for i, a in enumerate(distinct) for b in distinct[i + 1:]
                                            if (a ^ b).bit_count() <= 4])
        first = {}
        for i, p in prints:
            if i is not None:
                first[label[p]] = min(i, first.get(label[p], i))
        expected = sorted(((i, f"{p:016x}", first.get(label[p])) for i, p in prints), key=str)
        got = near_duplicate_documents(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
        assert sorted(map(tuple, got), key=str) == expected
