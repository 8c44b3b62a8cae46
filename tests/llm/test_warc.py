import base64
import hashlib
import heapq
import random

from quarry.llm.warc import archived_pages, merge_histories, merge_runs, parse_archive, read_runs, url_key, write_archives
from tests.conftest import data_dir, data_root


def expected_rows(pages):
    largest = {}
    for p in pages:
        if p.page_id is not None:
            largest[p.html or ""] = max(p.page_id, largest.get(p.html or "", p.page_id))
    for p in pages:
        data = (p.html or "").encode()
        target = largest.get(p.html or "")
        revisit = target is not None and target != p.page_id
        yield (p.page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               "revisit" if revisit else "response", target if revisit else None)


def test_archives_return_every_page(spark):
    for folder in (data_dir(), f"{data_root()}/odd"):
        pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
        got = archived_pages(spark, folder).collect()
        assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected_rows(pages), key=str)
        keys = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in got]
        assert keys == sorted(keys)


def test_odd_pages_round_trip(spark, tmp_path):
    # Invented pages: payloads that look like record ends and heads, line breaks in an address, nulls, copies.
    html = ["a\r\n\r\nWARC/1.1\r\nb", None, "", "é漢" * 50_000, "same", "same", "\r\n\r\n", "same"]
    url = ["http://a.example/x\r\nEvil: 1", None, "not a url", "http://[bad", "https://B.example:81/?q=1", "", "x", "y"]
    pages = spark.createDataFrame([(i, u, h, 0) for i, (u, h) in enumerate(zip(url, html))],
                                  "page_id long, url string, html string, digest int")
    write_archives(pages, str(tmp_path / "w"), file_records=3)
    got = merge_histories(read_runs(spark, str(tmp_path / "w"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got)) == sorted(expected_rows(pages.collect()))
    whole = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    assert len(list(parse_archive(whole))) == len(html)
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert merge_histories(read_runs(spark, str(tmp_path / "none"))).count() == 0


def test_loser_tree_merges_like_a_heap():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7, 16, 19):
        runs = [sorted((rng.randrange(30),) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert [runs[r][i] for r, i in merge_runs(runs)] == list(heapq.merge(*runs))


def test_url_key():
    assert url_key("http://WWW.Example.org/A?b=1") == "org,example,www)/a?b=1"
    assert url_key(None) == ""
