"""Web archives: write pages as WARC records, read them back, and merge their indexes into capture histories."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

from .common import read_columns, stored, text_runs

END = "\r\n\r\n"
FILE_RECORDS = 10_000
CAPTURED_AT = "2024-01-01T00:00:00Z"
INDEX = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string, position long")


def _record(page_id, url: str | None, captured_at: str, html: str | None, first) -> str:
    """One WARC record without its closing blank lines. ``first`` is the page that holds an equal payload."""
    payload = (html or "").encode("utf-8", "replace")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}"
    revisit = first is not None and first != page_id
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {captured_at}')}>",
             f"WARC-Date: {captured_at}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(head) + (0 if revisit else len(payload))}"]
    if url is not None:
        clean = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {clean}")
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"Refers-To-Page-ID: {first}"]
    return "\r\n".join(lines) + END + head + ("" if revisit else payload.decode("utf-8"))


def write_archives(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT, min_bytes: int = 0,
                   file_records: int = FILE_RECORDS) -> None:
    """Write every page (``page_id``, ``url``, ``html``) as a record of the WARC files under ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is a response and the
    others are revisits of it. A null page has an empty payload. Spark's text writer ends each record with the
    blank lines that the format asks for, so the files reach any store and survive lost tasks.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit("")))
                         .alias("digest"))
    long_enough = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes
    repeated = (pages.filter(long_enough).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    rows = pages.join(stored(repeated, "payloads"), "digest", "left").select("page_id", "url", "first", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in text_runs(batches, 3):
            ids, urls, firsts = (piece.column(i).to_pylist() for i in range(3))
            records = [_record(i, u, captured_at, t, f) for i, u, f, t in zip(ids, urls, firsts, texts)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    (rows.mapInArrow(run, "value string").write.option("lineSep", END)
     .option("maxRecordsPerFile", file_records).text(path))


def url_key(url: str | None) -> str:
    """A URL with its host turned round, so that a site's captures sort together: ``org,example,www)/path``."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def parse_archive(content: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """(position, headers, block) of each record; lengths, not separators, tell where a record ends."""
    view, at = memoryview(content), 0
    while at < len(content):
        stop = content.index(b"\r\n\r\n", at)
        lines = content[at:stop].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin, size = stop + 4, int(headers["Content-Length"])
        yield at, headers, view[begin:begin + size]
        at = begin + size + 4


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index of each archive under ``path`` as a run sorted by URL key, time and page. Payloads of responses
    are measured and digested anew; a revisit repeats what its record says of the payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for at, head, block in parse_archive(content.as_py()):
                    http, _, payload = bytes(block).partition(b"\r\n\r\n")
                    kind = head["WARC-Type"]
                    if kind == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    else:
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    ids = [int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID")]
                    rows.append((url_key(head.get("WARC-Target-URI")), head["WARC-Date"], ids[0], size, digest,
                                 kind, ids[1], name.rsplit("/", 1)[-1], at))
                rows.sort(key=_order)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [c.split()[0] for c in INDEX.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in INDEX.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, INDEX)


def _order(row: Sequence) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, place in it) in order.

    Each inner node keeps the loser of its match, so a new entry plays only against those on its way to the top.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * size

    def less(a: int, b: int) -> bool:
        if a >= len(runs) or at[a] >= len(runs[a]):
            return False
        if b >= len(runs) or at[b] >= len(runs[b]):
            return True
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if less(a, b) else (b, a)
    best = winners[1]
    for _ in range(sum(map(len, runs))):
        yield best, at[best]
        at[best] += 1
        node = (best + size) // 2
        while node:
            if less(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_histories(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs of all archives into one order by URL key, time and page.

    Every task gets one range of that order, cut also inside the captures of a single URL, and merges what each
    run holds of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys = [_order(r) for r in zip(*(table.column(i).to_pylist() for i in range(3)))]
        rows: dict[str, list[int]] = {}
        for i, name in enumerate(table["archive"].to_pylist()):
            rows.setdefault(name, []).append(i)
        # A run arrives as it was written unless a fetch was repeated; sorting a sorted list is one pass.
        places = [sorted(places, key=keys.__getitem__) for places in rows.values()]
        order = [places[r][i] for r, i in merge_runs([[keys[i] for i in p] for p in places])]
        yield from table.take(np.array(order)).combine_chunks().to_batches(max_chunksize=10_000)

    count = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(count, "url_key", "captured_at", "page_id").mapInArrow(run, INDEX)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and return their merged index: per page its
    payload's length and SHA-1 digest, whether it is a response or revisits another page, and where it lies."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), path)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    merged = merge_histories(stored(read_runs(spark, path), "runs"))
    return merged.select(*first, *[c for c in merged.columns if c not in first])
