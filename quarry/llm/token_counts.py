"""Token counts of whole documents, without moving any token out of the Python workers."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_columns, text_runs
from .words import PieceCache, load_tokenizer, spaced_pieces

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_PIECES = 1_000_000
_caches: dict[tuple[str, int], PieceCache] = {}


def _lengths(path: str, cache_pieces: int) -> PieceCache:
    """The cache of this worker process; it lasts from one task to the next."""
    if (path, cache_pieces) not in _caches:
        tokenizer = load_tokenizer(path)
        _caches[path, cache_pieces] = PieceCache(
            lambda pieces: map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False)), cache_pieces)
    return _caches[path, cache_pieces]


def count_tokens(texts: list[str | None], cache: PieceCache) -> list[int]:
    """Tokens of each text. Pieces after the first begin with a space, which belongs to their first token."""
    counts = []
    for text in texts:
        first, rest = spaced_pieces(text or "")
        pieces = [" " + piece for piece in rest]
        pieces.append(first)
        try:
            counts.append(sum(map(cache.__getitem__, pieces)))
        except KeyError:
            cache.learn(set(pieces))
            counts.append(sum(map(cache.__getitem__, pieces)))
    return counts


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text", cache_pieces: int = CACHE_PIECES) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Tokens are those of the byte-level tokenizer at ``tokenizer_path`` for the whole text, without added special
    tokens; special strings inside a text count as the special token. Null and empty texts have none. The text
    goes to the workers in Arrow batches, is encoded in runs of similar size in bytes, and only lengths return.
    ``tokenizer_path`` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _lengths(tokenizer_path, cache_pieces)
        for rows, texts in text_runs(batches, 2):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(count_tokens(texts, cache), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    cols = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    kind = cols.schema["doc_id"].dataType.simpleString()
    return (cols.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token counts of all documents, and which have more than 512 tokens. ``tokenizer_dir`` defaults
    to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                        os.path.join(folder, TOKENIZER_FILE))
