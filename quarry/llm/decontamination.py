"""Find benchmark items quoted in documents with a prefix-filtered set join, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_columns, stored

WINDOW_WORDS = 10
# Windows are sent to every task up to this size in memory; more of them meet the documents in a shuffle.
BROADCAST_BYTES = 64_000_000
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters, digits and any character beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    # For plain ASCII the faster function gives the same.
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _SMALL))
    return F.filter(F.split(small, _BETWEEN), lambda w: w != "")


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``size`` consecutive words with the items that hold them: ``window``, ``item_ids``. A
    shorter item with words is one window."""
    listed = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0)))
    return (listed.filter(F.size("w") > 0).select("item_id", "w", F.explode(starts).alias("s"))
            .select("item_id", F.slice("w", F.col("s") + 1, size).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window's rarest word by its count in all documents, with its place in the window.

    A document quotes a window only if it has all of its words, so of the words ordered by rarity a prefix of one
    is enough to meet on.
    """
    vocabulary = stored(windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    # Counted before the join, so that each task sends a word once.
    counts = (docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .join(vocabulary, "word"))
    placed = windows.select("window", F.posexplode("window").alias("place", "word"))
    # A window with a word that no document has can't be quoted; the inner join leaves that word out, and the
    # check of the whole window refuses it later.
    return (placed.join(stored(counts, "counts"), "word").groupBy("window")
            .agg(F.min(F.struct("n", "word", "place")).alias("rarest"))
            .select("window", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place")))


def _bytes_in_memory(windows: DataFrame) -> int:
    """About how many bytes the rows of ``windows`` take: 16 for each array entry beside its text, 100 for a row."""
    size = sum((F.octet_length(F.array_join(c, "")) + 16 * F.size(c) for c in ("window", "item_ids")), F.lit(100))
    return windows.agg(F.sum(size.cast("long"))).first()[0] or 0


def quoted_windows(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES
                   ) -> DataFrame:
    """Every place where a document quotes a window: ``doc_id``, ``text_hash``, ``start``, ``end`` (word places)
    and ``item_ids``.

    Documents meet windows on the window's rarest word. The word's place fixes where the window would lie; it must
    fit into the document and then equal its words there. Windows of up to ``broadcast_bytes`` go to the documents.
    If there are more, each word goes to its windows, with no more of its document than a window can reach.
    """
    windows = stored(item_windows(items, size), "windows")
    keyed = stored(windows.join(rarest_words(windows, docs), "window"), "rarest")
    listed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    spread = listed.select("doc_id", "text_hash", "w", F.posexplode("w").alias("at", "word"), F.lit(0).alias("first"))
    if _bytes_in_memory(keyed) <= broadcast_bytes:
        keyed = F.broadcast(keyed)
    else:
        first = F.greatest(F.col("at") - (size - 1), F.lit(0))
        spread = spread.select("doc_id", "text_hash", F.slice("w", first + 1, 2 * size - 1).alias("w"), "at", "word",
                               first.alias("first"))
    start = F.col("at") - F.col("place")
    inside = start - F.col("first")
    return (spread.join(keyed, "word")
            .filter((inside >= 0) & (inside + F.size("window") <= F.size("w")))
            .filter(F.slice("w", F.greatest(inside, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            .select("doc_id", "text_hash", start.alias("start"), (start + F.size("window")).alias("end"), "item_ids"))


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any quoted window), ``n_items`` (items with
    a quoted window), ``items_sha256`` of their sorted, comma-joined ids, ``contaminated`` and ``text_hash``.

    Null and empty texts have no words and are clean; items without words have no windows. Repeated rows count
    alike.
    """
    docs = docs.select("doc_id", "text")
    found = stored(quoted_windows(docs, items, size), "quoted")
    key = ["doc_id", "text_hash"]
    spans = found.groupBy(*key, "start").agg(F.max("end").alias("end"))
    # The words that a span adds to all earlier ones of the same text.
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = spans.withColumn("new", new).groupBy(*key).agg(F.sum("new").cast("long").alias("n_hit"))
    named = (found.select(*key, F.explode("item_ids").alias("item")).distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_list("item")).alias("items")))
    totals = stored(hits.join(named, hits["doc_id"].eqNullSafe(named["doc_id"])
                              & (hits["text_hash"] == named["text_hash"]))
                    .select(hits["doc_id"].alias("id"), hits["text_hash"].alias("hash"), "n_hit", "items"), "hits")
    listed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return listed.join(totals, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")),
                       "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "text_hash")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is quoted from benchmark items, in windows of ten words."""
    return contamination(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                         read_columns(spark, data_dir, "benchmark", "item_id", "text"))
