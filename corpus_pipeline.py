"""From raw documents to packed training sequences: the stages of a corpus run, in order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.classifier import keep_good_documents
from quarry.llm.common import read_columns, stored
from quarry.llm.decontamination import contamination
from quarry.llm.packing import TOKENIZER_FILE, pack_documents
from quarry.llm.simhash import simhash_groups
from quarry.llm.surrogates import with_surrogates


def _matching(docs: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose id and text are listed in ``wanted`` (``id``, ``hash``), or the others."""
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["id"]) & (F.xxhash64(docs["text"]) == wanted["hash"]), how)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_columns(spark, sf_dir, "labels", "doc_id", "quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of repeated rows, keep one."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = (simhash_groups(docs, shingle_words=4, max_bits=4).filter(first)
            .groupBy("component_id", "doc_id").agg(F.min("text_hash").alias("hash"), F.count(F.lit(1)).alias("n")))
    kept = stored(kept.select(F.col("doc_id").alias("id"), "hash", "n"), "kept")
    once = _matching(docs, kept.filter("n = 1"), "left_semi")
    if kept.filter("n > 1").isEmpty():
        return once
    # Rows may share both id and text; these few are told apart by nothing, so any one of them stays.
    repeated = _matching(docs, kept.filter("n > 1"), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    items = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    found = contamination(docs, items).filter("contaminated")
    return _matching(docs, stored(found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct(),
                                  "contaminated"), "left_anti")


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return with_surrogates(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048. TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep_ids=True)


STAGES = [("quality classifier", quality), ("SimHash near-dedup", near_duplicates),
          ("benchmark decontamination", decontamination), ("surrogates", private_data), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_columns(spark, sf_dir, "documents", "*")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
