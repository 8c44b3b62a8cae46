"""Readers and sinks (CSV, Parquet, materialised intermediates)."""

from __future__ import annotations

import csv
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import scratch_path
from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema (no inference pass)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


# CSV timestamps without a zone, with as many digits of a second as there are.
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, paths, schema=None, header: bool = True, sep: str = ",",
             multiline: bool = False) -> DataFrame:
    """CSV scan with a declared schema, or inferred types when none is given.

    ``paths`` may be one path, a directory or a list; the path of each row's file is kept in ``_source_file``.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("timestampNTZFormat", CSV_TIME)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(paths)
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType, sep: str = ",") -> DataFrame:
    """All CSV files below ``folder`` as one table with the columns of ``schema``, whatever columns a file has and in
    whatever order: each is matched by its name in the file's header, and is null where the file lacks it.

    Files with equal headers are read together, so there are as many scans as kinds of headers.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    first = (lines.filter("start = 0").withColumn("line", F.monotonically_increasing_id()).groupBy("path")
             .agg(F.min_by("value", "line").alias("header")))
    kinds: dict[str, list[str]] = {}
    for row in first.collect():
        kinds.setdefault(row["header"], []).append(row["path"])
    tables = []
    for header, paths in sorted(kinds.items()):
        names = next(csv.reader([header.removeprefix("\ufeff")], delimiter=sep))
        declared = StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in names])
        part = read_csv(spark, paths, declared, sep=sep)
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in names}
        tables.append(part.withColumns(missing).select(*schema.names, "_source_file"))
    if not tables:
        return spark.createDataFrame([], StructType([*schema, StructField("_source_file", StringType())]))
    return reduce(DataFrame.unionByName, tables)


def read_daily_files(spark: SparkSession, folder: str, schema: StructType, sep: str = ",") -> DataFrame:
    """:func:`read_csv_folder` for files named by a day (``2017-03-10``), which becomes the column ``file_date``."""
    day = F.to_date(F.regexp_extract("_source_file", r"(\d{4}-\d{2}-\d{2})[^\d]*(?:/[^/]*)?$", 1))
    return read_csv_folder(spark, folder, schema, sep).select(day.alias("file_date"), *schema.names)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", True).option("sep", sep).option("timestampNTZFormat", CSV_TIME).csv(path)


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir``, or a fresh folder for this run of ``job`` below the shared checkpoint folder."""
    return out_dir or scratch_path(spark, f"{job}-{uuid.uuid4().hex}")


def write_new(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` to a folder that doesn't exist yet and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """A prepared table, written to ``path`` once and read back; later calls reuse the saved copy.

    Reading back cuts the lineage, so a long chain of stages is not recomputed after a lost executor.
    """
    try:
        return df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_new(df, path)


def date_range(spark: SparkSession, start: str, end: str, step: int = 1, fmt: str = "yyyy/MM/dd") -> DataFrame:
    """Dates in ``[start, end)`` every ``step`` days; ``end`` is excluded. Columns ``date`` and ``date_key``."""
    start_d = F.to_date(F.lit(start.replace("/", "-")))
    end_d = F.to_date(F.lit(end.replace("/", "-")))
    n_days = spark.range(1).select(F.datediff(end_d, start_d).alias("n")).first()["n"]
    n = max(0, (n_days + step - 1) // step)
    return (spark.range(n).select(F.date_add(start_d, (F.col("id") * step).cast("int")).alias("date"))
            .withColumn("date_key", F.date_format("date", fmt)))
