"""Jobs that bring skewed or free-form columns into a uniform shape, and compare their distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import nfkc_lower
from ..operators import reshape as rs
from ..sources.tables import read_table

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")
# The price that stands for "unknown" in the product catalogue.
UNKNOWN_PRICE = 40000000.07


def truncate_long_tail(spark: SparkSession, data_dir: str, table: str = "taxi_orders",
                       cols: tuple = ("PASS_MILE", "NOPASS_MILE", "WAITING_TIME"), share: float = 0.99) -> DataFrame:
    """Trip distances and waiting times capped at their 99th percentile, one row per order."""
    rows = read_table(spark, data_dir, table)
    return rs.cap_tail(rows.select(*[c for c in rows.columns if c == "GETON_DATE"], *cols), list(cols), share)


def distribution_psi(spark: SparkSession, data_dir: str, labels: tuple = (("ad_clicks", "label"), ("weather", "temperature")),
                     bins: int = 10) -> DataFrame:
    """How far every numeric column's distribution differs between labelled and unlabelled rows, per table."""
    def of(table: str, label: str) -> DataFrame:
        rows = read_table(spark, data_dir, table)
        cols = [c for c, kind in rows.dtypes if kind in NUMERIC and c != label]
        found = rs.stability_index(rows, F.col(label).isNotNull(), cols, bins)
        return found.select(F.lit(table).alias("table"), "column", "n_expected", "n_actual", "psi")

    return reduce(DataFrame.unionByName, [of(*pair) for pair in labels])


def price_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product prices made nearly normal by the most likely Box-Cox power."""
    prices = read_table(spark, data_dir, "products").select("id", "locale", "price")
    return rs.box_cox_transform(prices, "price", (UNKNOWN_PRICE,)).select("id", "locale", "price", "lambda", "price_boxcox")


def product_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free-text size of every product as leading words, all numbers and the unit after the last number."""
    size = F.trim(F.regexp_replace(nfkc_lower("size"), r"(?U)\s+", " "))
    rows = read_table(spark, data_dir, "products").select("id", "locale", size.alias("size"))
    numbers = F.regexp_extract_all("size", F.lit(r"([0-9]+(?:\.[0-9]+)?)"), F.lit(1)).cast("array<double>")
    words = F.trim(F.regexp_extract("size", r"^([^0-9]*)", 1))
    unit = F.regexp_extract("size", r"[0-9]+(?:\.[0-9]+)? ?(\p{L}*)[^0-9]*$", 1)
    return rows.select("id", "locale", F.nullif(words, F.lit("")).alias("words"),
                       F.coalesce(numbers, F.array().cast("array<double>")).alias("numbers"),
                       F.nullif(unit, F.lit("")).alias("unit"))
