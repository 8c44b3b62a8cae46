"""Supplier volume growth on the line-item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel as pn
from ..sources.tables import read_table


def growth_ratios(df: DataFrame, keys, order: str, col: str, period: int = 12) -> DataFrame:
    """r1 = y/y(t-p), r2 = r1/r1(t-p), r3 = r2/r2(t-p) on a dense step axis, plus r1 and r2 at offset p."""
    w = pn.step_window(keys, [order])
    df = df.withColumn("r1", F.try_divide(F.col(col), F.lag(col, period).over(w)))
    df = df.withColumn("r2", F.try_divide(F.col("r1"), F.lag("r1", period).over(w)))
    df = df.withColumn("r3", F.try_divide(F.col("r2"), F.lag("r2", period).over(w)))
    return df.withColumn(f"r1_o{period}", F.lag("r1", period).over(w)).withColumn(
        f"r2_o{period}", F.lag("r2", period).over(w))


def supplier_growth_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of monthly shipped quantity per supplier, and ratios of those ratios."""
    li = read_table(spark, data_dir, "lineitem")
    monthly = li.groupBy("l_suppkey", F.trunc(F.to_date("l_shipdate"), "month").alias("month")).agg(
        F.sum("l_quantity").alias("y"))
    grid = pn.densify_months(monthly, ["l_suppkey"], "month")
    monthly = monthly.select(F.col("l_suppkey").alias("supplier"), F.col("month").alias("shipped"), "y")
    dense = grid.join(monthly, F.col("l_suppkey").eqNullSafe(F.col("supplier")) & (F.col("month") == F.col("shipped")), "left")
    dense = dense.select("l_suppkey", "month", F.coalesce("y", F.lit(0.0)).alias("y"))
    out = growth_ratios(dense, ["l_suppkey"], "month", "y", 12)
    return out.select("l_suppkey", "month", "y", "r1", "r2", "r3", "r1_o12", "r2_o12")


SUPPLIER_GROWTH_RATIOS_SQL = """
WITH m AS (SELECT l_suppkey, CAST(date_trunc('month', l_shipdate) AS DATE) AS month, sum(l_quantity) AS y
           FROM lineitem GROUP BY ALL),
g AS (SELECT l_suppkey, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY l_suppkey),
d AS (SELECT g.l_suppkey, g.month, coalesce(m.y, 0.0) AS y FROM g LEFT JOIN m
      ON g.l_suppkey IS NOT DISTINCT FROM m.l_suppkey AND g.month = m.month),
a AS (SELECT *, y / nullif(lag(y, 12) OVER w, 0) AS r1 FROM d WINDOW w AS (PARTITION BY l_suppkey ORDER BY month)),
b AS (SELECT *, r1 / nullif(lag(r1, 12) OVER w, 0) AS r2 FROM a WINDOW w AS (PARTITION BY l_suppkey ORDER BY month)),
c AS (SELECT *, r2 / nullif(lag(r2, 12) OVER w, 0) AS r3, lag(r1, 12) OVER w AS r1_o12, lag(r2, 12) OVER w AS r2_o12
      FROM b WINDOW w AS (PARTITION BY l_suppkey ORDER BY month))
SELECT l_suppkey, month, y, r1, r2, r3, r1_o12, r2_o12 FROM c
"""
