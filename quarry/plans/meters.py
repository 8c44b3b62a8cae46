"""Energy meters and their area hierarchy: daily values, forecast grids, week pivots and the roll-up of
meter values through logical nodes to the roots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import hierarchy_rollup
from ..sources.tables import read_table

RESET_VALUE = -1.0  # value the meters send after a reset


def meter_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """A meter's value on a date: the mean of its non-null, non-reset readings that day."""
    r = read_table(spark, data_dir, "meter_readings")
    ok = r.filter(F.col("data_value").isNotNull() & (F.col("data_value") != RESET_VALUE))
    return ok.groupBy("meter", F.to_date("data_time").alias("date")).agg(F.avg("data_value").alias("value"))


def date_list(start: str, end: str, step: int = 1) -> list[dt.date]:
    s = dt.date.fromisoformat(start.replace("/", "-"))
    e = dt.date.fromisoformat(end.replace("/", "-"))
    out = []
    while s < e:
        out.append(s)
        s += dt.timedelta(days=step)
    return out


def forecast_grid(entities: DataFrame, key: str, dates, default: float = 0.0, fmt: str = "yyyy/MM/dd") -> DataFrame:
    """Every entity with every date of a (small, literal) date list; each entity row is expanded by the
    generator, so no join is needed."""
    arr = F.array(*[F.lit(d) for d in dates])
    out = entities.select(key, F.explode(arr).alias("date"))
    return out.withColumn("date_key", F.date_format("date", fmt)).withColumn("value", F.lit(default))


def meter_forecast_grid(spark: SparkSession, data_dir: str, start: str = "2022/04/18", end: str = "2022/04/25",
                        step: int = 1) -> DataFrame:
    """Every meter crossed with every date of [start, end), value 0."""
    meters = read_table(spark, data_dir, "meter_readings").select("meter").distinct()
    return forecast_grid(meters, "meter", date_list(start, end, step))


METER_FORECAST_GRID_SQL = """
SELECT m.meter, CAST(d AS DATE) AS date, strftime(d, '%Y/%m/%d') AS date_key, 0.0 AS value
FROM (SELECT DISTINCT meter FROM meter_readings) m,
     unnest(generate_series(DATE '2022-04-18', DATE '2022-04-24', INTERVAL 1 DAY)) t(d)
"""


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_table(spark, data_dir, "meter_links")
    return links.filter(F.col("link_order") == 1).select("meter", F.col("c_logic_id").alias("node"))


def node_rollup(values: DataFrame, links: DataFrame, nodes: DataFrame, dates: DataFrame) -> DataFrame:
    """Meter values by (meter, date) -> node values by (node, date).

    own(node, date) = base_value (0 when NULL) + the sum of its meters' values, or NULL when the base is NULL
    and no meter has a value. A node with its own value keeps it; any other takes the sum of its children.
    The result has one row per node and date (value may be NULL).
    """
    per_node = values.join(links, "meter").groupBy("node", "date").agg(F.sum("value").alias("_m"))
    base = nodes.select(F.col("c_logic_id").alias("node"), F.col("base_value"))
    day_arr = dates.agg(F.collect_set("date").alias("_d"))
    grid = base.withColumn("_days", day_arr.scalar()).select("node", "base_value", F.explode("_days").alias("date"))
    own = grid.join(per_node, ["node", "date"], "left").select(
        "node", "date", F.when(F.col("base_value").isNull() & F.col("_m").isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce("base_value", F.lit(0.0)) + F.coalesce("_m", F.lit(0.0))).alias("own"))
    edges = nodes.select(F.col("c_logic_id").alias("node"), F.col("parent_id").alias("parent"))
    rolled = hierarchy_rollup(own, edges, "node", "parent", "own", by=["date"])
    return grid.select("node", "date").join(rolled, ["node", "date"], "left").select(
        F.col("node").alias("c_logic_id"), "date", F.col("own").alias("value"))


def meter_node_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily area values from meter readings rolled up the node hierarchy."""
    values = meter_daily(spark, data_dir)
    nodes = read_table(spark, data_dir, "logic_nodes")
    return node_rollup(values, first_links(spark, data_dir), nodes, values.select("date").distinct())


WEEK_START = "2022-04-11"


def week_columns(first: str = WEEK_START, steps: int = 7):
    days = date_list(first, (dt.date.fromisoformat(first) + dt.timedelta(days=steps)).isoformat())
    return days, [f"d_{d.strftime('%Y_%m_%d')}" for d in days]


def meter_week_pivot(spark: SparkSession, data_dir: str, first: str = WEEK_START, steps: int = 7) -> DataFrame:
    """One row per meter, one column per date of the week; gaps are 0."""
    days, names = week_columns(first, steps)
    values = meter_daily(spark, data_dir).filter(F.col("date").isin(*days))
    meters = read_table(spark, data_dir, "meter_readings").select("meter").distinct()
    wide = values.groupBy("meter").agg(*[F.max(F.when(F.col("date") == F.lit(d), F.col("value"))).alias(n)
                                         for d, n in zip(days, names)])
    out = meters.join(wide, "meter", "left")
    return out.select("meter", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


METER_WEEK_PIVOT_SQL = """
WITH v AS (SELECT meter, CAST(data_time AS DATE) AS date, avg(data_value) AS value FROM meter_readings
           WHERE data_value IS NOT NULL AND data_value <> -1.0 GROUP BY ALL)
SELECT m.meter, """ + ", ".join(
    f"coalesce(max(CASE WHEN v.date = DATE '2022-04-{d:02d}' THEN v.value END), 0.0) AS d_2022_04_{d:02d}"
    for d in range(11, 18)) + """
FROM (SELECT DISTINCT meter FROM meter_readings) m LEFT JOIN v USING (meter) GROUP BY m.meter
"""


def unpivot_week(wide: DataFrame) -> DataFrame:
    cols = [c for c in wide.columns if c.startswith("d_")]
    long = wide.unpivot(["meter"], cols, "_col", "value")
    return long.select("meter", F.to_date(F.substring("_col", 3, 10), "yyyy_MM_dd").alias("date"), "value")


def meter_week_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide week table back to one row per meter and date."""
    return unpivot_week(meter_week_pivot(spark, data_dir))


METER_WEEK_UNPIVOT_SQL = """
WITH v AS (SELECT meter, CAST(data_time AS DATE) AS date, avg(data_value) AS value FROM meter_readings
           WHERE data_value IS NOT NULL AND data_value <> -1.0 GROUP BY ALL)
SELECT m.meter, CAST(d AS DATE) AS date, coalesce(v.value, 0.0) AS value
FROM (SELECT DISTINCT meter FROM meter_readings) m
CROSS JOIN unnest(generate_series(DATE '2022-04-11', DATE '2022-04-17', INTERVAL 1 DAY)) t(d)
LEFT JOIN v ON v.meter = m.meter AND v.date = CAST(d AS DATE)
"""
