"""Calendar tables derived from the holiday overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import is_off_day
from ..sources.tables import date_range, read_table


def calendar_distances(dates: DataFrame, holidays: DataFrame, date: str = "date") -> DataFrame:
    """Non-working flag, weekend and month-edge flags, and day distances to year, month, weekend and
    holiday edges. The holiday calendar is a small fixed table: it is broadcast for the flag, and its
    non-working dates are gathered once (a scalar subquery) for the nearest-holiday distance."""
    hol = holidays.select(F.col("day").alias(date), F.col("is_off").alias("_listed"))
    off_days = holidays.filter(F.col("is_off") == 1).agg(F.collect_list("day").alias("_off_days")).scalar()
    d = F.col(date)
    wd = F.weekday(d)
    out = dates.join(F.broadcast(hol), date, "left").withColumn("_off_days", off_days)
    return out.select(
        d, is_off_day(date, "_listed").alias("is_off"), (wd >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("month_start"), (d == F.last_day(d)).cast("int").alias("month_end"),
        (F.dayofyear(d) - 1).alias("days_from_year_start"),
        F.datediff(F.make_date(F.year(d), F.lit(12), F.lit(31)), d).alias("days_to_year_end"),
        F.datediff(F.last_day(d), d).alias("days_to_month_end"),
        F.when(wd >= 5, 0).otherwise(5 - wd).alias("days_to_weekend"),
        F.array_min(F.transform(F.col("_off_days"), lambda h: F.abs(F.datediff(h, d)))).alias("days_to_holiday"))


def holiday_calendar_distances(spark: SparkSession, data_dir: str, start: str = "2017-01-01",
                               end: str = "2023-01-01") -> DataFrame:
    """Calendar features for every date in [start, end)."""
    dates = date_range(spark, start, end).select("date")
    return calendar_distances(dates, read_table(spark, data_dir, "holidays"))


HOLIDAY_CALENDAR_DISTANCES_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2017-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
o AS (SELECT day FROM holidays WHERE is_off = 1)
SELECT d.date,
  CAST(coalesce(h.is_off, CAST(isodow(d.date) >= 6 AS INT)) AS INT) AS is_off,
  CAST(isodow(d.date) >= 6 AS INT) AS is_weekend, CAST(day(d.date) = 1 AS INT) AS month_start,
  CAST(d.date = last_day(d.date) AS INT) AS month_end, CAST(dayofyear(d.date) - 1 AS INT) AS days_from_year_start,
  CAST(make_date(year(d.date), 12, 31) - d.date AS INT) AS days_to_year_end,
  CAST(last_day(d.date) - d.date AS INT) AS days_to_month_end,
  CAST(CASE WHEN isodow(d.date) >= 6 THEN 0 ELSE 6 - isodow(d.date) END AS INT) AS days_to_weekend,
  CAST((SELECT min(abs(o.day - d.date)) FROM o) AS INT) AS days_to_holiday
FROM d LEFT JOIN holidays h ON h.day = d.date
"""
