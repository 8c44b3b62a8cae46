"""Taxi GPS traces and trips: cleaning, movement ranges, density grid, hot spots, trajectories, day-type
summary and a gradient-descent line fit of empty against paid mileage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ..functions.calendar import is_off_day
from ..functions.geo import GEOHASH_ALPHABET
from ..operators import geo
from ..sources.tables import output_folder, read_table, write_new

GPS_COLS = ["CARNO", "GPS_TIME", "LATITUDE", "LONGITUDE", "GPS_SPEED"]


def clean_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "taxi_gps")
    return geo.valid_points(raw, "LATITUDE", "LONGITUDE").distinct()


def trace_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw pings, dropped invalid pings, dropped repeats and kept pings."""
    raw = read_table(spark, data_dir, "taxi_gps")
    valid = geo.valid_points(raw, "LATITUDE", "LONGITUDE")
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw"))
    valid_n = valid.agg(F.count(F.lit(1)).alias("valid"))
    kept_n = valid.distinct().agg(F.count(F.lit(1)).alias("kept"))
    from ..operators.relational import with_one_row
    out = with_one_row(with_one_row(raw_n, valid_n), kept_n)
    return out.select("raw", (F.col("raw") - F.col("valid")).alias("dropped_invalid"),
                      (F.col("valid") - F.col("kept")).alias("dropped_repeats"), "kept")


def taxi_trace_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid, distinct pings. They and the drop counts are written as Parquet to ``out_dir``, by default a fresh folder below
    the shared one."""
    folder = output_folder(spark, out_dir, "taxi-cleaning")
    write_new(trace_cleaning_report(spark, data_dir), f"{folder}/taxi_trace_report")
    return write_new(clean_trace(spark, data_dir).select(*GPS_COLS), f"{folder}/taxi_trace_clean")


TAXI_TRACE_CLEANING_SQL = """
SELECT DISTINCT CARNO, GPS_TIME, LATITUDE, LONGITUDE, GPS_SPEED FROM taxi_gps WHERE LATITUDE <> 0 AND LONGITUDE <> 0
"""


def taxi_movement_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: pings and the ranges of latitude, longitude and speed over valid pings; dead trackers flagged."""
    pings = geo.valid_points(read_table(spark, data_dir, "taxi_gps"), "LATITUDE", "LONGITUDE")
    out = geo.movement_range(pings, "CARNO", "LATITUDE", "LONGITUDE", "GPS_SPEED")
    return out.select("CARNO", "pings", "lat_range", "lon_range", "speed_range", "dead")


TAXI_MOVEMENT_RANGE_SQL = """
SELECT CARNO, count(*) AS pings, max(LATITUDE) - min(LATITUDE) AS lat_range, max(LONGITUDE) - min(LONGITUDE) AS lon_range,
       max(GPS_SPEED) - min(GPS_SPEED) AS speed_range,
       (max(LATITUDE) - min(LATITUDE)) = 0 AND (max(LONGITUDE) - min(LONGITUDE)) = 0 AS dead
FROM taxi_gps WHERE LATITUDE <> 0 AND LONGITUDE <> 0 GROUP BY CARNO
"""


def gps_density_grid(spark: SparkSession, data_dir: str, cell: float = 0.01) -> DataFrame:
    """Valid pings and distinct cars per square grid cell."""
    pings = geo.valid_points(read_table(spark, data_dir, "taxi_gps"), "LATITUDE", "LONGITUDE")
    return geo.density_grid(pings, "LATITUDE", "LONGITUDE", cell, "CARNO")


GPS_DENSITY_GRID_SQL = """
SELECT CAST(floor(LATITUDE / 0.01) AS BIGINT) AS lat_cell, CAST(floor(LONGITUDE / 0.01) AS BIGINT) AS lon_cell,
       count(*) AS pings, count(DISTINCT CARNO) AS cars
FROM taxi_gps WHERE LATITUDE <> 0 AND LONGITUDE <> 0 GROUP BY ALL
"""


def car_trajectories(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Per car: its earliest valid distinct positions as an ordered path, and the count of all of them."""
    out = geo.trajectories(clean_trace(spark, data_dir), "CARNO", "GPS_TIME", "LATITUDE", "LONGITUDE", limit)
    return out.select("CARNO", "points", "path")


CAR_TRAJECTORIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM taxi_gps WHERE LATITUDE <> 0 AND LONGITUDE <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY CARNO ORDER BY GPS_TIME, LATITUDE, LONGITUDE) AS rn FROM c)
SELECT CARNO, count(*) AS points,
       list({'time': GPS_TIME, 'lat': LATITUDE, 'lon': LONGITUDE} ORDER BY GPS_TIME, LATITUDE, LONGITUDE)
         FILTER (WHERE rn <= 50) AS path
FROM r GROUP BY CARNO
"""


def geohash_hotspots(spark: SparkSession, data_dir: str, precision: int = 8, skip: int = 1, k: int = 10) -> DataFrame:
    """The busiest geohash cells of valid pick-up points after the ``skip`` busiest, with mean position."""
    orders = read_table(spark, data_dir, "taxi_orders")
    pts = geo.valid_points(orders, "GETON_LATITUDE", "GETON_LONGITUDE")
    return geo.geohash_hotspots(pts, "GETON_LATITUDE", "GETON_LONGITUDE", precision, skip, k)


def _geohash_sql(lat: str, lon: str, precision: int = 8) -> str:
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2

    def idx(v, lo, span, bits):
        return (f"CAST(least(greatest(ceil((CAST({v} AS DOUBLE) - ({lo})) / {span} * {float(2 ** bits)}) - 1, 0), "
                f"{2 ** bits - 1}) AS BIGINT)")
    lon_i, lat_i = idx(lon, -180.0, 360.0, lon_bits), idx(lat, -90.0, 180.0, lat_bits)
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            b = 5 * c + j
            src, shift = (lon_i, lon_bits - 1 - b // 2) if b % 2 == 0 else (lat_i, lat_bits - 1 - b // 2)
            terms.append(f"((({src} >> {shift}) & 1) << {4 - j})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' + '.join(terms)} AS INT) + 1, 1)")
    return " || ".join(chars)


GEOHASH_HOTSPOTS_SQL = """
WITH p AS (SELECT """ + _geohash_sql("GETON_LATITUDE", "GETON_LONGITUDE") + """ AS cell,
                  CAST(GETON_LATITUDE AS DOUBLE) AS la, CAST(GETON_LONGITUDE AS DOUBLE) AS lo
           FROM taxi_orders WHERE GETON_LATITUDE IS NOT NULL AND GETON_LONGITUDE IS NOT NULL
             AND GETON_LATITUDE <> 0 AND GETON_LONGITUDE <> 0),
c AS (SELECT cell, count(*) AS count, avg(la) AS mean_lat, avg(lo) AS mean_lon FROM p GROUP BY cell),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, cell) AS INT) AS rank, * FROM c)
SELECT rank, cell, count, mean_lat, mean_lon FROM r WHERE rank BETWEEN 2 AND 11
"""


def taxi_trip_day_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily empty-mileage share, mean trip distance and mean waiting time, averaged over working and
    non-working days. The holiday calendar is a small fixed table, so it is broadcast."""
    trips = read_table(spark, data_dir, "taxi_orders").withColumn("day", F.to_date("GETON_DATE"))
    hol = read_table(spark, data_dir, "holidays").select(F.col("day"), F.col("is_off").alias("_listed"))
    both = F.col("PASS_MILE").isNotNull() & F.col("NOPASS_MILE").isNotNull()
    daily = trips.groupBy("day").agg(
        F.sum(F.when(both, F.col("NOPASS_MILE").cast("double"))).alias("_np"),
        F.sum(F.when(both, F.col("PASS_MILE").cast("double"))).alias("_p"),
        F.avg(F.col("PASS_MILE").cast("double")).alias("trip_km"),
        F.avg(F.col("WAITING_TIME").cast("double")).alias("wait_seconds"))
    daily = daily.withColumn("empty_share", F.try_divide(F.col("_np"), F.col("_np") + F.col("_p")))
    daily = daily.join(F.broadcast(hol), "day", "left").withColumn(
        "day_type", F.when(is_off_day("day", "_listed") == 1, "non_working").otherwise("working"))
    return daily.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("days"), F.avg("empty_share").alias("empty_share"), F.avg("trip_km").alias("trip_km"),
        F.avg("wait_seconds").alias("wait_seconds"))


TAXI_TRIP_DAY_TYPE_SUMMARY_SQL = """
WITH t AS (SELECT CAST(GETON_DATE AS DATE) AS day, * FROM taxi_orders),
d AS (SELECT day,
        sum(CASE WHEN PASS_MILE IS NOT NULL AND NOPASS_MILE IS NOT NULL THEN CAST(NOPASS_MILE AS DOUBLE) END) AS np,
        sum(CASE WHEN PASS_MILE IS NOT NULL AND NOPASS_MILE IS NOT NULL THEN CAST(PASS_MILE AS DOUBLE) END) AS p,
        avg(CAST(PASS_MILE AS DOUBLE)) AS trip_km, avg(CAST(WAITING_TIME AS DOUBLE)) AS wait_seconds FROM t GROUP BY day),
e AS (SELECT d.*, CASE WHEN np + p <> 0 THEN np / (np + p) END AS empty_share,
        CASE WHEN coalesce(h.is_off, CAST(isodow(d.day) >= 6 AS INT)) = 1 THEN 'non_working' ELSE 'working' END AS day_type
      FROM d LEFT JOIN holidays h USING (day))
SELECT day_type, count(*) AS days, avg(empty_share) AS empty_share, avg(trip_km) AS trip_km, avg(wait_seconds) AS wait_seconds
FROM e GROUP BY day_type
"""


def gradient_descent_fit(df: DataFrame, x: str, y: str, lr: float = 1e-4, epochs: int = 50) -> DataFrame:
    """Full-batch gradient descent of y = w x + b from (0, 0), with the half mean squared error per epoch.

    Every epoch's gradient and loss depend on the data only through n, sum x, sum y, sum x^2, sum xy and
    sum y^2, so one distributed aggregate determines the whole trajectory; the epochs then run on those six
    numbers.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    m = (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
         .agg(F.count(F.lit(1)).alias("n"), F.sum(xs).alias("sx"), F.sum(ys).alias("sy"),
              F.sum(xs * xs).alias("sxx"), F.sum(xs * ys).alias("sxy"), F.sum(ys * ys).alias("syy")).first())
    n = float(m["n"])
    if n == 0:
        raise ValueError("no rows with both values")
    sx, sy, sxx, sxy, syy = (float(m[k] or 0.0) for k in ("sx", "sy", "sxx", "sxy", "syy"))
    w = b = 0.0
    rows = []
    for epoch in range(1, epochs + 1):
        gw = (w * sxx + b * sx - sxy) / n
        gb = (w * sx + b * n - sy) / n
        w, b = w - lr * gw, b - lr * gb
        sse = w * w * sxx + 2 * w * b * sx - 2 * w * sxy + n * b * b - 2 * b * sy + syy
        rows.append((epoch, w, b, sse / n / 2))
    schema = StructType([StructField("epoch", IntegerType()), StructField("w", DoubleType()),
                         StructField("b", DoubleType()), StructField("loss", DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema)


def gradient_descent_line_fit(spark: SparkSession, data_dir: str, lr: float = 1e-4, epochs: int = 50) -> DataFrame:
    """Line fit of empty mileage on paid mileage by full-batch gradient descent."""
    return gradient_descent_fit(read_table(spark, data_dir, "taxi_orders"), "PASS_MILE", "NOPASS_MILE", lr, epochs)


def taxi_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """When taxis start and how long they run, per kind of day.

    A car's day begins and ends with its first and last ping in motion. Means are taken over the cars of a day, then over the
    days. A day that the calendar lists is a holiday or, if it says so, a working day; other weekends are free."""
    moving = read_table(spark, data_dir, "taxi_gps").filter(
        (F.col("LATITUDE") != 0) & (F.col("LONGITUDE") != 0) & (F.col("GPS_SPEED") > 0) & ~F.isnan("GPS_SPEED"))
    hours = F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("GPS_TIME")) / 3.6e9
    cars = moving.withColumn("day", F.to_date("GPS_TIME")).withColumn("_h", hours).groupBy("day", "CARNO").agg(
        F.min("_h").alias("start"), (F.max("_h") - F.min("_h")).alias("run"))
    daily = cars.groupBy("day").agg(F.count(F.lit(1)).alias("cars"), F.avg("start").alias("start"), F.avg("run").alias("run"))
    listed = read_table(spark, data_dir, "holidays").select("day", "is_off")
    kind = F.when(F.col("is_off") == 1, "holiday").when(F.col("is_off").isNull() & (F.weekday("day") >= 5), "weekend").otherwise("working")
    return daily.join(listed, "day", "left").groupBy(kind.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("cars").alias("cars"), F.avg("start").alias("start_hour"), F.avg("run").alias("run_hours"))


TAXI_OPERATING_HOURS_SQL = """
WITH c AS (SELECT CAST(GPS_TIME AS DATE) AS day, CARNO, min(epoch_us(GPS_TIME)) AS a, max(epoch_us(GPS_TIME)) AS b FROM taxi_gps
           WHERE LATITUDE <> 0 AND LONGITUDE <> 0 AND GPS_SPEED > 0 AND NOT isnan(GPS_SPEED) GROUP BY ALL),
d AS (SELECT day, count(*) AS cars, avg((a - epoch_us(CAST(day AS TIMESTAMP))) / 3.6e9) AS start, avg((b - a) / 3.6e9) AS run FROM c GROUP BY ALL)
SELECT CASE WHEN is_off = 1 THEN 'holiday' WHEN is_off IS NULL AND isodow(day) > 5 THEN 'weekend' ELSE 'working' END AS day_type,
       count(*) AS days, avg(cars) AS cars, avg(start) AS start_hour, avg(run) AS run_hours
FROM d LEFT JOIN holidays USING (day) GROUP BY ALL
"""
