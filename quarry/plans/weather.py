"""Hourly station weather: ingestion, calendar and panel features, group transforms, gap filling,
preprocessing and backtest folds.

Every job starts from :func:`clean_weather`, one row per station and hour with sentinel codes turned into
NULL and hours sent twice merged by averaging each measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, daypart, month_flags, season
from ..operators import clean as cl
from ..operators import panel as pn
from ..operators.aggregates import multi_grain_stats
from ..operators.feature_search import feature_table, rate_features
from ..operators.relational import dense_index
from ..sources.schemas import WEATHER_MEASURES
from ..sources.tables import output_folder, read_table, write_new

SENTINELS = (999999.0, 32766.0)  # codes the stations send for "no measurement"


def _time_expr() -> F.Column:
    day = F.trim(F.col("day")).try_cast("int")
    return F.try_make_timestamp_ntz(F.col("year"), F.col("month"), day, F.col("hour"), F.lit(0), F.lit(0))


def weather_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the observation time assembled and the sentinel codes made NULL."""
    raw = read_table(spark, data_dir, "weather")
    raw = cl.normalize_missing(raw, WEATHER_MEASURES, SENTINELS)
    return raw.withColumn("time", _time_expr())


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per station and hour; rows whose date parts are invalid are left out."""
    df = weather_with_time(spark, data_dir).filter(F.col("time").isNotNull())
    return df.groupBy("station", "time").agg(
        F.min("region").alias("region"), *[F.avg(m).alias(m) for m in WEATHER_MEASURES]).select(
        "station", "region", "time", *WEATHER_MEASURES)


def rejected_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose year, month, day and hour do not form a valid time."""
    return weather_with_time(spark, data_dir).filter(F.col("time").isNull()).drop("time")


def weather_ingest_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean hourly weather. It is written partitioned by year and month, with the rejected rows beside it, to ``out_dir``, by
    default a fresh folder below the shared one."""
    folder = output_folder(spark, out_dir, "weather-clean")
    clean = clean_weather(spark, data_dir)
    dated = clean.withColumns({"year": F.year("time"), "month": F.month("time")})
    write_new(rejected_weather(spark, data_dir), f"{folder}/weather_rejected")
    return write_new(dated, f"{folder}/weather_clean", ["year", "month"]).select(*clean.columns)


_CLEAN_CTE = """
raw AS (
  SELECT station, region,
         try_strptime(printf('%04d-%02d-%02d %02d', year, month, TRY_CAST(trim(day) AS INT), hour), '%Y-%m-%d %H') AS time,
         {measures}
  FROM weather),
clean AS (
  SELECT station, min(region) AS region, time, {avgs} FROM raw WHERE time IS NOT NULL GROUP BY station, time)
""".format(
    measures=", ".join(f"CASE WHEN {m} IN (999999, 32766) OR isnan({m}) OR isinf({m}) THEN NULL ELSE {m} END AS {m}"
                       for m in WEATHER_MEASURES),
    avgs=", ".join(f"avg({m}) AS {m}" for m in WEATHER_MEASURES))

WEATHER_INGEST_CLEAN_SQL = "WITH " + _CLEAN_CTE + "SELECT * FROM clean"


def weather_multi_grain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature mean, min and max per station x day of year, station x hour, station x day of month and
    region, joined to every clean row with a temperature. The four groupings are one grouping-sets aggregate."""
    df = clean_weather(spark, data_dir).filter(F.col("temperature").isNotNull())
    df = df.withColumns({"_doy": F.dayofyear("time"), "_hour": F.hour("time"), "_day": F.dayofmonth("time")})
    grains = {"doy": ["station", "_doy"], "hour": ["station", "_hour"], "day": ["station", "_day"],
              "region": ["region"]}
    out = multi_grain_stats(df.select("station", "region", "time", "temperature", "_doy", "_hour", "_day"),
                            "temperature", grains)
    cols = [f"temperature_{g}_{s}" for g in grains for s in ("mean", "min", "max")]
    return out.select("station", "time", "temperature", *cols)


WEATHER_MULTI_GRAIN_STATS_SQL = "WITH " + _CLEAN_CTE + """,
c AS (SELECT *, dayofyear(time) AS doy, hour(time) AS hr, day(time) AS dom FROM clean WHERE temperature IS NOT NULL)
SELECT station, time, temperature,
  avg(temperature) OVER (PARTITION BY station, doy) AS temperature_doy_mean,
  min(temperature) OVER (PARTITION BY station, doy) AS temperature_doy_min,
  max(temperature) OVER (PARTITION BY station, doy) AS temperature_doy_max,
  avg(temperature) OVER (PARTITION BY station, hr) AS temperature_hour_mean,
  min(temperature) OVER (PARTITION BY station, hr) AS temperature_hour_min,
  max(temperature) OVER (PARTITION BY station, hr) AS temperature_hour_max,
  avg(temperature) OVER (PARTITION BY station, dom) AS temperature_day_mean,
  min(temperature) OVER (PARTITION BY station, dom) AS temperature_day_min,
  max(temperature) OVER (PARTITION BY station, dom) AS temperature_day_max,
  avg(temperature) OVER (PARTITION BY region) AS temperature_region_mean,
  min(temperature) OVER (PARTITION BY region) AS temperature_region_min,
  max(temperature) OVER (PARTITION BY region) AS temperature_region_max
FROM c
"""


def calendar_features(df: DataFrame, time: str = "time") -> DataFrame:
    cal = calendar_columns(time, level=3)
    flags = month_flags(time)
    return df.select(time, *[e.alias(n) for n, e in cal.items()], season(time).alias("season"),
                     *[e.alias(n) for n, e in flags.items()], daypart(time).alias("daypart"))


def weather_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, season, month-flag and part-of-day features of every distinct valid observation time."""
    times = weather_with_time(spark, data_dir).select("time").where(F.col("time").isNotNull()).distinct()
    out = calendar_features(times)
    return out.select("time", "year", "month", "day", "doy", "hour", "quarter", "weekday", "iso_week", "season",
                      "spring", "summer", "autumn", "winter", "school_holiday", "new_year", "daypart")


WEATHER_CALENDAR_FEATURES_SQL = "WITH " + _CLEAN_CTE + """,
t AS (SELECT DISTINCT time FROM raw WHERE time IS NOT NULL)
SELECT time, CAST(year(time) AS INT) AS year, CAST(month(time) AS INT) AS month, CAST(day(time) AS INT) AS day,
  CAST(dayofyear(time) AS INT) AS doy, CAST(hour(time) AS INT) AS hour, CAST(quarter(time) AS INT) AS quarter,
  CAST(isodow(time) - 1 AS INT) AS weekday, CAST(weekofyear(time) AS INT) AS iso_week,
  CAST(CASE WHEN month(time) * 100 + day(time) >= 321 AND month(time) * 100 + day(time) < 621 THEN 1
       WHEN month(time) * 100 + day(time) >= 621 AND month(time) * 100 + day(time) < 923 THEN 2
       WHEN month(time) * 100 + day(time) >= 923 AND month(time) * 100 + day(time) < 1221 THEN 3 ELSE 0 END AS INT) AS season,
  CAST(month(time) IN (3, 4, 5) AS INT) AS spring, CAST(month(time) IN (6, 7, 8) AS INT) AS summer,
  CAST(month(time) IN (9, 10, 11) AS INT) AS autumn, CAST(month(time) IN (12, 1, 2) AS INT) AS winter,
  CAST(month(time) IN (1, 2, 7, 8) AS INT) AS school_holiday, CAST(month(time) IN (1, 2) AS INT) AS new_year,
  CASE WHEN hour(time) BETWEEN 8 AND 11 THEN 'morning' WHEN hour(time) BETWEEN 12 AND 15 THEN 'noon'
       WHEN hour(time) BETWEEN 16 AND 19 THEN 'afternoon' ELSE 'evening' END AS daypart
FROM t
"""


def station_lag_rolling_features(spark: SparkSession, data_dir: str, chunk_rows: int | None = 1_000_000) -> DataFrame:
    """Lags 1, 2, 24 and shifted rolling statistics over 3 and 24 rows of temperature, per station.

    Every station's series is cut into chunks of ``chunk_rows`` rows (None: one piece), each carrying the 25
    rows before it, so a station with a large share of all rows runs as many bounded tasks."""
    df = clean_weather(spark, data_dir).select("station", "time", "temperature")
    keys, order = ["station"], ["time"]
    if chunk_rows:
        df = pn.chunked_series(df, keys, order, look_back=25, chunk_rows=chunk_rows)
        keys = ["station", "_chunk"]
    cols = {}
    cols.update(pn.lag_columns(keys, order, "temperature", [1, 2, 24], name="lag_{n}"))
    cols.update(pn.rolling_columns(keys, order, "temperature", 3, ("mean", "min", "max", "median", "std", "skew")))
    cols.update(pn.rolling_columns(keys, order, "temperature", 24, pn.ROLL_STATS))
    out = df.select("station", "time", "temperature", *[e.alias(n) for n, e in cols.items()],
                    *(["_core"] if chunk_rows else []))
    return out.filter(F.col("_core")).drop("_core") if chunk_rows else out


def _roll_sql(w: int, stats) -> str:
    frame = f"OVER (PARTITION BY station ORDER BY time ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    fn = {"mean": "avg(temperature)", "min": "min(temperature)", "max": "max(temperature)",
          "median": "quantile_cont(temperature, 0.5)", "std": "stddev_samp(temperature)",
          "skew": "skewness(temperature)", "kurt": "kurtosis(temperature)"}
    return ", ".join(f"CASE WHEN count(temperature) {frame} = {w} THEN {fn[s]} {frame} END AS roll{w}_{s}"
                     for s in stats)


STATION_LAG_ROLLING_FEATURES_SQL = "WITH " + _CLEAN_CTE + """
SELECT station, time, temperature,
  lag(temperature, 1) OVER (PARTITION BY station ORDER BY time) AS lag_1,
  lag(temperature, 2) OVER (PARTITION BY station ORDER BY time) AS lag_2,
  lag(temperature, 24) OVER (PARTITION BY station ORDER BY time) AS lag_24, """ + _roll_sql(
    3, ["mean", "min", "max", "median", "std", "skew"]) + ", " + _roll_sql(
    24, ["mean", "min", "max", "median", "std", "skew", "kurt"]) + " FROM clean"


def station_group_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station z-score, share of the station total and the station statistics on every row."""
    df = clean_weather(spark, data_dir).filter(F.col("temperature").isNotNull()).select(
        "station", "time", "temperature")
    df = pn.group_transform(df, ["station"], "temperature", name="st_{stat}")
    z = F.when(F.col("st_std") != 0, (F.col("temperature") - F.col("st_mean")) / F.col("st_std"))
    share = F.try_divide(F.col("temperature"), F.col("st_sum"))
    return df.select("station", "time", "temperature", z.alias("z"), share.alias("share"), "st_sum", "st_mean",
                     "st_std", "st_median", "st_max", "st_min")


STATION_GROUP_TRANSFORMS_SQL = "WITH " + _CLEAN_CTE + """,
c AS (SELECT station, time, temperature FROM clean WHERE temperature IS NOT NULL),
s AS (SELECT station, sum(temperature) AS st_sum, avg(temperature) AS st_mean, stddev_samp(temperature) AS st_std,
             quantile_cont(temperature, 0.5) AS st_median, max(temperature) AS st_max, min(temperature) AS st_min
      FROM c GROUP BY station)
SELECT station, time, temperature, CASE WHEN st_std <> 0 THEN (temperature - st_mean) / st_std END AS z,
       CASE WHEN st_sum <> 0 THEN temperature / st_sum END AS share, st_sum, st_mean, st_std, st_median, st_max, st_min
FROM c JOIN s USING (station)
"""


def temperature_gap_fill(spark: SparkSession, data_dir: str, method: str = "linear") -> DataFrame:
    """Every hour from a station's first to last clean row, temperature filled forward, backward or linearly."""
    if method not in ("forward", "backward", "linear"):
        raise ValueError(f"unknown fill method {method!r}")
    clean = clean_weather(spark, data_dir).select("station", "time", "temperature")
    grid = pn.densify_hours(clean, ["station"], "time")
    # Without the hint the clean rows may be copied to every task, and the windows then keep however few tasks there were.
    df = grid.join(clean.hint("merge"), ["station", "time"], "left").withColumn("filled", F.col("temperature").isNull())
    if method == "linear":
        df = pn.interpolate_linear(df, ["station"], "time", "temperature")
    else:
        df = pn.fill_directional(df, ["station"], ["time"], "temperature", method)
    return df.select("station", "time", "temperature", "filled")


TEMPERATURE_GAP_FILL_SQL = "WITH " + _CLEAN_CTE + """,
g AS (SELECT station, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM clean GROUP BY station),
j AS (SELECT g.station, g.time, c.temperature FROM g LEFT JOIN clean c USING (station, time)),
k AS (SELECT *,
   last_value(CASE WHEN temperature IS NOT NULL THEN time END IGNORE NULLS) OVER (PARTITION BY station ORDER BY time
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
   last_value(temperature IGNORE NULLS) OVER (PARTITION BY station ORDER BY time
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
   first_value(CASE WHEN temperature IS NOT NULL THEN time END IGNORE NULLS) OVER (PARTITION BY station ORDER BY time
     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1,
   first_value(temperature IGNORE NULLS) OVER (PARTITION BY station ORDER BY time
     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
 FROM j)
SELECT station, time,
  CASE WHEN temperature IS NOT NULL THEN temperature WHEN t0 = t1 THEN v0
       ELSE v0 + (v1 - v0) * (epoch_us(time) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS temperature,
  temperature IS NULL AS filled
FROM k
"""

OTHER_MEASURES = [m for m in WEATHER_MEASURES if m != "temperature"]


def preprocess_chain(clean: DataFrame):
    """Stack train (label present) and test, scale the label with train mean and sample std, fill every
    other measure with its train median and standardise it with the train mean and population std of the
    filled values. Returns (output, label statistics)."""
    df = clean.withColumn("is_train", F.col("temperature").isNotNull())
    train = df.filter("is_train")
    label_stats = train.agg(F.avg("temperature").alias("label_mean"), F.stddev_samp("temperature").alias("label_std"))
    filled = cl.fill_statistic(df, OTHER_MEASURES, "median", fit=train)
    scaled, _ = cl.scale(filled, OTHER_MEASURES, "standard", fit=filled.filter("is_train"))
    from ..operators.relational import with_one_row
    out = with_one_row(scaled, label_stats).withColumn(
        "temperature_z", F.try_divide(F.col("temperature") - F.col("label_mean"), F.col("label_std")))
    return out.select("station", "time", "is_train", "temperature_z", *OTHER_MEASURES), label_stats


def weather_preprocess_chain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole cleaning stage on clean weather. The train and test tables and the label statistics used to map predictions
    back are written to ``out_dir``, by default a fresh folder below the shared one."""
    folder = output_folder(spark, out_dir, "weather-preprocessed")
    out, label_stats = preprocess_chain(clean_weather(spark, data_dir))
    write_new(label_stats, f"{folder}/label_stats")
    return write_new(out.filter("is_train"), f"{folder}/train").unionByName(write_new(out.filter("NOT is_train"), f"{folder}/test"))


WEATHER_PREPROCESS_CHAIN_SQL = "WITH " + _CLEAN_CTE + """,
d AS (SELECT *, temperature IS NOT NULL AS is_train FROM clean),
med AS (SELECT """ + ", ".join(f"quantile_cont({m}, 0.5) AS md_{m}" for m in OTHER_MEASURES) + """ FROM d WHERE is_train),
f AS (SELECT station, time, is_train, temperature, """ + ", ".join(f"coalesce({m}, md_{m}) AS {m}" for m in OTHER_MEASURES) + """
      FROM d CROSS JOIN med),
st AS (SELECT avg(temperature) AS lm, stddev_samp(temperature) AS ls, """ + ", ".join(
    f"avg({m}) AS a_{m}, stddev_pop({m}) AS s_{m}" for m in OTHER_MEASURES) + """ FROM f WHERE is_train)
SELECT station, time, is_train, (temperature - lm) / ls AS temperature_z, """ + ", ".join(
    f"CASE WHEN s_{m} = 0 THEN 0.0 ELSE ({m} - a_{m}) / s_{m} END AS {m}" for m in OTHER_MEASURES) + """
FROM f CROSS JOIN st
"""


def fill_missing_values(spark: SparkSession, data_dir: str, strategy: str = "group", stat: str = "median",
                        keys=("station",)) -> DataFrame:
    """Impute humidity and temperature: a constant, a column statistic, or the statistic of the row's group."""
    df = clean_weather(spark, data_dir).select("station", "time", "humidity", "temperature")
    cols = ["humidity", "temperature"]
    if strategy == "constant":
        out = cl.fill_constant(df, cols)
    elif strategy == "group":
        out = cl.fill_by_group(df, list(keys), cols, stat)
    elif strategy in ("mean", "median", "mode"):
        out = cl.fill_statistic(df, cols, strategy)
    else:
        raise ValueError(f"unknown fill strategy {strategy!r}")
    return out.select("station", "time", "humidity", "temperature")


FILL_MISSING_VALUES_SQL = "WITH " + _CLEAN_CTE + """,
g AS (SELECT station, quantile_cont(humidity, 0.5) AS gh, quantile_cont(temperature, 0.5) AS gt FROM clean GROUP BY station),
a AS (SELECT quantile_cont(humidity, 0.5) AS ah, quantile_cont(temperature, 0.5) AS atemp FROM clean)
SELECT station, time, coalesce(humidity, gh, ah) AS humidity, coalesce(temperature, gt, atemp) AS temperature
FROM clean JOIN g USING (station) CROSS JOIN a
"""


def scale_columns(spark: SparkSession, data_dir: str, kind: str = "standard") -> DataFrame:
    """Scale temperature and humidity (standard, minmax, maxabs, zscore or log1p); fitted on all rows."""
    df = clean_weather(spark, data_dir).select("station", "time", "temperature", "humidity")
    out, _ = cl.scale(df, ["temperature", "humidity"], kind)
    return out


SCALE_COLUMNS_SQL = "WITH " + _CLEAN_CTE + """,
s AS (SELECT avg(temperature) AS mt, stddev_pop(temperature) AS st, avg(humidity) AS ah, stddev_pop(humidity) AS sh FROM clean)
SELECT station, time, CASE WHEN st = 0 THEN 0.0 ELSE (temperature - mt) / st END AS temperature,
       CASE WHEN sh = 0 THEN 0.0 ELSE (humidity - ah) / sh END AS humidity
FROM clean CROSS JOIN s
"""


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Expanding-window folds by row count over clean rows with a temperature, ordered by time then station."""
    rows = clean_weather(spark, data_dir).filter(F.col("temperature").isNotNull()).select("time", "station")
    indexed = dense_index(rows, ["time", "station"], name="pos", dtype="long")
    from ..operators.splits import expanding_folds
    return expanding_folds(indexed, "pos", "time", k)


TIME_SERIES_FOLDS_SQL = "WITH " + _CLEAN_CTE + """,
p AS (SELECT time, row_number() OVER (ORDER BY time, station) - 1 AS pos FROM clean WHERE temperature IS NOT NULL),
n AS (SELECT count(*) AS n, count(*) // 4 AS b FROM p),
f AS (SELECT CAST(f AS INT) AS fold, n - (3 - f + 1) * b AS vf, n - (3 - f) * b - 1 AS vl FROM n, range(1, 4) t(f))
SELECT fold, CAST(0 AS BIGINT) AS train_first, CAST(vf - 1 AS BIGINT) AS train_last, CAST(vf AS BIGINT) AS valid_first,
       CAST(vl AS BIGINT) AS valid_last, p1.time AS valid_start_time, p2.time AS valid_end_time
FROM f JOIN p p1 ON p1.pos = f.vf JOIN p p2 ON p2.pos = f.vl
"""


HUMIDITY = ["wet_bulb", "dew_point", "vapour_pressure", "humidity"]


def weather_feature_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Powers and pairs of the humidity measures, rated by their correlation with temperature. The features of every station
    and time are written to ``out_dir``, by default a fresh folder below the shared one."""
    folder = output_folder(spark, out_dir, "weather-features")
    clean = write_new(clean_weather(spark, data_dir).select("station", "time", *HUMIDITY, "temperature"), f"{folder}/clean")
    write_new(feature_table(clean, ["station", "time"], HUMIDITY), f"{folder}/features")
    return rate_features(clean, HUMIDITY, "temperature")
