"""Click-through / conversion jobs on the app-ad click log (``ad_clicks``).

The click log is large and skewed (one app takes a tenth of all clicks; users, creatives and positions are
heavy-tailed; exact copies exist). Per-key statistics are therefore computed with partial aggregation and
joined back, rather than with windows that would put a whole hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators.label_bins import label_bins
from ..operators.relational import collapse_copies, concat_train_test, dense_index, enrich, expand_copies
from ..sources.tables import read_table

GROUP_KEY = ["creativeID", "positionID", "adID", "appID", "userID"]
TIE_ORDER = ["clickTime", "label", "conversionTime", "advertiserID", "appCategory", "connectionType", "hour",
             "age"]


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("label").isNotNull())


def duplicate_position(df: DataFrame, keys=GROUP_KEY, order=TIE_ORDER) -> DataFrame:
    """Place of each row among rows sharing ``keys``: 0 unique, 2 first, 3 last, 1 any other.

    Exact copies are first collapsed with their multiplicity, the group size and the first and last
    ordering tuples come from one aggregate, and the labels are expanded back over the copies. No window
    holds a whole group, so a hot key or a heavily copied row does not serialize onto one task.
    """
    cols = df.columns
    collapsed = collapse_copies(df, "_m")
    order_struct = F.struct(*[F.col(c) for c in order])
    groups = collapsed.groupBy(*keys).agg(F.sum("_m").alias("_cnt"), F.min(order_struct).alias("_first"),
                                          F.max(order_struct).alias("_last"))
    j = enrich(collapsed, groups, list(keys), how="inner")
    j = j.withColumn("_is_first", order_struct == F.col("_first")).withColumn(
        "_is_last", order_struct == F.col("_last"))
    # expand_copies consumes its count column; "_mm" keeps the multiplicity for the last-copy test.
    expanded = expand_copies(j.withColumn("_mm", F.col("_m")), "_m", index_col="_i")
    maybe = (F.when(F.col("_cnt") == 1, 0)
             .when(F.col("_is_first") & (F.col("_i") == 1), 2)
             .when(F.col("_is_last") & (F.col("_i") == F.col("_mm")), 3)
             .otherwise(1))
    out = expanded.withColumn("maybe", maybe)
    return out.select(*cols, "maybe")


def one_hot(df: DataFrame, col: str, values, prefix: str | None = None, dtype: str = "tinyint") -> DataFrame:
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{v}": F.coalesce((F.col(col) == F.lit(v)).cast(dtype),
                                                      F.lit(0).cast(dtype)) for v in values})


def ad_duplicate_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-position marker and its one-hot columns for every click (labelled and unlabelled)."""
    df = clicks(spark, data_dir)
    marked = duplicate_position(df)
    marked = one_hot(marked, "maybe", [0, 1, 2, 3])
    return marked.select("clickTime", *GROUP_KEY, "label", "maybe", "maybe_0", "maybe_1", "maybe_2", "maybe_3")


AD_DUPLICATE_POSITION_SQL = """
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY creativeID, positionID, adID, appID, userID) AS cnt,
         row_number() OVER (PARTITION BY creativeID, positionID, adID, appID, userID
           ORDER BY clickTime NULLS FIRST, label NULLS FIRST, conversionTime NULLS FIRST, advertiserID NULLS FIRST,
                    appCategory NULLS FIRST, connectionType NULLS FIRST, hour NULLS FIRST, age NULLS FIRST) AS rn
  FROM ad_clicks)
SELECT clickTime, creativeID, positionID, adID, appID, userID, label, maybe,
       CAST(maybe = 0 AS TINYINT) AS maybe_0, CAST(maybe = 1 AS TINYINT) AS maybe_1,
       CAST(maybe = 2 AS TINYINT) AS maybe_2, CAST(maybe = 3 AS TINYINT) AS maybe_3
FROM (SELECT *, CASE WHEN cnt = 1 THEN 0 WHEN rn = 1 THEN 2 WHEN rn = cnt THEN 3 ELSE 1 END AS maybe FROM r)
"""


def position_counts(df: DataFrame) -> DataFrame:
    return agg.rate_counts(df, "positionID", "label")


def position_beta_prior_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method-of-moments Beta prior of the conversion rates of ad positions."""
    return agg.beta_prior_moments(position_counts(clicks(spark, data_dir)))


POSITION_BETA_PRIOR_MOMENTS_SQL = """
WITH c AS (SELECT positionID, count(*) AS n, count(*) FILTER (WHERE label = 1) AS s
           FROM ad_clicks WHERE label IS NOT NULL GROUP BY positionID),
m AS (SELECT count(*) AS keys, avg(s / n) AS mean_rate, var_samp(s / n) AS var_rate FROM c),
k AS (SELECT *, (mean_rate + 1e-6) * (1 + 1e-6 - mean_rate) / (var_rate + 1e-6) - 1 AS conc FROM m)
SELECT keys, mean_rate, var_rate, (mean_rate + 1e-6) * conc AS alpha, (1 + 1e-6 - mean_rate) * conc AS beta FROM k
"""


def position_beta_prior_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-point maximum-likelihood Beta prior of position conversion counts."""
    return agg.beta_prior_fixed_point(position_counts(clicks(spark, data_dir)))


def position_rate(df: DataFrame) -> DataFrame:
    counts = position_counts(df)
    prior = agg.beta_prior_moments(counts)
    return agg.smoothed_rate(df, counts, prior, "positionID")


def position_smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta-smoothed conversion rate of each click's position (prior fitted by moments on labelled clicks)."""
    out = position_rate(clicks(spark, data_dir))
    return out.select("clickTime", "userID", "creativeID", "positionID", "label", "rate")


POSITION_SMOOTHED_RATE_SQL = """
WITH c AS (SELECT positionID, count(*) AS n, count(*) FILTER (WHERE label = 1) AS s
           FROM ad_clicks WHERE label IS NOT NULL GROUP BY positionID),
m AS (SELECT avg(s / n) AS mr, var_samp(s / n) AS vr FROM c),
p AS (SELECT (mr + 1e-6) * ((mr + 1e-6) * (1 + 1e-6 - mr) / (vr + 1e-6) - 1) AS a,
             (1 + 1e-6 - mr) * ((mr + 1e-6) * (1 + 1e-6 - mr) / (vr + 1e-6) - 1) AS b FROM m)
SELECT t.clickTime, t.userID, t.creativeID, t.positionID, t.label,
       (coalesce(c.s, 0) + p.a) / (coalesce(c.n, 0) + p.a + p.b) AS rate
FROM ad_clicks t LEFT JOIN c USING (positionID) CROSS JOIN p
"""


def creative_daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, conversions, non-conversions and conversion rate per creative and click day (labelled rows)."""
    df = labelled(clicks(spark, data_dir)).withColumn("day", F.to_date("clickTime"))
    out = agg.exposure_stats(df, ["creativeID", "day"], "label")
    return out.select("creativeID", "day", "clicks", "positives", "negatives", "rate")


CREATIVE_DAILY_EXPOSURE_SQL = """
SELECT creativeID, CAST(clickTime AS DATE) AS day, count(*) AS clicks,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) - count(*) FILTER (WHERE label = 1) AS negatives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM ad_clicks WHERE label IS NOT NULL GROUP BY ALL
"""


def ad_distinct_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours per user, apps per category and positions per app, joined back to every click."""
    df = clicks(spark, data_dir).select("clickTime", "userID", "appID", "appCategory", "positionID", "hour")
    log = df
    df = agg.distinct_count_feature(df, "userID", "hour", "user_hours", log)
    df = agg.distinct_count_feature(df, "appCategory", "appID", "category_apps", log)
    df = agg.distinct_count_feature(df, "appID", "positionID", "app_positions", log)
    return df.select("clickTime", "userID", "appID", "appCategory", "positionID", "user_hours", "category_apps",
                     "app_positions")


AD_DISTINCT_COUNT_FEATURES_SQL = """
SELECT t.clickTime, t.userID, t.appID, t.appCategory, t.positionID, u.user_hours, c.category_apps, a.app_positions
FROM ad_clicks t
JOIN (SELECT userID, count(DISTINCT hour) AS user_hours FROM ad_clicks GROUP BY userID) u USING (userID)
JOIN (SELECT appCategory, count(DISTINCT appID) AS category_apps FROM ad_clicks GROUP BY appCategory) c
  USING (appCategory)
JOIN (SELECT appID, count(DISTINCT positionID) AS app_positions FROM ad_clicks GROUP BY appID) a USING (appID)
"""


def prior_history_stats(df: DataFrame, key: str, time: str, flag: str, outcome_time: str) -> DataFrame:
    """Per key and day, labelled clicks, conversions, rate and mean minutes to conversion over all EARLIER
    days only. A daily aggregate comes first, so the window runs over one row per key and day."""
    minutes = (F.unix_micros(F.col(outcome_time).cast("timestamp"))
               - F.unix_micros(F.col(time).cast("timestamp"))) / 60_000_000.0
    conv = F.col(flag) == 1
    daily = (df.withColumn("day", F.to_date(time)).groupBy(key, "day").agg(
        F.count(F.col(flag)).alias("_c"), F.count_if(conv).alias("_p"),
        F.sum(F.when(conv & F.col(outcome_time).isNotNull(), minutes)).alias("_ms"),
        F.count_if(conv & F.col(outcome_time).isNotNull()).alias("_mn")))
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    clicks_ = F.coalesce(F.sum("_c").over(w), F.lit(0)).cast("long")
    convs = F.coalesce(F.sum("_p").over(w), F.lit(0)).cast("long")
    return daily.select(
        key, "day", clicks_.alias("prior_clicks"), convs.alias("prior_conversions"),
        F.try_divide(convs.cast("double"), clicks_).alias("prior_rate"),
        F.try_divide(F.sum("_ms").over(w), F.sum("_mn").over(w)).alias("prior_minutes"))


def user_prior_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and click day: labelled clicks, conversions, rate and mean minutes to conversion on earlier days."""
    return prior_history_stats(clicks(spark, data_dir), "userID", "clickTime", "label", "conversionTime")


USER_PRIOR_DAY_HISTORY_SQL = """
WITH d AS (
  SELECT userID, CAST(clickTime AS DATE) AS day, count(label) AS c, count(*) FILTER (WHERE label = 1) AS p,
         sum(CASE WHEN label = 1 AND conversionTime IS NOT NULL
                  THEN epoch_us(conversionTime) - epoch_us(clickTime) END) / 60000000.0 AS ms,
         count(*) FILTER (WHERE label = 1 AND conversionTime IS NOT NULL) AS mn
  FROM ad_clicks GROUP BY ALL),
w AS (
  SELECT userID, day,
    coalesce(sum(c) OVER (PARTITION BY userID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pc,
    coalesce(sum(p) OVER (PARTITION BY userID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pp,
    sum(ms) OVER (PARTITION BY userID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sms,
    sum(mn) OVER (PARTITION BY userID ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS smn
  FROM d)
SELECT userID, day, CAST(pc AS BIGINT) AS prior_clicks, CAST(pp AS BIGINT) AS prior_conversions,
       CASE WHEN pc > 0 THEN pp / pc END AS prior_rate, CASE WHEN smn > 0 THEN sms / smn END AS prior_minutes
FROM w
"""


def train_test_value_share(spark: SparkSession, data_dir: str, col: str = "positionID") -> DataFrame:
    """Count and share of each value of a column within the labelled and within the unlabelled clicks."""
    df = clicks(spark, data_dir).withColumn("is_train", F.col("label").isNotNull())
    out = agg.count_ratio(df, col, "is_train")
    return out.select(F.col("value").cast("long").alias("value"), "train_count", "test_count", "train_share",
                      "test_share")


TRAIN_TEST_VALUE_SHARE_SQL = """
WITH c AS (SELECT positionID AS value, count(*) FILTER (WHERE label IS NOT NULL) AS train_count,
                  count(*) FILTER (WHERE label IS NULL) AS test_count FROM ad_clicks GROUP BY positionID),
t AS (SELECT count(*) FILTER (WHERE label IS NOT NULL) AS tr, count(*) FILTER (WHERE label IS NULL) AS te FROM ad_clicks)
SELECT CAST(value AS BIGINT) AS value, train_count, test_count,
       CASE WHEN tr > 0 THEN train_count / tr END AS train_share, CASE WHEN te > 0 THEN test_count / te END AS test_share
FROM c CROSS JOIN t
"""


def app_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label statistics per app over labelled clicks, with a shrunken mean."""
    out = agg.target_stats(labelled(clicks(spark, data_dir)), "appID", "label")
    return out.select("appID", "label_max", "label_min", "label_std", "label_mean", "n", "label_sum", "shrunk")


APP_TARGET_STATS_SQL = """
SELECT appID, max(label) AS label_max, min(label) AS label_min, stddev_samp(label) AS label_std,
       avg(label) AS label_mean, count(*) AS n, CAST(sum(label) AS BIGINT) AS label_sum,
       round_even(sum(label) / (count(*) + 1), 2) AS shrunk
FROM ad_clicks WHERE label IS NOT NULL GROUP BY appID
"""


def user_conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, clicks over connection type 1, joined back to every click (0 when none)."""
    df = clicks(spark, data_dir).select("clickTime", "userID", "connectionType")
    out = agg.conditional_count(df, "userID", F.col("connectionType") == 1, "matches")
    return out.select("clickTime", "userID", "connectionType", "matches")


USER_CONDITIONAL_COUNT_SQL = """
SELECT t.clickTime, t.userID, t.connectionType, u.matches FROM ad_clicks t
JOIN (SELECT userID, count(*) FILTER (WHERE connectionType = 1) AS matches FROM ad_clicks GROUP BY userID) u
USING (userID)
"""


def concat_train_test_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled clicks stacked with a boolean train flag."""
    df = clicks(spark, data_dir)
    train, test = df.filter(F.col("label").isNotNull()), df.filter(F.col("label").isNull()).drop("label")
    out = concat_train_test(train, test, "is_train")
    return out.select(*df.columns, F.col("is_train").cast("boolean").alias("is_train"))


CONCAT_TRAIN_TEST_SQL = """
SELECT *, label IS NOT NULL AS is_train FROM ad_clicks
"""


# The kinds of connection a click can have; 0 means unknown.
CONNECTION_TYPES = range(5)


def label_encode(df: DataFrame, cols, name: str) -> DataFrame:
    """Codes 0..k-1 for the distinct non-null values (or tuples) of ``cols`` in ascending order."""
    cols = list(cols)
    levels = df.select(*cols).dropna().distinct()
    coded = dense_index(levels, cols, name=name)
    return enrich(df, coded, cols)


def categorical_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted label codes, crossed (app, position) codes and one-hot connection types for every click."""
    df = clicks(spark, data_dir).select("clickTime", "userID", "appID", "positionID", "connectionType")
    df = label_encode(df, ["connectionType"], "conn_code")
    df = label_encode(df, ["appID", "positionID"], "app_position_code")
    df = one_hot(df, "connectionType", CONNECTION_TYPES, prefix="conn")
    return df.select("clickTime", "userID", "appID", "positionID", "connectionType", "conn_code",
                     "app_position_code", *[c for c in df.columns if c.startswith("conn_") and c != "conn_code"])


CATEGORICAL_ENCODINGS_SQL = """
WITH cc AS (SELECT connectionType, CAST(row_number() OVER (ORDER BY connectionType) - 1 AS INT) AS conn_code
            FROM (SELECT DISTINCT connectionType FROM ad_clicks WHERE connectionType IS NOT NULL)),
ap AS (SELECT appID, positionID, CAST(row_number() OVER (ORDER BY appID, positionID) - 1 AS INT) AS app_position_code
       FROM (SELECT DISTINCT appID, positionID FROM ad_clicks))
SELECT t.clickTime, t.userID, t.appID, t.positionID, t.connectionType, cc.conn_code, ap.app_position_code,
  CAST(coalesce(t.connectionType = 0, false) AS TINYINT) AS conn_0, CAST(coalesce(t.connectionType = 1, false) AS TINYINT) AS conn_1,
  CAST(coalesce(t.connectionType = 2, false) AS TINYINT) AS conn_2, CAST(coalesce(t.connectionType = 3, false) AS TINYINT) AS conn_3,
  CAST(coalesce(t.connectionType = 4, false) AS TINYINT) AS conn_4
FROM ad_clicks t LEFT JOIN cc USING (connectionType) JOIN ap USING (appID, positionID)
"""


def label_guided_bins(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """User age (0 means unknown) and click hour, binned by how well they separate conversions."""
    clicks = read_table(spark, data_dir, "ad_clicks").withColumn("age", F.nullif("age", F.lit(0)))
    return label_bins(clicks, ["age", "hour"], "label", n)
