"""Grouped statistics, Beta priors, smoothed rates, pivots and hierarchy roll-ups."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ..functions.special import digamma
from ..functions.stats import kurt_of, safe_div, skew_of
from ..session import checkpoint_dir
from .relational import enrich, join_table, with_one_row

STATS = {
    "mean": lambda c: F.avg(c), "median": lambda c: F.percentile(c, 0.5), "min": lambda c: F.min(c),
    "max": lambda c: F.max(c), "std": lambda c: F.stddev_samp(c), "sum": lambda c: F.sum(c),
    "skew": lambda c: skew_of(c), "kurt": lambda c: kurt_of(c), "count": lambda c: F.count(c),
}


def group_stats(df: DataFrame, keys, cols, stats=("mean", "median", "min", "max", "std", "skew", "kurt"),
                name="{col}_{stat}") -> DataFrame:
    """Per-key statistics in one aggregate (partial aggregation before the shuffle)."""
    exprs = [STATS[s](c).alias(name.format(col=c, stat=s)) for c in cols for s in stats]
    return df.groupBy(*keys).agg(*exprs)


def distinct_count_feature(df: DataFrame, key, col, name: str, counted: DataFrame | None = None) -> DataFrame:
    """Distinct values of ``col`` per ``key`` in ``counted`` (by default ``df`` itself), joined to every row.

    count(DISTINCT) is planned as a two-level aggregate keyed first by (key, col), so a hot key is spread over
    its distinct values before the final count.
    """
    checkpoint_dir(df.sparkSession)
    counts = (df if counted is None else counted).groupBy(key).agg(F.count_distinct(col).alias(name)).checkpoint()
    return join_table(df, counts, key)


def conditional_count(df: DataFrame, key, predicate, name: str) -> DataFrame:
    """Rows matching ``predicate`` per key, joined back; 0 (never NULL) when none match."""
    counts = df.groupBy(key).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))
    return enrich(df, counts, key)


def exposure_stats(df: DataFrame, keys, flag: str) -> DataFrame:
    """Count, positives, negatives and rate of a 0/1 flag per key."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col(flag) == 1).alias("positives"))
            .withColumn("negatives", F.col("clicks") - F.col("positives"))
            .withColumn("rate", safe_div(F.col("positives").cast("double"), F.col("clicks"))))


def count_ratio(df: DataFrame, col: str, split: str = "is_train") -> DataFrame:
    """Count of each value within the two sides of a split and its share of that side."""
    is_train = F.col(split).cast("boolean")
    counts = df.groupBy(F.col(col).alias("value")).agg(
        F.count_if(is_train).alias("train_count"), F.count_if(~is_train).alias("test_count"))
    totals = df.agg(F.count_if(is_train).alias("_train_rows"), F.count_if(~is_train).alias("_test_rows"))
    return (with_one_row(counts, totals)
            .withColumn("train_share", safe_div(F.col("train_count").cast("double"), F.col("_train_rows")))
            .withColumn("test_share", safe_div(F.col("test_count").cast("double"), F.col("_test_rows")))
            .drop("_train_rows", "_test_rows"))


def target_stats(train: DataFrame, key, label: str, prefix: str = "label") -> DataFrame:
    """Per-key label statistics with a shrunken mean round(sum / (n + 1), 2), halves to even."""
    y = F.col(label)
    return (train.groupBy(key).agg(
        F.max(y).alias(f"{prefix}_max"), F.min(y).alias(f"{prefix}_min"),
        F.stddev_samp(y.cast("double")).alias(f"{prefix}_std"), F.avg(y).alias(f"{prefix}_mean"),
        F.count(F.lit(1)).alias("n"), F.sum(y).cast("long").alias(f"{prefix}_sum"))
        .withColumn("shrunk", F.bround(F.col(f"{prefix}_sum") / (F.col("n") + 1), 2)))


def rate_counts(df: DataFrame, key, flag: str, tries: str = "n", successes: str = "s") -> DataFrame:
    """Tries (labelled rows) and successes (flag = 1) per key."""
    return (df.filter(F.col(flag).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(tries), F.count_if(F.col(flag) == 1).alias(successes)))


def beta_prior_moments(counts: DataFrame, tries: str = "n", successes: str = "s", eps: float = 1e-6) -> DataFrame:
    """Method-of-moments Beta prior from per-key rates (one row: keys, mean_rate, var_rate, alpha, beta).

    Fails at execution time when fewer than two keys are usable or the implied concentration is not positive.
    """
    rates = counts.filter(F.col(tries) > 0).select((F.col(successes) / F.col(tries)).alias("_r"))
    agg = rates.agg(F.count(F.lit(1)).alias("keys"), F.avg("_r").alias("mean_rate"),
                    F.var_samp("_r").alias("var_rate"))
    m, v = F.col("mean_rate"), F.col("var_rate")
    c = (m + eps) * (1 + eps - m) / (v + eps) - 1
    guarded = (F.when(F.col("keys") < 2, F.raise_error(F.lit("Beta prior needs at least two keys")))
               .when(c <= 0, F.raise_error(F.lit("Beta prior: non-positive concentration")))
               .otherwise(c))
    return agg.select("keys", "mean_rate", "var_rate", ((m + eps) * guarded).alias("alpha"),
                      ((1 + eps - m) * guarded).alias("beta"))


def beta_prior_fixed_point(counts: DataFrame, tries: str = "n", successes: str = "s", iters: int = 1000,
                           eps: float = 1e-10) -> DataFrame:
    """Fixed-point maximum-likelihood Beta prior (Minka's iteration), one row: alpha, beta, rounds.

    Every sum of a round runs over the tries, the successes or the failures alone, so three histograms of counts hold all that
    the iteration needs. Different counts add up to no more than all tries; of N tries there are thus at most sqrt(2 N)
    different counts, which the driver iterates on.
    """
    n, s = (F.col(c).cast("long") for c in (tries, successes))
    parts = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), x.alias("x")) for kind, x in (("n", n), ("s", s), ("f", n - s))]))
    hist = counts.select(parts.alias("_p")).select("_p.*").groupBy("kind", "x").agg(F.count(F.lit(1)).alias("w")).toPandas()

    def total(kind: str, prior: float) -> float:
        part = hist[hist["kind"] == kind]
        return float(np.sum(part["w"].to_numpy() * (digamma(part["x"].to_numpy() + prior) - digamma(prior))))

    alpha, beta, rounds = 1.0, 1.0, 0
    while rounds < iters:
        rounds += 1
        d = total("n", alpha + beta)
        after = alpha * total("s", alpha) / d, beta * total("f", beta) / d
        if abs(after[0] - alpha) < eps and abs(after[1] - beta) < eps:
            break
        alpha, beta = after
    schema = StructType([StructField("alpha", DoubleType()), StructField("beta", DoubleType()),
                         StructField("rounds", IntegerType())])
    return counts.sparkSession.createDataFrame([(alpha, beta, rounds)], schema)


def smoothed_rate(df: DataFrame, counts: DataFrame, prior: DataFrame, key, name: str = "rate",
                  tries: str = "n", successes: str = "s") -> DataFrame:
    """(s + alpha) / (n + alpha + beta) per key on every row; unseen keys get alpha / (alpha + beta)."""
    out = with_one_row(enrich(df, counts.select(key, tries, successes), key),
                       prior.select(F.col("alpha").alias("_a"), F.col("beta").alias("_b")))
    n = F.coalesce(F.col(tries), F.lit(0))
    s = F.coalesce(F.col(successes), F.lit(0))
    return (out.withColumn(name, (s + F.col("_a")) / (n + F.col("_a") + F.col("_b")))
            .drop("_a", "_b", tries, successes))


def multi_grain_stats(df: DataFrame, col: str, grains: dict, stats=("mean", "min", "max")) -> DataFrame:
    """Statistics of ``col`` per several groupings in ONE aggregate over grouping sets, joined back per grain.

    ``grains`` maps a grain name to its key columns. Names are ``{col}_{grain}_{stat}``.
    """
    keys = sorted({k for ks in grains.values() for k in ks})
    sets = ", ".join("(" + ", ".join(f"`{k}`" for k in ks) + ")" for ks in grains.values())
    view = f"_mg_{abs(hash((col, tuple(grains))))}"
    df.createOrReplaceTempView(view)
    spark = df.sparkSession
    agg_exprs = ", ".join(
        f"{'avg' if s == 'mean' else s}(`{col}`) AS `_{s}`" for s in stats)
    gid = ", ".join(f"grouping(`{k}`) AS `_g_{k}`" for k in keys)
    table = spark.sql(f"SELECT {', '.join(f'`{k}`' for k in keys)}, {gid}, {agg_exprs} FROM {view} "
                      f"GROUP BY GROUPING SETS ({sets})")
    out = df
    for grain, ks in grains.items():
        cond = None
        for k in keys:
            c = F.col(f"_g_{k}") == (0 if k in ks else 1)
            cond = c if cond is None else cond & c
        part = table.filter(cond).select(*ks, *[F.col(f"_{s}").alias(f"{col}_{grain}_{s}") for s in stats])
        out = enrich(out, part, list(ks))
    return out


def pivot_panel(df: DataFrame, keys, pivot_col: str, value_col: str, values, names=None,
                fill=0.0) -> DataFrame:
    """Long -> wide with a fixed list of pivot values (no extra pass to discover them)."""
    wide = df.groupBy(*keys).pivot(pivot_col, list(values)).agg(F.first(value_col))
    if names:
        wide = wide.withColumnsRenamed({str(v): n for v, n in zip(values, names)})
    return wide.fillna(fill) if fill is not None else wide


def unpivot_panel(df: DataFrame, ids, cols, var_name: str = "variable", value_name: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(cols), var_name, value_name)


def hierarchy_rollup(own: DataFrame, edges: DataFrame, node: str = "node", parent: str = "parent",
                     value: str = "own", by=()) -> DataFrame:
    """Bottom-up roll-up over a forest: a node with its own value keeps it; any other node takes the sum of
    its children's non-null values (NULL when none).

    ``own`` holds (node, *by, own value); ``edges`` holds (node, parent) for every node (parent NULL at roots).
    The roll-up proceeds level by level from the deepest nodes; each level is one join and one aggregate over
    the nodes of that level, so the work is proportional to the tree size times the depth. A hierarchy with
    more levels than nodes has a cycle and is rejected.
    """
    by = list(by)
    e = edges.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    # Depth of every node: iterate parent pointers (depth is small; each step is a join of the edge table).
    depth = e.filter(F.col("p").isNull()).select("n", F.lit(0).alias("depth"))
    frontier = depth
    checkpoint_dir(own.sparkSession)
    for level in range(1, e.count() + 1):
        nxt = e.join(frontier.select(F.col("n").alias("p")), "p").select("n", F.lit(level).alias("depth")).checkpoint()
        if nxt.isEmpty():
            break
        depth = depth.unionByName(nxt)
        frontier = nxt
    else:
        if not frontier.isEmpty():
            raise ValueError("the hierarchy has a cycle")
    # Reliable checkpoints keep the plan (and the lineage after a lost executor) from growing level by level.
    depth = depth.checkpoint()
    max_level = depth.agg(F.max("depth")).first()[0] or 0
    nodes_by = own.select(F.col(node).alias("n"), *by, F.col(value).alias("v")).checkpoint()
    levels = []
    for level in range(max_level, -1, -1):
        level_nodes = depth.filter(F.col("depth") == level).select("n")
        own_l = nodes_by.join(level_nodes, "n", "left_semi")
        if not levels:
            result_l = own_l.filter(F.col("v").isNotNull())
        else:
            # The children of a level are exactly the level below it.
            kids = (levels[-1].join(e, "n").filter(F.col("v").isNotNull())
                    .groupBy(F.col("p").alias("n"), *by).agg(F.sum("v").alias("kid_sum")))
            kids = kids.join(level_nodes, "n", "left_semi")
            result_l = (own_l.join(kids, ["n", *by], "full")
                        .select("n", *by, F.coalesce(F.col("v"), F.col("kid_sum")).alias("v"))
                        .filter(F.col("v").isNotNull()))
        levels.append(result_l.checkpoint())
    return reduce(DataFrame.unionByName, levels).select(F.col("n").alias(node), *by, F.col("v").alias(value))
