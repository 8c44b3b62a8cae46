"""Relational building blocks: joins, key filters, copies, ordinals, unions and top-k."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# A task expands a row into at most so many copies at a time.
COPY_CHUNK = 1_000_000
# A table with so many rows may still be copied to every executor.
SMALL_ROWS = 200_000


def q(name: str) -> str:
    """Back-quote a user-supplied column name for SQL strings."""
    return "`" + name.replace("`", "``") + "`"


def enrich(df: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Left equi-join of a dimension or per-key statistics table.

    No broadcast hint: with adaptive execution Spark measures the built side at run time and switches to a
    broadcast join only when it is below the threshold, and splits skewed partitions of the big side.
    """
    return df.join(dim, on=on, how=how)


def join_table(df: DataFrame, table: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a table that is cheap to count: stored, or checkpointed. A small one is copied to every executor, and for any
    other both sides are sorted.

    Left to itself, Spark judges a table by the size of its compressed files. Well packed ones look small enough to copy, and
    then fill the memory of the driver, which builds the copy.
    """
    return df.join(F.broadcast(table) if table.count() <= SMALL_ROWS else table.hint("merge"), on, how)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The row is read through a scalar subquery: Spark computes it once, reuses it for every column, and
    inlines the values in the projection, so there is no join at all.
    """
    cols = one_row.columns
    sub = one_row.select(F.struct(*cols).alias("_one")).scalar()
    return df.withColumns({c: sub[c] for c in cols})


def filter_keys(df: DataFrame, keys: DataFrame, on, keep: bool = True) -> DataFrame:
    return df.join(keys, on=on, how="left_semi" if keep else "left_anti")


def deduplicate(df: DataFrame, subset=None, order=None) -> DataFrame:
    """Distinct rows; with ``subset``, the first row per subset by ``order``."""
    if subset is None:
        return df.distinct()
    if order is None:
        return df.dropDuplicates(list(subset))
    w = Window.partitionBy(*subset).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def collapse_copies(df: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per distinct row with its multiplicity (a partial + final aggregate, skew-safe)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, count_col: str = "_copies", index_col: str | None = None,
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """Inverse of :func:`collapse_copies`: repeat each row ``count_col`` times.

    Every row is first cut into chunks of at most ``chunk`` copies, which are dealt out anew, so one very frequent row
    does not make a single task emit all its copies.
    """
    idx = index_col or "_copy_index"
    pieces = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / chunk))))
    dealt = pieces.repartition("_chunk", *[c for c in df.columns if c != count_col][:3])
    out = dealt.withColumn(idx, F.explode(F.sequence(
        F.col("_chunk") * chunk + 1, F.least(F.col(count_col), (F.col("_chunk") + 1) * chunk)))).drop("_chunk")
    if index_col is None:
        out = out.drop(idx)
    return out.drop(count_col)


def dense_index(df: DataFrame, order_cols, name: str = "code", start: int = 0, dtype: str = "int") -> DataFrame:
    """Consecutive integers in the sort order of ``order_cols`` (which must be unique), without a
    single-partition window.

    The rows are range-partitioned and sorted; each partition numbers its rows, and the running total of the
    partition sizes (one small row per partition) gives the offset of each partition. ``dtype`` is "int" for
    codes of bounded vocabularies and "long" for row ordinals of tables that may exceed 2^31 rows.
    """
    order_cols = list(order_cols)
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    out = ordered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + start).cast(dtype)).drop(
        "_mid", "_pid", "_pos", "_off")


def concat_train_test(train: DataFrame, test: DataFrame, flag: str = "is_train") -> DataFrame:
    """Stack labelled and unlabelled rows with an int flag; missing columns become NULL."""
    return (train.withColumn(flag, F.lit(1)).unionByName(test.withColumn(flag, F.lit(0)),
                                                          allowMissingColumns=True))


def split_train_test(df: DataFrame, label: str, flag: str = "is_train"):
    truthy = F.col(flag).cast("boolean")
    return df.filter(truthy).drop(flag), df.filter(~truthy).drop(flag, label)


def union_tagged(frames: dict, tag: str = "source", fill: dict | None = None) -> DataFrame:
    """Stack several frames under a tag column; ``fill`` replaces NULLs afterwards."""
    parts = [f.withColumn(tag, F.lit(name)) for name, f in frames.items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out.fillna(fill) if fill else out


def top_k_per_group(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The k best rows per group; Spark plans the filter on ``row_number`` as a group limit before the
    shuffle (WindowGroupLimit), so only k rows per group and partition move."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sort_rows(df: DataFrame, by, ascending=True, limit: int | None = None) -> DataFrame:
    cols = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by]
    out = df.orderBy(*cols)
    return out.limit(limit) if limit else out


def hash_unit(seed: int, *cols):
    """A uniform number in [0, 1) from a hash of (seed, cols): reproducible, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def sample_rows(df: DataFrame, n: int, seed: int = 2023) -> DataFrame:
    return df.withColumn("_h", F.xxhash64(F.lit(seed), *df.columns)).orderBy("_h").limit(n).drop("_h")
