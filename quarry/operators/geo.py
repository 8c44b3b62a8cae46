"""Spatio-temporal summaries of position pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import geohash
from .relational import top_k_per_group


def valid_points(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Drop NULL and zero coordinates (a zero coordinate marks an invalid fix)."""
    return df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.col(lat) != 0) & (F.col(lon) != 0))


def movement_range(df: DataFrame, vehicle: str, lat: str, lon: str, speed: str) -> DataFrame:
    """Per vehicle: pings and the max - min spread of latitude, longitude and speed; dead trackers never move."""
    out = df.groupBy(vehicle).agg(
        F.count(F.lit(1)).alias("pings"), (F.max(lat) - F.min(lat)).alias("lat_range"),
        (F.max(lon) - F.min(lon)).alias("lon_range"), (F.max(speed) - F.min(speed)).alias("speed_range"))
    return out.withColumn("dead", (F.col("lat_range") == 0) & (F.col("lon_range") == 0))


def density_grid(df: DataFrame, lat: str, lon: str, cell: float, vehicle: str) -> DataFrame:
    return (df.groupBy(F.floor(F.col(lat) / cell).cast("long").alias("lat_cell"),
                       F.floor(F.col(lon) / cell).cast("long").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct(vehicle).alias("cars")))


def geohash_hotspots(df: DataFrame, lat: str, lon: str, precision: int = 8, skip: int = 1, k: int = 10) -> DataFrame:
    """Cells ranked by point count (ties by cell); ranks skip+1 .. skip+k with their mean position.

    The counts are a partial aggregate; the ranking is a global top-(skip+k) (TakeOrderedAndProject), so only
    skip+k rows per partition reach the final sort."""
    cells = df.select(geohash(lat, lon, precision).alias("cell"), F.col(lat).cast("double").alias("_lat"),
                      F.col(lon).cast("double").alias("_lon"))
    counts = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("count"), F.avg("_lat").alias("mean_lat"),
                                       F.avg("_lon").alias("mean_lon"))
    top = counts.orderBy(F.col("count").desc(), F.col("cell")).limit(skip + k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("cell"))))
    return ranked.filter(F.col("rank") > skip).select("rank", "cell", "count", "mean_lat", "mean_lon")


def trajectories(df: DataFrame, vehicle: str, time: str, lat: str, lon: str, limit: int = 50) -> DataFrame:
    """Per vehicle: its earliest ``limit`` points in time order (ties by latitude, longitude) and the total
    count. The per-vehicle limit is applied before the collect, so a vehicle's path array is bounded."""
    counts = df.groupBy(vehicle).agg(F.count(F.lit(1)).alias("points"))
    first = top_k_per_group(df, [vehicle], [F.col(time), F.col(lat), F.col(lon)], limit, "_r")
    paths = first.groupBy(vehicle).agg(F.sort_array(F.collect_list(
        F.struct(F.col(time).alias("time"), F.col(lat).alias("lat"), F.col(lon).alias("lon")))).alias("path"))
    return counts.join(paths, vehicle)
