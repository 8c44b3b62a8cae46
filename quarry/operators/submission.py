"""Filling of submission templates with forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_template(template: DataFrame, forecasts: DataFrame, base: DataFrame, keys: list[str], base_keys: list[str],
                  value: str) -> DataFrame:
    """One row per row of ``template`` with ``value`` from the forecast of its ``keys``, else from the base forecast of its
    ``base_keys``, else null; ``source`` tells which (``model``, ``base`` or ``none``).

    Of several forecasts for one key the smallest counts, so a repeated forecast adds no row.
    """
    model = forecasts.groupBy(*keys).agg(F.min(value).alias("_model"))
    spare = base.groupBy(*base_keys).agg(F.min(value).alias("_base"))
    source = F.when(F.col("_model").isNotNull(), "model").when(F.col("_base").isNotNull(), "base").otherwise("none")
    return template.join(model, keys, "left").join(spare, base_keys, "left").select(
        *template.columns, F.coalesce("_model", "_base").alias(value), source.alias("source"))


def unmatched_forecasts(template: DataFrame, forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Forecasts that no row of the template asks for."""
    return forecasts.join(template, keys, "left_anti")
