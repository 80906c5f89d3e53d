"""Smoothing over the whole weekly history of each SKU or goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.series import smooth_array
from weekcast.session import materialize


def goods_weeks(sku_weeks: DataFrame, relation: DataFrame) -> DataFrame:
    """Weekly units per goods, all its SKUs together.

    SKUs without a goods are kept under a NULL ``goods_id``, so that their
    weeks still count for the length of the history.
    """
    return (sku_weeks.join(relation.select("sku_id", "goods_id"), "sku_id", "left")
            .groupBy("goods_id", "own_week").agg(F.sum("units").alias("units")))


def smooth_history(key_weeks: DataFrame, key: str = "sku_id") -> DataFrame:
    """Smoothed weekly units of every ``key`` over weeks ``0..W``, newest first.

    ``key_weeks`` is one row per ``(key, own_week)`` with ``units``.  ``W``
    is the largest week of any row, taken by a scalar subquery over the
    per-key table, which is materialized once so the sales are not read
    twice.  Each key's weeks are gathered into one dense array (bounded by the
    length of the history, not by the key's number of sale rows, which were
    already summed per week) and smoothed by the exact recursion.
    """
    per_key = materialize(
        key_weeks.groupBy(key)
        .agg(F.map_from_entries(F.collect_list(
            F.when(F.col("own_week") >= 0, F.struct("own_week", "units")))).alias("by_week"),
             F.max("own_week").alias("last_week")))
    last = per_key.select(F.max("last_week")).scalar()
    weeks = per_key.select(key, "by_week",
                           F.sequence(F.lit(0), F.greatest(last, F.lit(0))).alias("weeks"))
    dense = F.transform("weeks", lambda w: F.coalesce(F.element_at("by_week", w), F.lit(0).cast("bigint")))
    series = weeks.select(key, dense.alias("units"))
    smoothed = series.select(key, "units", smooth_array(F.col("units")).alias("smoothed"))
    return (smoothed.select(key, F.posexplode(F.arrays_zip("units", "smoothed")).alias("own_week", "p"))
            .select(key, F.col("own_week").cast("int").alias("own_week"),
                    F.col("p.units").alias("units"), F.col("p.smoothed").alias("smoothed")))
