"""How much a weekly level moves against the noise around it, fitted to the sales of whole categories."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from weekcast.operators.joins import join_back
from weekcast.session import materialize

LOWEST, HIGHEST = 1e-4, 1e3


def sku_series(sku_weeks: DataFrame) -> DataFrame:
    """``sku_id`` and ``y``: weekly units from the first week with a record to week 0, oldest first, 0 for quiet weeks.

    SKUs whose units never change are left out.
    """
    per_sku = sku_weeks.where("own_week >= 0").groupBy("sku_id").agg(
        F.map_from_entries(F.collect_list(F.struct("own_week", F.col("units").cast("double")))).alias("by_week"),
        F.max("own_week").alias("first_week"))
    y = F.transform(F.sequence(F.col("first_week"), F.lit(0), F.lit(-1)), lambda w: F.coalesce(F.element_at("by_week", w), F.lit(0.0)))
    return (per_sku.where("first_week > 0").select("sku_id", y.alias("y"))
            .where(F.array_min("y") < F.array_max("y")))


@pandas_udf(ArrayType(DoubleType()))
def log_likelihoods(y: pd.Series, ratios: pd.Series) -> pd.Series:
    """Log-likelihood of each series after its first value, for level steps of each of ``ratios`` times the noise's variance.

    The noise variance is the most likely one for the ratio.  All series of a batch move on
    a week together, the longest first, so that those still running are the first rows.
    """
    order = np.argsort([-len(v) for v in y], kind="stable")
    size = np.array([len(y.iloc[i]) for i in order])
    units = np.zeros((len(order), size[0]))
    for row, i in enumerate(order):
        units[row, :size[row]] = y.iloc[i]
    ratio = np.stack([ratios.iloc[i] for i in order])
    level, spread = np.repeat(units[:, :1], ratio.shape[1], axis=1), np.ones(ratio.shape)
    squares, logs = np.zeros(ratio.shape), np.zeros(ratio.shape)
    for t in range(1, size[0]):
        k = np.count_nonzero(size > t)
        # The spread before this week's value is known, and the part of the surprise that moves the level.
        before = spread[:k] + ratio[:k]
        surprise = units[:k, t, None] - level[:k]
        spread[:k] = before / (before + 1)
        level[:k] += spread[:k] * surprise
        squares[:k] += surprise * surprise / (before + 1)
        logs[:k] += np.log(before + 1)
    n = size[:, None] - 1
    likely = np.empty(ratio.shape)
    likely[order] = -(n * (np.log(2 * np.pi * squares / n) + 1) + logs) / 2
    return pd.Series(list(likely))


def fit_ratio(series: DataFrame, key: str, steps: int = 32, rounds: int = 3) -> DataFrame:
    """``key, members, ratio, gain``: the most likely ratio for all series of each key together, NULL keys as one.

    ``series`` has ``key`` and ``y``.  The logarithm of the ratio is searched on a grid, and each
    round searches again between the neighbours of the best value.  A round is one pass: sums for every
    grid point, so series never gather by key.
    """
    series = materialize(series.select(F.struct(F.col(key)).alias("of"), "y").select(F.to_json("of").alias("group"), "of", "y"))
    groups = series.groupBy("group").agg(F.first("of").alias("of"), F.count(F.lit(1)).alias("members"))
    ranges = materialize(groups.select("*", F.lit(math.log(LOWEST)).alias("low"), F.lit(math.log(HIGHEST)).alias("high")))
    for _ in range(rounds):
        wide = (F.col("high") - F.col("low")) / steps
        grid = F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda i: F.col("low") + i * wide)
        each = join_back(series, ranges.select("group", "low", "high", "members"), ["group"], count="members").select(
            "group", "y", grid.alias("at"))
        each = each.select("group", "at", log_likelihoods("y", F.transform("at", F.exp)).alias("likely"))
        sums = each.select("group", F.inline(F.arrays_zip("at", "likely"))).groupBy("group", "at").agg(F.sum("likely").alias("likely"))
        best = sums.groupBy("group").agg(F.max_by("at", "likely").alias("best"), F.max("likely").alias("likely"))
        ranges = materialize(ranges.select("group", "of", "members", wide.alias("wide")).join(best, "group").select(
            "group", "of", "members", "best", "likely", F.greatest(F.lit(math.log(LOWEST)), F.col("best") - F.col("wide")).alias("low"),
            F.least(F.lit(math.log(HIGHEST)), F.col("best") + F.col("wide")).alias("high")))
    at_one = log_likelihoods("y", F.array(F.lit(1.0)))
    one = series.select("group", F.get(at_one, F.lit(0)).alias("likely")).groupBy("group").agg(F.sum("likely").alias("at_one"))
    return ranges.join(one, "group").select(f"of.{key}", "members", F.when(F.col("likely") > F.col("at_one"), F.exp("best")).otherwise(
        F.lit(1.0)).alias("ratio"), F.greatest(F.col("likely") - F.col("at_one"), F.lit(0.0)).alias("gain"))
