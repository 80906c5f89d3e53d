"""How far each model feature's distribution moves between the training and the scoring frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.ratios import safe_ratio
from weekcast.operators.joins import join_back
from weekcast.session import materialize

FRAMES = ("train", "score")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def feature_drift(matrix: DataFrame, features: Sequence[str], threshold: float = 0.1, blocks: int = 64) -> DataFrame:
    """NULL counts, means, exact quartiles and the Kolmogorov-Smirnov distance of each feature's two frames.

    Values are rounded to six decimals.  Each feature becomes a histogram of
    distinct values, cut into ``blocks`` value ranges at approximate quantiles;
    running counts inside the ranges plus the ranges' offsets give exact
    distributions without bringing a feature's values into one task.
    """
    values = matrix.select("frame", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features])))
    hist = materialize(values.groupBy("feature", "value").agg(*[F.count_if(F.col("frame") == s).alias(s) for s in FRAMES]))
    known = hist.where("value is not null")
    cuts = known.groupBy("feature").agg(
        F.percentile_approx("value", [k / blocks for k in range(1, blocks)], 1000).alias("cuts"))
    blocked = join_back(known, cuts, ["feature"], "inner", rows=len(features)).select(
        "feature", "value", *FRAMES, F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("block"))
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("feature", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    offsets = blocked.groupBy("feature", "block").agg(*[F.sum(s).alias(s) for s in FRAMES]).select(
        "feature", "block", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in FRAMES],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in FRAMES])
    running = join_back(blocked, offsets, ["feature", "block"], "inner", rows=len(features) * blocks).select(
        "feature", "value", *[safe_ratio(F.col(f"{s}_before") + F.sum(s).over(within), f"{s}_all").alias(s)
                              for s in FRAMES])
    spread = running.groupBy("feature").agg(
        *[F.min(F.when(F.col(s) >= q, F.col("value"))).alias(f"{s}_{p}") for p, q in QUARTILES.items() for s in FRAMES],
        F.max(F.abs(F.col("train") - F.col("score"))).alias("ks_distance"))
    summary = hist.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(s))), F.lit(0)).alias(f"{s}_nulls") for s in FRAMES],
        *[safe_ratio(F.sum(F.col("value") * F.col(s)), F.sum(F.when(F.col("value").isNotNull(), F.col(s))))
          .alias(f"{s}_mean") for s in FRAMES])
    return summary.join(spread, "feature", "left").select(
        *summary.columns, *[f"{s}_{p}" for p in QUARTILES for s in FRAMES], "ks_distance",
        (F.round("ks_distance", 6) > threshold).alias("drifted"))
