"""First weeks of SKUs that never sold, taken from how similar SKUs started."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.text import CATEGORY_LEVELS, category_path
from weekcast.operators.joins import join_back
from weekcast.session import materialize

TRAITS = ("goods_id", "brand_id", "goods_season")
DEPTH = len(CATEGORY_LEVELS)
MOST_ALIKE = DEPTH + len(TRAITS)


def sku_starts(staged_sales: DataFrame, first: dt.date, last: dt.date, weeks: int = 5) -> DataFrame:
    """``sku_id`` and ``start1..``: units in the weeks after the first sale, for SKUs first sold from ``first`` to ``last``."""
    days = staged_sales.groupBy("sku_id", "data_date").agg(F.coalesce(F.sum("goods_num"), F.lit(0)).alias("units"))
    age = F.datediff("data_date", F.min("data_date").over(Window.partitionBy("sku_id")))
    return (days.withColumn("age", age).groupBy("sku_id").agg(F.min("data_date").alias("first_sale"), *[
        F.coalesce(F.sum(F.when(F.col("age").between(7 * k, 7 * k + 6), F.col("units"))), F.lit(0)).alias(f"start{k + 1}")
        for k in range(weeks)]).where(F.col("first_sale").between(F.lit(first), F.lit(last))).drop("first_sale"))


def _reach(depth: int, traits: tuple[bool, ...]) -> list[int]:
    """How groups that share ``depth`` category levels and ``traits`` add up to the SKUs of each least likeness.

    Such a group also holds the SKUs that have more in common.  Adding and subtracting
    groups so that each SKU counts once gives, for every likeness, the number that reach it.
    """
    weights = [0] * (MOST_ALIKE + 1)
    for exact in product(*[(False, True) if t else (False,) for t in traits]):
        sign = (-1) ** (sum(traits) - sum(exact))
        for levels, part in ((depth, sign), (depth - 1, -sign)):  # a SKU with more levels in common isn't one with fewer
            for least in range(levels + sum(exact) + 1 if levels >= 0 else 0):
                weights[least] += part
    return weights


GROUPS = [(depth, traits) for depth in range(DEPTH + 1) for traits in product((False, True), repeat=len(TRAITS))]


def _with_groups(skus: DataFrame) -> DataFrame:
    """One row for each group of similar SKUs that a SKU belongs to; a missing trait is shared with none."""
    def key(depth: int, traits: tuple[bool, ...]) -> Column:
        kept = [F.col(t).cast("string") for t, used in zip(TRAITS, traits) if used]
        return F.concat(F.lit(f"{depth}{''.join(str(int(t)) for t in traits)}|"),
                        category_path(CATEGORY_LEVELS[:depth]) if depth else F.lit(""), *[
                            x for k in kept for x in (F.lit("|"), k)])

    groups = F.array(*[F.struct(key(*g).alias("group"), F.array(*map(F.lit, _reach(*g))).alias("reach")) for g in GROUPS])
    return skus.select("*", F.inline(groups)).where(F.col("group").isNotNull())


def new_sku_forecast(spine: DataFrame, staged_sales: DataFrame, catalog: DataFrame, first: dt.date, last: dt.date,
                     least_lookalikes: int = 20, weeks: int = 5) -> DataFrame:
    """``week1..`` of every spine SKU without any sale: the mean start of the SKUs most like it.

    Likeness counts the leading category levels two SKUs share, plus one each for
    the same goods, brand and season.  All SKUs count that reach the highest likeness which at
    least ``least_lookalikes`` of those first sold from ``first`` to ``last`` reach.

    SKUs are never compared one by one.  Those that started are added up in groups
    by what they share, 48 each, and a new SKU reads the sums of its own 48 groups.
    New SKUs with the same traits are looked up once.
    """
    traits = [*CATEGORY_LEVELS, *TRAITS]
    starts = [f"start{k + 1}" for k in range(weeks)]
    started = sku_starts(staged_sales, first, last, weeks).join(catalog.select("sku_id", *traits), "sku_id", "left")
    sums = _with_groups(started).groupBy("group").agg(F.count(F.lit(1)).alias("skus"), *[F.sum(s).alias(s) for s in starts])
    profile = F.to_json(F.struct(*traits)).alias("profile")
    new = materialize(spine.select("sku_id").join(staged_sales.select("sku_id"), "sku_id", "left_anti")
                      .join(catalog.select("sku_id", *traits), "sku_id", "left").select("sku_id", profile, *traits))
    profiles = new.groupBy("profile").agg(F.count(F.lit(1)).alias("members"), *[F.first(t).alias(t) for t in traits])
    found = _with_groups(profiles).join(sums, "group", "left").groupBy("profile", "members").agg(*[
        F.coalesce(F.sum(F.col("reach")[least] * F.col(c)), F.lit(0)).alias(f"{c}_{least}")
        for least in range(MOST_ALIKE + 1) for c in ("skus", *starts)])
    reached = F.array(*[F.struct(F.lit(least).alias("likeness"), *[F.col(f"{c}_{least}").alias(c) for c in ("skus", *starts)])
                        for least in range(MOST_ALIKE, -1, -1)])
    enough = F.filter(reached, lambda x: (x["skus"] >= least_lookalikes) | (x["likeness"] == 0))
    chosen = found.select("profile", "members", F.get(enough, F.lit(0)).alias("c"))
    return join_back(new.select("sku_id", "profile"), chosen, ["profile"], count="members").select(
        "sku_id", F.col("c.likeness").cast("int").alias("min_likeness"), F.col("c.skus").cast("bigint").alias("lookalikes"),
        *[F.try_divide(F.col(f"c.{s}").cast("double"), F.col("c.skus").cast("double")).alias(f"week{k + 1}")
          for k, s in enumerate(starts)])
