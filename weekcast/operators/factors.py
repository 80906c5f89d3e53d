"""The forecast's fixed factors beside what sales did in the same weeks a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import Preset
from weekcast.functions.ratios import safe_ratio
from weekcast.operators.catalog import season_factor
from weekcast.operators.panel import total, weekly_sales
from weekcast.session import materialize

YEAR = 52
# Forecast week h is the week numbered -(6 + h).
WEEKS_AHEAD = 6


def factor_review(sales: DataFrame, catalog: DataFrame, info: DataFrame, preset: Preset) -> DataFrame:
    """``applied_factor`` and ``observed_factor`` per forecast week and per season code.

    A week's observed factor is its units over those of the first forecast
    week.  A season's is its growth, from the lag weeks before the forecast to
    the forecast weeks, over the growth of all seasons.  All weeks lie one year
    back; only catalogued SKUs count.  Sales are summed per SKU before the join.
    """
    ahead = [YEAR - WEEKS_AHEAD - h for h in range(1, len(preset.horizon_factors) + 1)]
    before = list(range(YEAR, YEAR + preset.n_lags))
    units = (weekly_sales(sales.where(F.col("own_week").isin(ahead + before)))
             .join(catalog.select("sku_id", "goods_season"), "sku_id"))
    seasons = materialize(units.groupBy("goods_season").agg(
        *[total(F.when(F.col("own_week") == w, F.col("units"))).alias(f"week_{w}") for w in ahead],
        total(F.when(F.col("own_week").isin(before), F.col("units"))).alias("base")))
    weeks = seasons.agg(*[total(f"week_{w}").alias(f"week_{w}") for w in ahead]).select(F.inline(F.array(*[
        F.struct(F.lit("week").alias("factor_kind"), F.lit(h).alias("code"),
                 F.lit(float(factor)).alias("applied_factor"),
                 safe_ratio(f"week_{w}", f"week_{ahead[0]}").alias("observed_factor"),
                 F.col(f"week_{w}").alias("units"))
        for h, (w, factor) in enumerate(zip(ahead, preset.horizon_factors), 1)])))
    sold = seasons.select(F.col("goods_season").alias("season"), "base",
                          sum((F.col(f"week_{w}") for w in ahead[1:]), F.col(f"week_{ahead[0]}")).alias("units"))
    codes = info.select("goods_season").distinct()
    every = Window.partitionBy(F.lit(1))  # one row per season code
    rows = codes.join(sold, F.col("goods_season").eqNullSafe(F.col("season")), "left").fillna(0, ["base", "units"])
    growth = safe_ratio(F.sum("units").over(every), F.sum("base").over(every))
    return weeks.unionByName(rows.select(
        F.lit("season").alias("factor_kind"), F.col("goods_season").alias("code"),
        season_factor("goods_season", preset.season_factors).alias("applied_factor"),
        safe_ratio(safe_ratio("units", "base"), growth).alias("observed_factor"), "units"))
