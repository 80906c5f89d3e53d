"""Catalogue lookups: SKU catalogue, category path, launch dates, product age, season factor."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.config import Preset
from weekcast.functions.dates import minus_days
from weekcast.functions.text import CATEGORY_LEVELS, category_path

CATALOG_COLUMNS = ("sku_id", "goods_id", *CATEGORY_LEVELS, "brand_id", "goods_season")


def sku_catalog(relation: DataFrame, info: DataFrame) -> DataFrame:
    """Each SKU with its goods' category levels, brand and season (inner match on ``goods_id``).

    A SKU whose goods has no catalogue row is absent; a repeated goods row
    repeats the SKU, nothing is deduplicated.
    """
    return relation.join(info, "goods_id", "inner").select(*CATALOG_COLUMNS)


def with_category_path(df: DataFrame, name: str = "category_path") -> DataFrame:
    return df.withColumn(name, category_path())


def launch_dates(staged_daily: DataFrame, order: str = "row_position") -> DataFrame:
    """``open_date`` per goods: its first stored row's day minus that row's days on sale.

    ``min_by`` over the stored order is an aggregate, so it is computed
    partially before the shuffle.
    """
    first = F.min_by(F.struct("data_date", "onsale_days"), F.col(order))
    return (staged_daily.groupBy("goods_id").agg(first.alias("r"))
            .select("goods_id", minus_days("r.data_date", "r.onsale_days").alias("open_date")))


def launch_dates_earliest(daily_days: DataFrame) -> DataFrame:
    """``open_date`` per goods from its earliest row; ties on the day go to the largest days on sale.

    For inputs whose stored order is lost.
    """
    pick = F.min(F.struct(F.col("data_date"), (-F.col("onsale_days")).alias("neg"), F.col("onsale_days")))
    return (daily_days.groupBy("goods_id").agg(pick.alias("r"))
            .select("goods_id", minus_days("r.data_date", "r.onsale_days").alias("open_date")))


def product_age(spine: DataFrame, catalog: DataFrame, launch: DataFrame, preset: Preset) -> DataFrame:
    """Days on sale of each spine SKU at the training and scoring as-of dates."""
    goods = catalog.select("sku_id", "goods_id")
    joined = spine.select("sku_id").join(goods, "sku_id", "left").join(launch, "goods_id", "left")
    train, score = preset.frame("train"), preset.frame("score")
    return joined.select("sku_id", "open_date",
                         F.datediff(F.lit(train.as_of), "open_date").alias("onsale_train"),
                         F.datediff(F.lit(score.as_of), "open_date").alias("onsale_test"))


def season_factor(season: Column | str, factors: Mapping[int, float]) -> Column:
    """Factor of a season code; codes not listed, and NULL, give 1."""
    s = F.col(season) if isinstance(season, str) else season
    expr = None
    for code, factor in factors.items():
        cond = s == F.lit(code)
        expr = F.when(cond, F.lit(float(factor))) if expr is None else expr.when(cond, F.lit(float(factor)))
    return F.lit(1.0) if expr is None else expr.otherwise(F.lit(1.0))
