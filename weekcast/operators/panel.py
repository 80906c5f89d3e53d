"""Weekly panels: units per SKU and week, traffic per goods and week, and wide pivots.

Every aggregate here reads a fact table once and groups before any join, so
map-side partial aggregation absorbs hot keys (one SKU may hold a large share
of all sale rows) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions import sqltext as sql
from weekcast.functions.prices import parse_price
from weekcast.functions.ratios import safe_ratio
from weekcast.operators.staging import TRAFFIC_MEASURES


def total(col: Column | str) -> Column:
    """Sum where NULLs add nothing and an all-NULL group gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def weekly_sales(staged_sales: DataFrame) -> DataFrame:
    """Units and record count per ``(sku_id, own_week)`` over the whole history."""
    return (staged_sales.groupBy("sku_id", "own_week")
            .agg(total("goods_num").alias("units"), F.count(F.lit(1)).alias("record_count")))


def weekly_traffic(staged_daily: DataFrame) -> DataFrame:
    """Sums of the four traffic measures per ``(goods_id, own_week)``; ``sales_uv`` is summed, not distinct-counted."""
    return (staged_daily.groupBy("goods_id", "own_week")
            .agg(*[total(m).alias(m) for m in TRAFFIC_MEASURES]))


def _week_sum(measure: str, week: int, alias: str) -> Column:
    """Sum of ``measure`` over the rows of one week; 0 when there are none or all are NULL."""
    return F.expr(f"coalesce(sum(CASE WHEN own_week = {int(week)} THEN {sql.name(measure)} END), 0L) "
                  f"AS {sql.name(alias)}")


def sales_pivot_columns(weeks: Sequence[int]) -> list[Column]:
    """``sales_k`` aggregates: units of week k, 0 for a week without rows."""
    return [_week_sum("goods_num", k, f"sales_{k}") for k in weeks]


def weekly_sales_pivot(staged_sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """One row per SKU that ever sold, ``sales_k`` for the given weeks, zero-filled.

    One conditional aggregate over all history: a SKU that sold only outside
    the weeks still gets a row of zeros, unlike a pivot of prefiltered weeks.
    """
    return staged_sales.groupBy("sku_id").agg(*sales_pivot_columns(weeks))


def sku_sales_summary(staged_sales: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Pivoted weekly units plus mean list and paid prices per SKU, in one pass over sales."""
    return (staged_sales.groupBy("sku_id")
            .agg(*sales_pivot_columns(weeks),
                 F.avg(parse_price("orginal_shop_price")).alias("orginal_shop_price"),
                 F.avg(parse_price("goods_price")).alias("goods_price"))
            .withColumn("discount", F.col("orginal_shop_price") - F.col("goods_price")))


def price_profile(sales: DataFrame) -> DataFrame:
    """Plain (unweighted) mean list and paid price per SKU over all rows, and their difference."""
    return (sales.groupBy("sku_id")
            .agg(F.avg(parse_price("orginal_shop_price")).alias("orginal_shop_price"),
                 F.avg(parse_price("goods_price")).alias("goods_price"))
            .withColumn("discount", F.col("orginal_shop_price") - F.col("goods_price")))


def traffic_pivot(staged_daily: DataFrame, weeks: Sequence[int],
                  measures: Sequence[str] = TRAFFIC_MEASURES) -> DataFrame:
    """One row per goods with traffic, ``<measure>_k`` for each week, zero-filled."""
    aggs = [_week_sum(m, k, f"{m}_{k}") for m in measures for k in weeks]
    return staged_daily.groupBy("goods_id").agg(*aggs)


def goods_traffic_summary(staged_daily: DataFrame, weeks: Sequence[int], with_measures: bool = True,
                          order: str = "row_position") -> DataFrame:
    """Weekly traffic pivot and launch date per goods, in one pass over the traffic rows.

    ``open_date`` is the first stored row's day minus its days on sale
    (``min_by`` over the stored order, computed partially before the shuffle).
    """
    aggs = [_week_sum(m, k, f"{m}_{k}") for m in TRAFFIC_MEASURES for k in weeks] if with_measures else []
    first = F.min_by(F.struct("data_date", "onsale_days"), F.col(order)).alias("_first")
    summary = staged_daily.groupBy("goods_id").agg(*aggs, first)
    open_date = F.date_sub(F.col("_first.data_date"), F.col("_first.onsale_days").cast("int"))
    return summary.select("*", open_date.alias("open_date")).drop("_first")


def sku_sales_span(staged_sales: DataFrame) -> DataFrame:
    """First and last sale day, distinct active weeks, total units and row count per SKU."""
    return (staged_sales.groupBy("sku_id")
            .agg(F.min("data_date").alias("first_sale"), F.max("data_date").alias("last_sale"),
                 F.count_distinct("own_week").cast("int").alias("active_weeks"),
                 total("goods_num").alias("total_units"), F.count(F.lit(1)).alias("records")))


def goods_weekly_panel(sku_weeks: DataFrame, relation: DataFrame, goods_traffic: DataFrame) -> DataFrame:
    """Weekly units (via the SKU-goods relation), traffic and units per click per goods.

    ``sku_weeks`` is :func:`weekly_sales`, already one row per SKU and week,
    so the join with the relation never sees the raw rows of a hot SKU.
    """
    units = (sku_weeks.join(relation, "sku_id", "inner")
             .groupBy("goods_id", "own_week").agg(F.sum("units").alias("units")))
    panel = units.join(goods_traffic, ["goods_id", "own_week"], "full_outer")
    return panel.select("goods_id", "own_week", "units", *TRAFFIC_MEASURES,
                        safe_ratio("units", "goods_click").alias("units_per_click"))


def weekly_group_sales(sku_weeks: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Units and distinct selling SKUs per catalogue ``key`` and week, over catalogued sales.

    Joins the catalogue to the SKU-week pre-aggregate, not to raw rows.  A
    NULL key is its own group.
    """
    matched = sku_weeks.join(catalog.select("sku_id", key), "sku_id", "inner")
    return (matched.groupBy(key, "own_week")
            .agg(total("units").alias("units"), F.count_distinct("sku_id").alias("sku_count")))


def weekly_active_skus(staged_sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct SKUs (HyperLogLog++) and exact row count per week."""
    return (staged_sales.groupBy("own_week")
            .agg(F.approx_count_distinct("sku_id", relative_error).alias("active_skus"),
                 F.count(F.lit(1)).alias("rows")))
