"""Week-stamped facts: raw sale and traffic rows with parsed days and week numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import parse_day, week_of
from weekcast.sources.tables import STORAGE_ORDER

STAGED_SALES_COLUMNS = [("data_date", "date"), ("goods_id", "string"), ("sku_id", "string"),
                        ("goods_num", "bigint"), ("goods_price", "string"),
                        ("orginal_shop_price", "string"), ("own_week", "int")]

STAGED_DAILY_COLUMNS = [("data_date", "date"), ("goods_id", "string"), ("goods_click", "bigint"),
                        ("cart_click", "bigint"), ("favorites_click", "bigint"), ("sales_uv", "bigint"),
                        ("onsale_days", "int"), ("own_week", "int"), ("row_position", "bigint")]

TRAFFIC_MEASURES = ("goods_click", "cart_click", "favorites_click", "sales_uv")


def stage_sales(sales: DataFrame, anchor: dt.date) -> DataFrame:
    """Every sale row, nothing filtered: ``data_date`` parsed, ``own_week`` added, prices still text.

    A map-only projection; invalid day text fails the job.
    """
    dated = sales.select(parse_day("data_date").alias("data_date"), "goods_id", "sku_id", "goods_num",
                         "goods_price", "orginal_shop_price")
    return dated.select("*", week_of("data_date", anchor).alias("own_week"))


def spine_goods(spine: DataFrame, relation: DataFrame) -> DataFrame:
    """Distinct goods with at least one spine SKU, and how many spine SKUs map to each."""
    return (relation.join(spine.select("sku_id"), "sku_id", "left_semi")
            .groupBy("goods_id").agg(F.count(F.lit(1)).alias("spine_skus")))


def stage_daily(daily: DataFrame, spine: DataFrame, relation: DataFrame, anchor: dt.date) -> DataFrame:
    """Traffic rows of goods that have a spine SKU, with parsed days, weeks and stored position.

    ``daily`` must carry ``storage_order`` from the scan.  ``row_position``
    numbers a goods' rows in stored order from 1; a goods has one row per day
    (plus a few copies), so the per-goods window is small.
    """
    goods = spine_goods(spine, relation).select("goods_id")
    kept = daily.join(goods, "goods_id", "left_semi")
    day = parse_day("data_date")
    pos = F.row_number().over(Window.partitionBy("goods_id").orderBy(STORAGE_ORDER))
    return kept.select(day.alias("data_date"), "goods_id", *TRAFFIC_MEASURES, "onsale_days",
                       week_of(day, anchor).alias("own_week"), pos.cast("bigint").alias("row_position"))


def stage_all_daily(daily: DataFrame, anchor: dt.date) -> DataFrame:
    """All traffic rows with parsed days and weeks (no spine restriction, no position)."""
    day = parse_day("data_date")
    return daily.select(day.alias("data_date"), "goods_id", *TRAFFIC_MEASURES, "onsale_days",
                        week_of(day, anchor).alias("own_week"))
