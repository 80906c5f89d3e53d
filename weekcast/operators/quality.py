"""Validation reports over the raw inputs, computed as Spark aggregates.

Each report is a handful of counts.  Counts of one pass are gathered in one
aggregate and turned into ``(check_name, rows)`` rows with ``stack``;
counts that need their own grouping (repeated rows, per-goods restarts,
SKUs missing from the relation) are separate aggregates, combined by union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import minus_days, parse_day
from weekcast.functions.prices import parse_price


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _as_checks(df: DataFrame, names: list[str]) -> DataFrame:
    """One row per column of a one-row frame: ``(check_name, rows)``."""
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {args}) as (check_name, rows)")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns, NULLs equal to each other."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows")))


def sales_quality(sales: DataFrame, relation: DataFrame, anchor: dt.date) -> DataFrame:
    """Counts over raw sale rows: size, NULLs, zeros, comma prices, paid above list, late dates, repeats, unknown SKUs.

    Date and price text that does not parse fails the job.
    """
    paid, listed = parse_price("goods_price"), parse_price("orginal_shop_price")
    day = parse_day("data_date")
    one_pass = sales.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("goods_num").isNull()).alias("null_goods_num"),
        _count_if(F.col("goods_num") == 0).alias("zero_goods_num"),
        _count_if(F.col("goods_price").isNull()).alias("null_goods_price"),
        _count_if(F.col("orginal_shop_price").isNull()).alias("null_list_price"),
        _count_if(F.col("goods_price").contains(",") | F.col("orginal_shop_price").contains(",")).alias("comma_price"),
        # ``greatest`` parses both texts; a plain comparison skips the second one if the first is NULL.
        _count_if((F.greatest(paid, listed) == paid) & (paid != listed)).alias("paid_above_list"),
        _count_if(day > F.lit(anchor)).alias("after_anchor"))
    names = ["rows", "null_goods_num", "zero_goods_num", "null_goods_price", "null_list_price",
             "comma_price", "paid_above_list", "after_anchor"]
    per_sku = sales.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = (per_sku.join(relation.select("sku_id"), "sku_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sku_not_in_relation")))
    return (_as_checks(one_pass, names)
            .unionByName(_as_checks(repeated_rows(sales), ["repeated_rows"]))
            .unionByName(_as_checks(unknown, ["sku_not_in_relation"])))


def traffic_quality(daily: DataFrame, anchor: dt.date) -> DataFrame:
    """Counts over raw traffic rows: NULL measures, repeats, repeated goods-days, relaunches, late dates."""
    day = parse_day("data_date")
    one_pass = daily.agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count_if(F.col(m).isNull()).alias(f"null_{m}")
          for m in ("goods_click", "cart_click", "favorites_click", "sales_uv")],
        _count_if(day > F.lit(anchor)).alias("after_anchor"))
    names = ["rows", "null_goods_click", "null_cart_click", "null_favorites_click", "null_sales_uv", "after_anchor"]
    goods_days = (daily.groupBy("goods_id", "data_date").agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_goods_days")))
    launches = minus_days(day, "onsale_days")
    restarts = (daily.groupBy("goods_id").agg(F.count_distinct(launches).alias("k"))
                .agg(_count_if(F.col("k") > 1).cast("bigint").alias("goods_with_restarts")))
    return (_as_checks(one_pass, names)
            .unionByName(_as_checks(repeated_rows(daily), ["repeated_rows"]))
            .unionByName(_as_checks(goods_days, ["repeated_goods_days"]))
            .unionByName(_as_checks(restarts, ["goods_with_restarts"])))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def spine_coverage(spine: DataFrame, relation: DataFrame, catalog: DataFrame,
                   staged_sales: DataFrame, daily_goods: DataFrame, n_weeks: int) -> DataFrame:
    """Which inputs each spine SKU is found in; every flag true or false, never NULL.

    Sales are reduced to one row per SKU before they meet the spine.
    """
    w = F.col("own_week")
    sales = (staged_sales.groupBy("sku_id")
             .agg(F.max(F.when((w >= 0) & (w < n_weeks), 1).otherwise(0)).alias("recent"),
                  F.max(F.when(w == 0, 1).otherwise(0)).alias("week0"))
             .withColumn("has_sales", F.lit(True)))
    rel = relation.select("sku_id", "goods_id", F.lit(True).alias("in_relation"))
    cat = catalog.select("sku_id").distinct().withColumn("in_catalog", F.lit(True))
    traffic = daily_goods.select("goods_id").distinct().withColumn("has_traffic", F.lit(True))
    joined = (spine.select("sku_id").join(rel, "sku_id", "left").join(cat, "sku_id", "left")
              .join(sales, "sku_id", "left").join(traffic, "goods_id", "left"))
    return joined.select("sku_id", _flag(F.col("in_relation")).alias("in_relation"),
                         _flag(F.col("in_catalog")).alias("in_catalog"),
                         _flag(F.col("has_sales")).alias("has_sales"),
                         _flag(F.col("recent") == 1).alias("has_recent_sales"),
                         _flag(F.col("week0") == 1).alias("sold_week_0"),
                         _flag(F.col("has_traffic")).alias("has_traffic"))
