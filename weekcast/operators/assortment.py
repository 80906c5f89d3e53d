"""What each SKU and goods is worth to the shop: revenue classes, selling patterns, launches and price response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import minus_days
from weekcast.functions.prices import parse_price
from weekcast.functions.ratios import safe_ratio
from weekcast.operators.joins import join_back
from weekcast.operators.panel import total
from weekcast.session import materialize

ROWS_PER_BLOCK = 1_000_000


def sums_above(values: DataFrame, order: str, sums: list[str], rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``<s>_above``: the sum of ``s`` over all rows with a larger ``order``, which must be distinct and not NULL.

    The table is sorted into ranges of about ``rows_per_block`` rows.  Each range adds up its own
    rows, and the ranges' totals, one row each, give what lies above the range.
    """
    values = materialize(values)
    blocks = values.count() // rows_per_block + 1
    dealt = materialize(values.repartitionByRange(blocks, F.col(order).desc()).withColumn("_block", F.spark_partition_id()))
    totals = dealt.groupBy("_block").agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", *[F.sum(f"_{s}").over(before).alias(f"_{s}") for s in sums])
    larger = Window.partitionBy("_block").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)

    def above(s: str) -> Column:
        return (F.coalesce(F.col(f"_{s}"), F.lit(0)) + F.coalesce(F.sum(s).over(larger), F.lit(0))).alias(f"{s}_above")

    return join_back(dealt, offsets, ["_block"], rows=blocks).select(*values.columns, *[above(s) for s in sums])


def abc_classes(staged_sales: DataFrame, weeks: int = 52, a_share: float = 0.8, b_share: float = 0.95,
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Revenue of each SKU sold in the last ``weeks`` weeks, its rank, and its class.

    ``share_above`` is the part of all revenue that SKUs with more revenue make.
    Class A lies below ``a_share`` of it, B below ``b_share``, C is the rest.  SKUs
    with equal revenue share rank and class.  Money is added up as decimals, so
    the sums do not depend on the order of rows.
    """
    recent = staged_sales.where(F.col("own_week").between(0, weeks - 1))
    value = F.col("goods_num") * parse_price("goods_price").cast("decimal(18,6)")
    revenue = materialize(recent.groupBy("sku_id").agg(
        F.round(F.coalesce(F.sum(value), F.lit(0)), 2).cast("decimal(28,2)").alias("revenue")))
    levels = revenue.groupBy("revenue").agg(F.count(F.lit(1)).alias("skus")).withColumn(
        "money", (F.col("revenue") * F.col("skus")).cast("decimal(38,2)"))
    ranked = materialize(sums_above(levels, "revenue", ["skus", "money"], rows_per_block))
    whole = ranked.agg(F.sum("money").alias("whole"))
    share = F.round(safe_ratio("money_above", "whole"), 9)
    classed = ranked.crossJoin(F.broadcast(whole)).select(
        "revenue", "skus", (F.col("skus_above") + 1).cast("bigint").alias("revenue_rank"), share.alias("share_above"),
        F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C").alias("class"))
    return join_back(revenue, classed, ["revenue"], count="skus").select(
        "sku_id", F.col("revenue").cast("double").alias("revenue"), "revenue_rank", "share_above", "class")


def intermittent_demand(sku_weeks: DataFrame, step: float = 0.1, long_gap: float = 1.32, high_variation: float = 0.49) -> DataFrame:
    """How regularly each SKU sells, and its weekly units as sale size times sale chance.

    ``sku_weeks`` is one row per SKU and week.  Both estimates move a part ``step`` of the way
    towards what each week shows, oldest week first: the chance towards 1 in a selling
    week and 0 in any other, the size towards the units of selling weeks only.
    Weeks without sales between two others only shrink the chance, so the fold
    visits selling weeks alone.
    """
    selling = sku_weeks.where((F.col("own_week") >= 0) & (F.col("units") > 0))
    units = F.col("units").cast("double")
    per_sku = selling.groupBy("sku_id").agg(
        (F.max("own_week") + 1).cast("int").alias("weeks"), F.count(F.lit(1)).cast("int").alias("selling_weeks"),
        F.round(F.var_pop(units) / F.pow(F.avg(units), F.lit(2)), 6).alias("cv2"),
        F.sort_array(F.collect_list(F.struct("own_week", units.alias("units"))), asc=False).alias("series"))
    first = F.get("series", F.lit(0))
    start = F.struct(first["units"].alias("size"), F.lit(1.0).alias("chance"), first["own_week"].alias("week"))

    def quiet(chance: Column, weeks: Column) -> Column:
        return chance * F.pow(F.lit(1 - step), weeks)

    def sold(state: Column, sale: Column) -> Column:
        chance = quiet(state["chance"], F.greatest(state["week"] - sale["own_week"] - 1, F.lit(0)))
        return F.struct((state["size"] + step * (sale["units"] - state["size"])).alias("size"),
                        (chance + step * (1 - chance)).alias("chance"), sale["own_week"].alias("week"))

    gap, regular = F.col("weeks") / F.col("selling_weeks"), F.col("cv2") < high_variation
    return (per_sku.withColumn("end", F.aggregate("series", start, sold))
            .select("sku_id", "weeks", "selling_weeks", gap.alias("gap"), "cv2",
                    F.when(gap < long_gap, F.when(regular, "smooth").otherwise("erratic"))
                    .otherwise(F.when(regular, "intermittent").otherwise("lumpy")).alias("pattern"),
                    F.col("end.size").alias("sale_size"), quiet(F.col("end.chance"), F.col("end.week")).alias("sale_chance"))
            .withColumn("weekly_units", F.col("sale_size") * F.col("sale_chance")))


def launch_history(daily: DataFrame, staged_sales: DataFrame, relation: DataFrame, days: int = 28) -> DataFrame:
    """Every launch of each goods with the clicks and units of its first ``days`` days.

    A launch is a day on which the on-sale counter started.  Its first days end
    before the goods' next launch, and what happened in them counts, whichever
    launch the counter names.  Both sums are NULL if the sales records don't cover these days.
    Clicks and units are added up per goods and day before they meet the launches.
    """
    launched = minus_days("data_date", "onsale_days")
    order = Window.partitionBy("goods_id").orderBy("launch_date")
    launches = materialize(daily.groupBy("goods_id", launched.alias("launch_date")).agg(F.max("data_date").alias("last_day")).select(
        "*", F.row_number().over(order).alias("launch_no"),
        F.least(F.date_add("launch_date", days - 1), F.date_sub(F.lead("launch_date").over(order), 1)).alias("start_end")))
    clicks = daily.groupBy("goods_id", "data_date").agg(F.sum("goods_click").alias("clicks"))
    units = (staged_sales.groupBy("sku_id", "data_date").agg(F.sum("goods_num").alias("units"))
             .join(relation.select("sku_id", F.col("goods_id").alias("of_goods")), "sku_id")
             .groupBy(F.col("of_goods").alias("goods_id"), "data_date").agg(F.sum("units").alias("units")))
    days_seen = clicks.join(units, ["goods_id", "data_date"], "full")
    first_days = (days_seen.join(launches.select("goods_id", "launch_date", "start_end"), "goods_id")
                  .where(F.col("data_date").between(F.col("launch_date"), F.col("start_end")))
                  .groupBy("goods_id", "launch_date").agg(total("clicks").alias("clicks"), total("units").alias("units")))
    covered = staged_sales.agg(F.min("data_date").alias("first_sale"), F.max("data_date").alias("last_sale"))
    known = (F.col("launch_date") >= F.col("first_sale")) & (F.col("start_end") <= F.col("last_sale"))
    return (launches.join(first_days, ["goods_id", "launch_date"], "left").crossJoin(F.broadcast(covered))
            .select("goods_id", "launch_no", "launch_date", "last_day",
                    F.when(known, F.coalesce("clicks", F.lit(0))).cast("bigint").alias("start_clicks"),
                    F.when(known, F.coalesce("units", F.lit(0))).cast("bigint").alias("start_units")))


def price_response(staged_sales: DataFrame, relation: DataFrame, least_spread: float = 1e-9) -> DataFrame:
    """How the share of a goods' SKUs in the week's units follows their price, in logarithms.

    Every SKU has its own level, so only price changes of one SKU count.  The
    slopes need no more than each SKU's centred sums, which add up over goods
    and over the shop.  ``response`` is the slope that also pays for its distance to
    the shop's: goods with few price changes stay close to it.
    """
    paid = parse_price("goods_price")
    weeks = staged_sales.groupBy("sku_id", "own_week").agg(
        total("goods_num").alias("units"), F.sum(F.col("goods_num") * paid).alias("money"),
        F.sum(F.when(paid.isNotNull(), F.col("goods_num"))).alias("priced_units"))
    weeks = materialize(weeks)
    shop = weeks.groupBy("own_week").agg(F.sum("units").alias("all_units"))
    price = safe_ratio("money", "priced_units")
    points = (join_back(weeks, shop, ["own_week"]).join(relation.select("sku_id", "goods_id"), "sku_id")
              .where((F.col("units") > 0) & (F.col("all_units") > 0) & (price > 0) & F.col("goods_id").isNotNull())
              .select("goods_id", "sku_id", F.log(price).alias("x"), F.log(F.col("units") / F.col("all_units")).alias("y")))
    per_sku = points.groupBy("goods_id", "sku_id").agg(
        F.count(F.lit(1)).alias("points"), F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"))
    goods = materialize(per_sku.groupBy("goods_id").agg(*[F.sum(c).alias(c) for c in ("points", "sxx", "sxy")]))
    whole = goods.agg(safe_ratio(F.sum("sxy"), F.sum("sxx")).alias("shop_response"))
    return goods.crossJoin(F.broadcast(whole)).select(
        "goods_id", "points", F.when(F.col("sxx") >= least_spread, F.col("sxy") / F.col("sxx")).alias("own_response"),
        "shop_response", ((F.col("sxy") + F.col("shop_response")) / (F.col("sxx") + 1)).alias("response"))
