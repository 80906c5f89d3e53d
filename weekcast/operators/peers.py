"""Peer-group features: totals, means, shares, deviations and ranks within a frame.

Peer groups are formed per frame over spine SKUs only.  Two physical shapes
are used, chosen by how large a group can get:

* goods (1 to 15 SKUs each): one window ``partitionBy(frame, goods_id)``.
  SKUs without a goods are spread over their own partitions instead of
  pooling into one huge NULL group; their totals are NULL anyway.
* top category, brand, category path (few, very unequal groups): aggregate
  per ``(frame, key)`` then join the totals back.  The aggregate is computed
  partially before its shuffle, so a key holding a large share of all SKUs
  never lands on one task; the join-back side has one row per key and is
  broadcast only after its size is measured (:func:`join_back`), else joined
  by a shuffle join that spreads the members of a hot key over many tasks.

Ranks within a path use a value histogram ``(frame, win, path, value, n)``
instead of sorting SKUs; equal values collapse, ties get the mean of the
positions they occupy, and a large group's values are ranked in contiguous
value blocks on many tasks (see :func:`path_ranks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import sqltext as sql
from weekcast.operators.joins import DEFAULT_BROADCAST_BYTES, MEMBERS_PER_TASK, join_back, row_width
from weekcast.session import materialize

# Peer keys: feature prefix -> grouping column.
PEER_KEYS = {"goods": "goods_id", "cat1": "cat_level1_id", "path": "category_path", "brand": "brand_id"}


def _total(expr: str, key: str) -> str:
    """NULL for a NULL key, else the sum with NULLs adding nothing and all-NULL giving 0."""
    return f"CASE WHEN {sql.name(key)} IS NOT NULL THEN coalesce({expr}, 0) END"


def add_goods_totals(frames: DataFrame, n_windows: int, with_clicks: bool = True) -> DataFrame:
    """``goods_sales_total_i`` (and ``goods_click_total_i``) per frame over spine SKUs of the same goods."""
    over = "OVER (PARTITION BY `frame`, `goods_id`, CASE WHEN `goods_id` IS NULL THEN `sku_id` END)"
    cols = []
    for i in range(1, n_windows + 1):
        cols.append(f"CAST({_total(f'sum(`sales_win_{i}`) {over}', 'goods_id')} AS DOUBLE) AS `goods_sales_total_{i}`")
        if with_clicks:
            cols.append(f"CAST({_total(f'sum(`click_win_{i}`) {over}', 'goods_id')} AS BIGINT) AS `goods_click_total_{i}`")
    return frames.selectExpr("*", *cols)


def key_counts(frames: DataFrame, prefixes: Sequence[str]) -> dict[str, int]:
    """Number of ``(frame, key)`` groups with a non-NULL key, for each peer key, in one job."""
    aggs = [F.count_distinct(F.col("frame"), F.col(PEER_KEYS[p])).alias(p) for p in prefixes]
    row = frames.agg(*aggs).first()
    return {p: int(row[p]) for p in prefixes}


def add_key_totals(frames: DataFrame, prefix: str, n_windows: int, with_mean: bool = False,
                   groups: int | None = None) -> DataFrame:
    """``<prefix>_sales_total_i`` (and ``<prefix>_sales_mean_i``) per frame, by aggregate and join-back.

    ``groups`` is the number of ``(frame, key)`` groups when already known
    (:func:`key_counts`); it sizes the join-back without another job.
    """
    key = PEER_KEYS[prefix]
    aggs = []
    for i in range(1, n_windows + 1):
        aggs.append(F.expr(f"coalesce(sum(`sales_win_{i}`), 0.0D) AS `{prefix}_sales_total_{i}`"))
        if with_mean:
            aggs.append(F.expr(f"avg(`sales_win_{i}`) AS `{prefix}_sales_mean_{i}`"))
    stats = frames.where(F.col(key).isNotNull()).groupBy("frame", key).agg(*aggs, F.count(F.lit(1)).alias("_members"))
    return join_back(frames, stats, ["frame", key], "left", rows=groups, count="_members")


def add_shares(frames: DataFrame, prefixes: Sequence[str], n_windows: int) -> DataFrame:
    """``<prefix>_share_i = sales_win_i / <prefix>_sales_total_i``; NULL for a NULL or zero total."""
    cols = [f"try_divide(CAST(`sales_win_{i}` AS DOUBLE), CAST(`{p}_sales_total_{i}` AS DOUBLE)) AS `{p}_share_{i}`"
            for p in prefixes for i in range(1, n_windows + 1)]
    return frames.selectExpr("*", *cols)


def add_click_ratios(frames: DataFrame, n_windows: int) -> DataFrame:
    """``click_share_i`` (clicks over the goods' click total) and ``sales_per_click_i``."""
    cols = []
    for i in range(1, n_windows + 1):
        cols.append(f"try_divide(CAST(`click_win_{i}` AS DOUBLE), CAST(`goods_click_total_{i}` AS DOUBLE)) "
                    f"AS `click_share_{i}`")
        cols.append(f"try_divide(CAST(`sales_win_{i}` AS DOUBLE), CAST(`click_win_{i}` AS DOUBLE)) "
                    f"AS `sales_per_click_{i}`")
    return frames.selectExpr("*", *cols)


def add_path_deviation(frames: DataFrame, n_windows: int) -> DataFrame:
    cols = [f"`sales_win_{i}` - `path_sales_mean_{i}` AS `path_deviation_{i}`" for i in range(1, n_windows + 1)]
    return frames.selectExpr("*", *cols)


def by_window(frames: DataFrame, fields: Sequence[str], n_windows: int,
              keys: Sequence[str] = ("frame", "sku_id")) -> DataFrame:
    """Unpivot ``<field>_i`` columns into rows ``(keys..., win, field...)``, one per window.

    A generator, not a shuffle.
    """
    structs = ", ".join(
        "named_struct('win', " + str(i) + ", " + ", ".join(f"'{f}', `{f}_{i}`" for f in fields) + ")"
        for i in range(1, n_windows + 1))
    return frames.selectExpr(*[sql.name(k) for k in keys], f"inline(array({structs}))")


def path_ranks(long: DataFrame, value: str = "sales_win", group: str = "category_path",
               part: Sequence[str] = ("frame", "win"), blocks: int = 64, accuracy: int = 1000,
               max_bytes: int = DEFAULT_BROADCAST_BYTES, members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """Average rank of ``value`` among the non-NULL values of its group; NULL for a NULL value.

    Exact, and safe for a group holding a large share of all members:

    1. members collapse into a histogram ``(group, value, n)`` of distinct
       values (partially aggregated);
    2. a mergeable quantile sketch of each group's distinct values gives up
       to ``blocks - 1`` cut points, which split the value range into
       contiguous blocks of similar size;
    3. a running count orders the values inside each block (one window per
       group and block, so a huge group is spread over many tasks), and a
       prefix sum over the few block totals gives each block's offset.

    The rank is ``offset + values below within the block + (n + 1) / 2``, so
    equal values share the mean of their positions.  The cut points only
    balance the work: any cut points give the same exact ranks, because
    equal values always fall in the same block.  Values are compared exactly
    as computed.

    Histogram and ranks are each computed once and kept.  Ranks of more than
    ``max_bytes`` go back to the members by a join that gives no task more than
    ``members_per_task`` members of one value, such as the many SKUs without sales.
    """
    keys = [*part, group]
    v = F.col(value)
    hist = materialize(long.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")))
    if blocks > 1:
        fractions = [k / blocks for k in range(1, blocks)]
        cuts = hist.groupBy(*keys).agg(F.percentile_approx(value, fractions, accuracy).alias("cuts"))
        n_groups = cuts.count()
        block = F.coalesce(F.size(F.filter("cuts", lambda c: c < v)), F.lit(0))
        blocked = (join_back(hist, cuts, keys, "inner", rows=n_groups)
                   .select(*keys, value, "n", block.alias("block")))
    else:
        blocked = hist.select(*keys, value, "n", F.lit(0).alias("block"))
        n_groups = None
    totals = blocked.groupBy(*keys, "block").agg(F.sum("n").alias("block_n"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "block", F.coalesce(F.sum("block_n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys, "block").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    bound = None if n_groups is None else n_groups * blocks
    ranked = materialize(join_back(blocked, offsets, [*keys, "block"], "inner", rows=bound)
                         .select(*keys, value, "n",
                                 (F.col("offset") + F.sum("n").over(within) - F.col("n") + (F.col("n") + 1) / F.lit(2.0))
                                 .alias("path_rank")))
    return join_back(long, ranked, [*keys, value], "left", max_bytes=max_bytes, count="n", members_per_task=members_per_task)


def add_path_ranks(table: DataFrame, frames: DataFrame, n_windows: int) -> DataFrame:
    """Add ``path_rank_1..n``: each SKU's rank of cumulative sales within its path, per window."""
    long = by_window(frames, ["sales_win"], n_windows, keys=("frame", "sku_id", "category_path"))
    ranks = path_ranks(long).groupBy("frame", "sku_id").agg(*[
        F.max(F.when(F.col("win") == i, F.col("path_rank"))).alias(f"path_rank_{i}") for i in range(1, n_windows + 1)])
    return table.join(ranks, ["frame", "sku_id"], "left")


def approx_path_rank_fraction(long: DataFrame, value: str = "sales_win", group: str = "category_path",
                              part: Sequence[str] = ("frame", "win"), grid: int = 400,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate ``rank / n`` within a group from a mergeable quantile sketch.

    Per group, ``percentile_approx`` at ``grid`` evenly spaced fractions
    (partially aggregated, so one huge group is sketched by many tasks) plus
    the exact count ``n``.  For a value v, the shares of sketch points below
    and not above v estimate the shares of values below and not above v; the
    average rank fraction is their mean plus ``1 / (2 n)``.  The error is at
    most about ``1 / grid`` plus the sketch's ``1 / accuracy``, and the result
    never decreases as v grows.
    """
    keys = [*part, group]
    fractions = [k / grid for k in range(1, grid + 1)]
    sketch = (long.where(F.col(value).isNotNull()).groupBy(*keys)
              .agg(F.percentile_approx(value, fractions, accuracy).alias("q"),
                   F.count(F.lit(1)).alias("n")))
    # each sketch row holds ``grid`` doubles plus its keys and count
    joined = join_back(long, sketch, keys, "left", row_bytes=row_width(sketch) + 8 * grid)
    v = F.col(value)
    below = F.size(F.filter("q", lambda x: x < v))
    upto = F.size(F.filter("q", lambda x: x <= v))
    frac = (below + upto) / F.lit(2.0 * grid) + F.lit(0.5) / F.col("n")
    est = F.least(F.lit(1.0), frac)
    return joined.select(*[c for c in long.columns],
                         F.when(v.isNull(), F.lit(None).cast("double")).otherwise(est).alias("rank_fraction"))
