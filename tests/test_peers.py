"""Peer-group totals, shares, deviations and ranks: hand-checked cases and laws on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables
from weekcast.operators import peers
from weekcast.plans import results as R

PEER_DDL = ("frame string, sku_id string, goods_id string, category_path string, cat_level1_id bigint, "
            "brand_id bigint, sales_win_1 double, click_win_1 bigint")

# Made-up peer table: (sku, goods, path, sales_win, click_win).
PEER_ROWS = [("a", "g1", "p1", 0.0, 10), ("b", "g1", "p1", 6.0, 10), ("c", "g2", "p1", 6.0, 0),
             ("d", "g2", "p1", None, 0), ("e", "g3", "p2", 0.0, 4), ("f", "g4", "p2", None, 2),
             ("g", None, "nan_nan_nan_nan_nan", 5.0, None)]

# sku -> goods total, goods share, path share, deviation, rank, click share
EXPECTED = {"a": (6, 0, 0, -4, 1, 0.5), "b": (6, 1, 0.5, 2, 2.5, 0.5), "c": (6, 1, 0.5, 2, 2.5, None),
            "d": (6, None, None, None, None, None), "e": (0, None, None, 0, 1, 1),
            "f": (0, None, None, None, None, 1), "g": (None, None, 1, 0, 1, None)}


def test_hand_checked_peer_table(spark):
    rows = [("score", s, g, p, 1, 1, v, c) for s, g, p, v, c in PEER_ROWS]
    df = spark.createDataFrame(rows, PEER_DDL)
    out = peers.add_goods_totals(df, 1)
    out = peers.add_key_totals(out, "path", 1, with_mean=True)
    out = peers.add_shares(out, ["goods", "path"], 1)
    out = peers.add_path_deviation(out, 1)
    out = peers.add_click_ratios(out, 1)
    ranks = peers.path_ranks(peers.by_window(df, ["sales_win"], 1, keys=("frame", "sku_id", "category_path")))
    rank = {r.sku_id: r.path_rank for r in ranks.collect()}
    for r in out.collect():
        total, gshare, pshare, dev, rk, cshare = EXPECTED[r.sku_id]
        assert r.goods_sales_total_1 == total, r.sku_id
        assert r.goods_share_1 == gshare, r.sku_id
        assert r.path_share_1 == pshare, r.sku_id
        assert r.path_deviation_1 == dev, r.sku_id
        assert rank[r.sku_id] == rk, r.sku_id
        assert r.click_share_1 == cshare, r.sku_id


def test_average_rank_example(spark):
    vals = [0.0, 0.0, 5.0, 7.0, 7.0, 7.0, None]
    rows = [("score", f"s{i}", "p", 1, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "frame string, sku_id string, category_path string, win int, sales_win double")
    got = {r.sku_id: r.path_rank for r in peers.path_ranks(df).collect()}
    assert [got[f"s{i}"] for i in range(7)] == [1.5, 1.5, 3, 5, 5, 5, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rank_and_share_laws(spark, scale):
    d = tables(scale)
    ranks = R.group_rank(spark, d).join(R.category_path(spark, d), "sku_id")
    per_group = (ranks.where(F.col("path_rank").isNotNull()).groupBy("frame", "win", "category_path")
                 .agg(F.sum("path_rank").alias("s"), F.count(F.lit(1)).alias("n")))
    assert per_group.where(F.abs(F.col("s") - F.col("n") * (F.col("n") + 1) / 2) > 1e-9).count() == 0
    shares = R.group_shares(spark, d).join(R.category_path(spark, d), "sku_id")
    sums = shares.groupBy("frame", "win", "category_path").agg(F.sum("path_share").alias("s"))
    assert sums.where(F.col("s").isNotNull() & (F.abs(F.col("s") - 1) > 1e-9)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_rank_is_close_to_exact(spark, scale):
    d = tables(scale)
    exact = R.group_rank(spark, d).join(R.category_path(spark, d), "sku_id")
    n = F.count("path_rank").over(Window.partitionBy("frame", "win", "category_path"))
    exact = exact.withColumn("target", F.col("path_rank") / n)
    both = exact.join(R.approx_group_rank(spark, d), ["frame", "sku_id", "win"])
    assert both.where(F.col("target").isNull() != F.col("rank_fraction").isNull()).count() == 0
    worst = both.agg(F.max(F.abs(F.col("target") - F.col("rank_fraction")))).first()[0]
    assert worst <= 0.01


def test_block_ranks_are_exact_whatever_the_blocks(spark):
    # Made-up group with many ties and a NULL, ranked with several block counts.
    vals = [float(x % 7) for x in range(60)] + [2.5, 2.5, None]
    rows = [("score", f"s{i}", "p", 1, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "frame string, sku_id string, category_path string, win int, sales_win double")
    present = sorted(v for v in vals if v is not None)
    def expected(v):
        below = sum(1 for x in present if x < v)
        same = sum(1 for x in present if x == v)
        return below + (same + 1) / 2
    for blocks in (1, 2, 5, 64):
        got = {r.sku_id: r.path_rank for r in peers.path_ranks(df, blocks=blocks).collect()}
        for i, v in enumerate(vals):
            assert got[f"s{i}"] == (None if v is None else expected(v)), (blocks, i)


def test_ranks_of_a_path_with_mostly_zero_sales_use_many_tasks(spark):
    # Made-up path: nine SKUs in ten sold nothing.
    df = spark.range(3000).selectExpr("'score' AS frame", "concat('s', id) AS sku_id", "'p' AS category_path", "1 AS win",
                                      "if(id % 10 < 9, 0.0D, double(id)) AS sales_win")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = peers.path_ranks(df, max_bytes=0, members_per_task=50)
        zeros = ranked.where("sales_win = 0").groupBy(F.spark_partition_id().alias("task"), "path_rank").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r.path_rank for r in zeros} == {(2700 + 1) / 2}
    assert len(zeros) >= 6 and sum(r["count"] for r in zeros) == 2700
