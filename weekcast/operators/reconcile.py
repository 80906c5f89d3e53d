"""Makes forecasts of SKUs, categories and the whole market agree, changing all of them as little as possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.text import CATEGORY_LEVELS, category_path
from weekcast.operators.joins import join_back
from weekcast.session import materialize

DEPTH = len(CATEGORY_LEVELS)


def _path(level: int) -> list[str]:
    """The columns that name a node of category ``level`` and week; level 0 is the whole market."""
    return ["week", *[f"cat{i}" for i in range(1, level + 1)]]


def reconcile(skus: DataFrame, catalog: DataFrame) -> DataFrame:
    """``level, node, week, base, reconciled`` for every SKU, category node and the market.

    ``skus`` has ``sku_id``, ``week``, ``forecast`` (the SKU's base) and ``demand``, which
    adds up to the bases of all nodes above.  Of all values in which each parent
    equals the sum of its children, the result has the smallest sum of
    ``(reconciled - base)^2 / (|base| + 1)``.

    One pass up and one down the tree solve this.  Going up, a node weighs its own
    base against what its children add up to, by how little either may change;
    going down, what is left between a parent and its children is dealt to them in
    proportion to how much they may change.  Each pass is one sum or join a level.
    """
    levels = [category_path(CATEGORY_LEVELS[:i]).alias(f"cat{i}") for i in range(1, DEPTH + 1)]
    leaves = materialize(skus.join(catalog.select("sku_id", *CATEGORY_LEVELS), "sku_id", "left").select(
        "sku_id", "week", *levels, F.col("forecast").alias("base"), F.coalesce("demand", F.lit(0.0)).alias("demand"),
        F.col("forecast").alias("mean"), (F.abs("forecast") + 1).alias("slack")))
    tree, below = [], leaves
    for level in range(DEPTH, -1, -1):
        sums = below.groupBy(*_path(level)).agg(
            F.count(F.lit(1)).alias("children"), F.sum("demand").alias("demand"), F.sum("mean").alias("sum"),
            F.sum("slack").alias("sum_slack"))
        own = F.abs("demand") + 1
        slack = own * F.col("sum_slack") / (own + F.col("sum_slack"))
        below = materialize(sums.select("*", F.col("demand").alias("base"), slack.alias("slack"), (
            slack * (F.col("demand") / own + F.col("sum") / F.col("sum_slack"))).alias("mean")))
        tree.insert(0, below)
    above = tree[0].withColumn("reconciled", F.col("mean"))
    found = [_nodes(above, "all", F.lit("all"))]
    for level in range(1, DEPTH + 2):
        rest = above.select(*_path(level - 1), "children", (
            (F.col("reconciled") - F.col("sum")) / F.col("sum_slack")).alias("rest"))
        children = leaves if level > DEPTH else tree[level]
        above = join_back(children, rest, _path(level - 1), count="children").withColumn(
            "reconciled", F.col("mean") + F.col("slack") * F.col("rest"))
        if level > DEPTH:
            found.append(_nodes(above, "sku", F.col("sku_id")))
        else:
            above = materialize(above)
            found.append(_nodes(above, f"cat{level}", F.col(f"cat{level}")))
    return reduce(DataFrame.unionByName, found)


def _nodes(rows: DataFrame, level: str, node: Column) -> DataFrame:
    return rows.select(F.lit(level).alias("level"), node.alias("node"), "week", "base", "reconciled")
