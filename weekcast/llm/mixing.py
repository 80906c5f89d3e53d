"""Mix documents of a source tree to target weights.

A token budget flows from the root of a tree (for example domain, language,
source) to its leaves in proportion to weights.  A leaf holds at most its own
tokens times ``max_epochs``; what it cannot take goes to its siblings first,
and only what their common parent cannot hold reaches the parent's siblings.
Each leaf then gives whole epochs of its documents, and of one more epoch, in
an order seeded by that epoch, the prefix that fits.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weekcast.llm.token_counts import piece_counter
from weekcast.session import materialize

SLICES = 4096
MOST_LEAVES = 100_000


def token_length(text: Column, model_path: str) -> Column:
    """Tokens of each whole text; null is empty."""
    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(piece_counter(model_path).count([x or "" for x in texts]), dtype="int64")

    return count(text)


def fill(amount: float, weights: list[float], room: list[float]) -> list[float]:
    """Split ``amount`` by ``weights`` under the limits in ``room``; what one cannot take, the others share."""
    given, free = [0.0] * len(room), [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while free and amount > 1e-9:
        total = sum(weights[i] for i in free)
        full = [i for i in free if amount * weights[i] / total >= room[i]]
        for i in full or free:
            given[i] = room[i] if full else amount * weights[i] / total
        if not full:
            break
        amount -= sum(room[i] for i in full)
        free = [i for i in free if i not in full]
    return given


def leaf_budgets(room: dict[tuple, float], weights: dict[tuple, float], total: float,
                 smoothing: float = 0.5) -> dict[tuple, float]:
    """Tokens for each leaf, a path of names from the root.

    ``weights`` may name any path; one it does not name weighs its tokens to
    the power ``smoothing``, so small branches get more than their share.
    """
    budgets = {(): min(total, sum(room.values()))}
    for depth in range(1, max(map(len, room), default=0) + 1):
        below: dict[tuple, float] = {}
        for leaf, tokens in sorted(room.items()):
            below[leaf[:depth]] = below.get(leaf[:depth], 0) + tokens
        lower = {}
        for parent, amount in budgets.items():
            children = [x for x in below if x[:-1] == parent]
            shares = [weights.get(x, below[x] ** smoothing) for x in children]
            lower |= dict(zip(children, fill(amount, shares, [below[x] for x in children])))
        budgets = lower
    return budgets


def mix(docs: DataFrame, levels: list[str], tokens: str, weights: dict[tuple, float] | None = None,
        budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Add ``copies``, how often each row of ``docs(doc_id, *levels, tokens)`` enters the mix, 0 included.

    The budget is ``budget_share`` of all tokens.  A null level is a branch
    with an empty name; rows without tokens cost nothing and enter once per
    whole epoch.  A leaf never exceeds its budget.  Only leaf totals, at most
    ``MOST_LEAVES``, reach the driver; prefix sums run over ``SLICES`` slices of
    a leaf's order, so a leaf with most of the rows is no task of its own.
    """
    spark, names = docs.sparkSession, [f"level{i}" for i in range(len(levels))]
    rows = docs.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels)})
    leaves = rows.groupBy(names).agg(F.sum(tokens).alias("size")).limit(MOST_LEAVES + 1).collect()
    if len(leaves) > MOST_LEAVES:
        raise ValueError(f"more than {MOST_LEAVES} leaves; mix by coarser levels")
    sizes = {tuple(r[:-1]): float(r["size"] or 0) for r in leaves}
    budgets = leaf_budgets({k: v * max_epochs for k, v in sizes.items()}, weights or {},
                           budget_share * sum(sizes.values()))
    budgets.pop((), None)  # an empty table has no leaves
    plan = [(*leaf, min(max_epochs, int((amount + 0.5) // sizes[leaf])) if sizes[leaf] else 1, amount)
            for leaf, amount in budgets.items()]
    plan = [(*p[:-1], int(p[-1] + 0.5 - p[-2] * sizes[p[:-2]])) for p in plan]
    kinds = ", ".join(f"{n} string" for n in names) + ", epochs int, rest long"
    place = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    placed = rows.join(F.broadcast(spark.createDataFrame(plan, kinds)), names).withColumns(
        {"place": place, "slice": F.pmod(F.shiftright(place, 52), F.lit(SLICES)).cast("int")})
    order = Window.partitionBy(names).orderBy("slice")
    totals = placed.groupBy(*names, "slice", "rest").agg(F.sum(tokens).alias("size"))
    cut = (totals.withColumn("upto", F.sum("size").over(order)).where("upto > rest").groupBy(names)
           .agg(F.min(F.struct("slice", (F.col("upto") - F.col("size")).alias("before"))).alias("cut")))
    cuts = materialize(cut.select(*names, "cut.slice", "cut.before").withColumnRenamed("slice", "last"))
    judged = placed.join(F.broadcast(cuts), names, "left")
    whole = judged.where("last is null or slice <> last").withColumn(
        "extra", F.when(F.coalesce(F.col("slice") < F.col("last"), F.lit(True)), 1).otherwise(0))
    edge = judged.where("slice = last").withColumn("extra", F.when(F.col("before") + F.sum(tokens).over(
        Window.partitionBy(names).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        <= F.col("rest"), 1).otherwise(0))
    copies = F.least(F.col("epochs") + F.col("extra"), F.lit(max_epochs)).alias("copies")
    return reduce(DataFrame.union, [x.select(*docs.columns, copies) for x in (whole, edge)])
