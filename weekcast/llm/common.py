"""Helpers shared by the text operators: table reads, bounded batches, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.joins import MEMBERS_PER_TASK, salted_join
from weekcast.session import materialize

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def bounded_batches(batches: Iterator[pa.RecordBatch], column: str,
                    max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that ``column`` holds about ``max_bytes`` per slice (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def without_ids(docs: DataFrame, ids: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows without an id stay.

    Up to ``broadcast_rows`` ids are broadcast, so that texts stay where they
    are; more take a shuffle join.
    """
    ids = materialize(ids.select("doc_id").where("doc_id is not null").distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, "doc_id", "left_anti").select(
        docs.columns)


def with_ids(docs: DataFrame, ids: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, where null counts as an id; else as :func:`without_ids`."""
    wanted = materialize(ids.select(F.col("doc_id").alias("wanted")).distinct())
    return docs.join(F.broadcast(wanted) if wanted.count() <= broadcast_rows else wanted,
                     F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")


def _spread_join(members: DataFrame, summary: DataFrame, key: str, rows: int, members_per_task: int) -> DataFrame:
    """Join ``summary(key, ..., n)`` with its ``n`` members per key; no task gets many more than ``members_per_task`` of one key.

    ``rows`` bounds the members of any key, so that few rows take a plain join.
    """
    if rows <= members_per_task:
        return members.join(summary.drop("n"), key)
    return salted_join(members, summary, [key], "n", "inner", members_per_task)


def connected_components(links: DataFrame, members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """Group the nodes of ``links(a, b)`` into components: one row ``(node, root)`` per linked node.

    ``root`` is the smallest node of the component.  Alternates two steps until
    nothing changes: every node's larger neighbours, then its smaller ones,
    are re-linked to the smallest node it knows.  Each step is an aggregate
    and a join on the edge list.  Edges of a node that has more than
    ``members_per_task`` of them are dealt to several tasks, so no large component
    meets in one task, and the number of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _signature(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
        outer = _spread_join(both, nearest, "u", state[0], members_per_task).where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        outer = outer.distinct()
        nearest = outer.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
        inner = _spread_join(outer, nearest, "u", state[0], members_per_task).where("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(inner.union(nearest.select("u", "m")).distinct())
        previous, state = state, _signature(edges)
        if state == previous:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def with_first(rooted: DataFrame, roots: DataFrame, members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """Add ``first``, the smallest value of ``smallest`` in each component, to ``rooted(root, smallest, ...)``.

    ``roots`` are the components of :func:`connected_components`; nodes without
    links are their own root, so no root has more members than ``roots`` has rows, and one.
    """
    first = rooted.groupBy("root").agg(F.min("smallest").alias("first"), F.count(F.lit(1)).alias("n"))
    return _spread_join(rooted, first, "root", roots.count(), members_per_task)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
