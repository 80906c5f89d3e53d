"""Joining a per-key summary back onto its members, broadcasting only when it is proven small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Upper bound, in estimated bytes, for a summary that is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _width(dtype: DataType) -> int:
    """A generous estimate of one value's size in a broadcast hash relation."""
    if isinstance(dtype, StringType):
        return 48
    if isinstance(dtype, ArrayType):
        return 16 + 100 * _width(dtype.elementType)
    if isinstance(dtype, MapType):
        return 16 + 100 * (_width(dtype.keyType) + _width(dtype.valueType))
    if isinstance(dtype, StructType):
        return sum(_width(f.dataType) for f in dtype.fields)
    return 8


def row_width(df: DataFrame) -> int:
    return 16 + sum(_width(f.dataType) for f in df.schema.fields)


# Members of one key that a task of a shuffle join may get.
MEMBERS_PER_TASK = 1_000_000


def salted_join(members: DataFrame, summary: DataFrame, keys: Sequence[str], count: str, how: str = "left",
                members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """Shuffle join of ``summary`` (one row per key) that spreads the members of a hot key over several tasks.

    ``count`` names the summary's column with the number of members per key; it
    is not part of the result.  A key with more than ``members_per_task`` of
    them is hot: its members are dealt by a hash of their other columns, and its
    summary row is repeated for every deal.  So at most one in ``members_per_task`` members
    has a row in the list of hot keys, which is broadcast.
    """
    deals = F.ceil(F.col(count) / members_per_task).cast("int")
    hot = summary.where(F.col(count) > members_per_task).select(*keys, deals.alias("_deals"))
    dealt = members.join(F.broadcast(hot), list(keys), "left").withColumn(
        "_deal", F.coalesce(F.pmod(F.xxhash64(*members.columns), F.col("_deals")).cast("int"), F.lit(0))).drop("_deals")
    repeated = summary.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.greatest(deals, F.lit(1)) - 1))).drop(count)
    return dealt.join(repeated, [*keys, "_deal"], how).drop("_deal")


def join_back(members: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left",
              max_bytes: int = DEFAULT_BROADCAST_BYTES, rows: int | None = None,
              row_bytes: int | None = None, count: str | None = None,
              members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """Join ``summary`` (one row per key) onto ``members``.

    The summary's row count is measured first; when rows times the estimated
    row width fit in ``max_bytes`` it is broadcast, so the members are not
    shuffled at all and a key holding a large share of the members cannot
    overload one task.  Beyond that bound the join is a shuffle join: a
    :func:`salted_join` if ``count`` names the summary's number of members per
    key (it is not part of the result), else a plain one, whose skewed
    partitions adaptive execution may still split.  ``rows`` is an
    upper bound on the summary's row count when one is already known, which
    saves the counting job; ``row_bytes`` replaces the schema-based width
    estimate when the caller knows it (e.g. arrays of a fixed length).
    """
    if rows is None:
        rows = summary.count()
    if rows * (row_bytes or row_width(summary)) <= max_bytes:
        return members.join(F.broadcast(summary.drop(count) if count else summary), list(keys), how)
    if count:
        return salted_join(members, summary, keys, count, how, members_per_task)
    return members.join(summary, list(keys), how)
