"""Sums per day and key that are kept up to date as the days of a fact table change.

The store is a list of parts, each a table of sums that add up: a key's value on a day
is the sum of its rows in all parts.  An update compares the days of the fact
table with those in the store, and appends what the changed days gain or lose.
So days may arrive in any order, be sent again, be corrected or disappear, and
the sums always equal those of a full rebuild.  :func:`compact` adds the parts up
into one, after which readers no longer open the earlier ones.

Parts are listed in a small log, written after the part itself: an update that
fails leaves nothing that readers see, and can be repeated.  One writer at a
time; any number of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import materialize
from weekcast.sources.tables import exists

DAY, ROWS, DIGEST = "data_date", "record_count", "digest"
LOG_SCHEMA = "number int, whole boolean, part string"


def _sum(measure: str) -> Column:
    return F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(measure)


def _added_up(parts: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per day and key; keys without records left are gone."""
    return parts.groupBy(DAY, *keys).agg(*[_sum(m) for m in (*measures, ROWS)], F.sum(DIGEST).alias(DIGEST)).where(
        f"{ROWS} <> 0")


def _log(spark: SparkSession, folder: str) -> list:
    """Parts in use, oldest first: the last whole one and those after it."""
    if not exists(spark, f"{folder}/log"):
        return []
    entries = sorted(spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log").collect(), key=lambda r: r.number)
    first = max((i for i, r in enumerate(entries) if r.whole), default=0)
    return entries[first:]


def _append(sums: DataFrame, folder: str, number: int, whole: bool) -> None:
    """Write a part, its days side by side so that readers of few days skip the rest, then list it."""
    spark, part = sums.sparkSession, f"part-{uuid.uuid4().hex}"
    sums.repartitionByRange(DAY, F.xxhash64(*sums.columns)).sortWithinPartitions(DAY).write.parquet(f"{folder}/{part}")
    spark.createDataFrame([(number, whole, part)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def _parts(spark: SparkSession, folder: str, used: list) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{r.part}" for r in used])


def update(facts: DataFrame, folder: str, keys: Sequence[str], measures: Sequence[str]) -> int:
    """Bring the store in ``folder`` up to date with ``facts(data_date, keys, measures)``; returns how many days changed.

    Days are compared by a sum of row hashes, so the order of rows plays no part.  Only rows
    of changed days are grouped by key.  ``folder`` is created by the first
    update; later ones take the same keys and measures.
    """
    spark = facts.sparkSession
    hashed = F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in (*keys, *measures)]).cast("decimal(38,0)")
    rows = facts.select(DAY, *keys, *measures, F.lit(1).cast("bigint").alias(ROWS), hashed.alias(DIGEST))
    used = _log(spark, folder)
    if not used:
        changed, delta = rows.select(DAY).distinct().count(), _added_up(rows, keys, measures)
    else:
        stored = _parts(spark, folder, used)

        def per_day(df: DataFrame, sign: int) -> DataFrame:
            return df.groupBy(DAY).agg(*[(sign * F.sum(c)).alias(c) for c in (ROWS, DIGEST)])
        days = materialize(per_day(rows, 1).union(per_day(stored, -1)).groupBy(DAY).agg(
            F.sum(ROWS).alias("more"), F.sum(DIGEST).alias("other")).where("more <> 0 or other <> 0").select(
            F.col(DAY).alias("day")))
        changed, first, last, undated = days.agg(F.count(F.lit(1)), F.min("day"), F.max("day"),
                                                 F.count_if(F.col("day").isNull())).first()
        if not changed:
            return 0
        span = F.col(DAY).between(F.lit(first), F.lit(last))
        span = span | F.col(DAY).isNull() if undated else span

        def of_changed(df: DataFrame) -> DataFrame:
            return df.where(span).join(F.broadcast(days), F.col(DAY).eqNullSafe(F.col("day")), "left_semi")
        negative = [(-F.col(c)).alias(c) for c in (*measures, ROWS, DIGEST)]
        lost = of_changed(stored).select(DAY, *keys, *negative)
        both = of_changed(rows).union(lost).groupBy(DAY, *keys).agg(
            *[_sum(m) for m in (*measures, ROWS)], F.sum(DIGEST).alias(DIGEST))
        delta = both.where(" or ".join(f"{c} <> 0" for c in (*measures, ROWS, DIGEST)))
    _append(delta, folder, used[-1].number + 1 if used else 0, whole=not used)
    return changed


def compact(spark: SparkSession, folder: str, keys: Sequence[str], measures: Sequence[str], most_parts: int = 1) -> bool:
    """Add all parts up into a new one if more than ``most_parts`` are in use.

    Earlier parts stay for readers that have begun; delete them when no reader needs them.
    """
    used = _log(spark, folder)
    if len(used) <= most_parts:
        return False
    _append(_added_up(_parts(spark, folder, used), keys, measures), folder, used[-1].number + 1, whole=True)
    return True


def read(spark: SparkSession, folder: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of ``measures`` and ``record_count`` per day and key, as of the last update."""
    return _added_up(_parts(spark, folder, _log(spark, folder)), keys, measures).drop(DIGEST)
