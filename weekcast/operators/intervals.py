"""Ranges around forecasts, from how far past forecasts were off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forecasts below the first limit, from one limit to the next, and above are judged apart.
SIZE_LIMITS = (1, 10)
LEAVE_OUT = 5


def _sized(forecasts: DataFrame) -> DataFrame:
    size = sum((F.col("forecast") >= limit).cast("int") for limit in SIZE_LIMITS)
    return forecasts.withColumn("size", size).withColumn("scale", F.abs("forecast") + 1)


def error_quantiles(past: DataFrame, low: float = 0.1, high: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """``week, size, a, b``: quantiles of ``(sold - forecast) / (|forecast| + 1)`` for forecasts of one week and size.

    ``past`` has ``week``, ``forecast`` and ``sold``.  The quantiles come from a
    mergeable sketch, so no group of errors meets in one task.
    """
    error = (F.col("sold") - F.col("forecast")) / F.col("scale")
    return _sized(past).groupBy("week", "size").agg(F.percentile_approx(error, [low, high], accuracy).alias("q")).select(
        "week", "size", F.get("q", F.lit(0)).alias("a"), F.get("q", F.lit(1)).alias("b"))


def with_ranges(forecasts: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Add ``lower`` and ``upper``; NULL for a week and size without past errors.

    ``quantiles`` has one row per week and size, so it is broadcast.
    """
    return _sized(forecasts).join(F.broadcast(quantiles), ["week", "size"], "left").select(
        *forecasts.columns, (F.col("forecast") + F.col("a") * F.col("scale")).alias("lower"),
        (F.col("forecast") + F.col("b") * F.col("scale")).alias("upper"))


def coverage_of(past: DataFrame) -> DataFrame:
    """``week, skus, inside``: SKUs left out of the calibration, and how many of them sold within their range.

    One SKU in ``LEAVE_OUT`` is left out, chosen by a hash of its id.
    """
    left_out = F.pmod(F.xxhash64("sku_id"), F.lit(LEAVE_OUT)) == 0
    judged = with_ranges(past.where(left_out), error_quantiles(past.where(~left_out)))
    inside = F.col("sold").between(F.col("lower"), F.col("upper"))
    return judged.groupBy("week").agg(F.count(F.lit(1)).alias("skus"), F.count(F.when(inside, 1)).alias("inside"))
