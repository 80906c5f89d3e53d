"""Small made-up inputs for hand-checked cases.

Every id and number built here is invented for the tests; none of it comes
from a real shop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weekcast.config import STANDARD
from weekcast.sources.tables import TABLE_SCHEMAS


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLE_SCHEMAS[name])


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ddl(name))


def day_text(week: int, offset: int = 0) -> str:
    """The day ``offset`` days before the last day of week ``week`` (week 0 ends at the anchor)."""
    return (STANDARD.anchor - dt.timedelta(days=7 * week + offset)).strftime("%Y%m%d")


def sales_rows(sku: str, goods: str, units_by_week: dict[int, int], price: str = "10.00") -> list[tuple]:
    return [(day_text(w), goods, sku, n, price, price) for w, n in units_by_week.items()]
