"""The enriched spine: one row per SKU to forecast, with everything known about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import Preset
from weekcast.functions.text import category_path


def enrich_spine(spine: DataFrame, sales_summary: DataFrame, catalog: DataFrame,
                 goods_summary: DataFrame | None, preset: Preset) -> DataFrame:
    """Left-join every input onto the spine: sales and catalogue on ``sku_id``, goods traffic on ``goods_id``.

    The weekly pivots are zero-filled before the join, so a SKU that sold at
    any time has zeros in quiet weeks while a SKU that never sold has NULLs.
    ``goods_id`` comes from the catalogue: a SKU whose goods has no catalogue
    row gets no goods, hence no traffic, launch date or goods peers.  The
    category path is built after the join, so such a SKU has the all-``nan``
    path.  ``goods_summary`` (weekly traffic and/or ``open_date`` per goods)
    is one aggregate of the traffic rows; when it has ``open_date`` the
    product age at each frame's as-of date is added.
    """
    out = (spine.select("sku_id")
           .join(sales_summary, "sku_id", "left")
           .join(catalog, "sku_id", "left")
           .withColumn("category_path", category_path()))
    if goods_summary is not None:
        out = out.join(goods_summary, "goods_id", "left")
    if goods_summary is not None and "open_date" in goods_summary.columns:
        ages = [F.datediff(F.lit(spec.as_of), "open_date").alias(f"onsale_{spec.name}") for spec in preset.frames]
    else:
        ages = [F.lit(None).cast("int").alias(f"onsale_{spec.name}") for spec in preset.frames]
    return out.select("*", *ages)
