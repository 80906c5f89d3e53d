"""Typed reads of the shop's raw tables, binding every column by name.

Columns are selected by name and cast to the declared type, so files whose
columns come in another order, or carry extra columns, read the same.  For
tables whose row order carries meaning (daily traffic: the first stored row
of a goods is the current one) :func:`read_table` can add ``storage_order``,
a sortable struct that reproduces the stored order of rows: the file path
and the row index within the parquet file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.sources.csv_text import read_header_csv

# Declared column types of each raw table, in their stored order.
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "goodsale": [("data_date", "string"), ("goods_id", "string"), ("sku_id", "string"),
                 ("goods_num", "bigint"), ("goods_price", "string"), ("orginal_shop_price", "string")],
    "goodsdaily": [("data_date", "string"), ("goods_id", "string"), ("goods_click", "bigint"),
                   ("cart_click", "bigint"), ("favorites_click", "bigint"), ("sales_uv", "bigint"),
                   ("onsale_days", "int")],
    "goods_sku_relation": [("sku_id", "string"), ("goods_id", "string")],
    "goodsinfo": [("goods_id", "string"), ("cat_level1_id", "bigint"), ("cat_level2_id", "bigint"),
                  ("cat_level3_id", "bigint"), ("cat_level4_id", "bigint"), ("cat_level5_id", "bigint"),
                  ("brand_id", "bigint"), ("goods_season", "int")],
    "target_skus": [("sku_id", "string")],
}

STORAGE_ORDER = "storage_order"


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def typed(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` by name, cast to their types."""
    cols = [F.col(c).cast(t).alias(c) for c, t in TABLE_SCHEMAS[name]]
    extra = [STORAGE_ORDER] if STORAGE_ORDER in df.columns else []
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str, keep_order: bool = False,
               file_format: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared types.

    ``file_format`` is ``parquet``, or ``csv`` for exports with a header line.
    ``keep_order`` adds the ``storage_order`` column (file path, row index),
    captured at the scan, before any shuffle can reorder rows.
    """
    if file_format == "csv":
        return read_header_csv(spark, table_path(data_dir, name, "csv"), TABLE_SCHEMAS[name], keep_order)
    df = spark.read.parquet(table_path(data_dir, name))
    if keep_order:
        df = df.withColumn(STORAGE_ORDER, F.struct(F.col("_metadata.file_path").alias("file"),
                                                   F.col("_metadata.row_index").alias("row")))
    return typed(df, name)


def _store(spark: SparkSession, path: str) -> tuple:
    """The store that Spark reads ``path`` from, and the path as that store takes it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    location = jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(conf), location


def exists(spark: SparkSession, path: str) -> bool:
    store, location = _store(spark, path)
    return store.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the store that Spark reads it from."""
    store, location = _store(spark, path)
    return store.getFileStatus(location).isDirectory()


def stream_source_options(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options that make a file-stream source watch ``path``.

    A file-stream source needs a folder; a single table file is watched
    through its folder with a glob filter on its name.
    """
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, base = os.path.split(path)
        return folder, {"pathGlobFilter": base}
    return path, {}
