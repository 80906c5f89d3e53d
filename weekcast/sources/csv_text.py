"""Header CSV text: written with any column order, read back binding columns by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ORDER_COLUMN = "storage_order"
# Stands for a quoted empty field while parsing, which would otherwise read as NULL.
EMPTY = "\u0001"


def one_line(df: DataFrame, column: str) -> Column:
    """The column, failing the job on text with a line break."""
    value = F.col(column)
    if df.schema[column].dataType != StringType():
        return value
    broken = F.raise_error(F.concat(F.lit(f"line break in {column}: "), value))
    return F.when(value.contains("\n") | value.contains("\r"), broken).otherwise(value).alias(column)


def with_empty(value: Column) -> Column:
    """Turn the parser's mark for a quoted empty field back into empty text."""
    return F.when(value == EMPTY, F.lit("")).otherwise(value)


def write_header_csv(df: DataFrame, path: str, columns: Sequence[str], folder_by: str | None = None) -> None:
    """Write ``columns`` of ``df`` as header CSV, NULL as an empty field; a rerun replaces ``path``.

    Empty text is a quoted empty field, and spaces at either end stay.  Text
    with a line break fails the job, because readers split files at lines.
    Rows keep their partition order inside each part file.  ``folder_by`` names a column
    whose values get a subfolder each; it is not written into the files.
    """
    folders = [folder_by] if folder_by else []
    (df.select(*[one_line(df, c) for c in columns], *folders).write.mode("overwrite").partitionBy(*folders)
       .option("header", True).option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"').csv(path))


def read_header_csv(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]],
                    keep_order: bool = False) -> DataFrame:
    """Read header CSV as text, then bind each column by its header name and cast it.

    Binding by name, not position: a file whose columns come in another order
    reads the same.  ``keep_order`` adds ``storage_order`` (file, byte offset
    of the split, position in the split), which sorts rows into stored order.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("emptyValue", EMPTY).option("inferSchema", False).option("enforceSchema", False).csv(path))
    missing = [c for c, _ in schema if c not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    cols = [with_empty(F.col(f"`{c}`")).cast(t).alias(c) for c, t in schema]
    if keep_order:
        order = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row"))
        return raw.select(*cols, order.alias(ORDER_COLUMN))
    return raw.select(*cols)
