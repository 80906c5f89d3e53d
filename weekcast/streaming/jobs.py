"""Streaming jobs over arriving sale and traffic rows.

* :func:`stream_stage_sales` appends staged rows through the file sink, whose
  commit log makes every micro-batch land exactly once, across restarts.
* :func:`stream_weekly_totals` keeps running sums per key in the state store
  (no watermark: a late row of any week still updates its week) and emits
  the changed keys of each micro-batch in update mode.  ``foreachBatch``
  writes them into one folder per batch id, overwriting that folder on a
  replay, so a restart after a failure neither loses nor double counts.
  Every :data:`BATCHES_PER_COPY` batches the folder holds the totals of all
  keys, not only the changed ones.  The current totals are the newest row per
  key since then (:func:`current_totals`), so reading them costs the same after any
  number of batches, and older folders may be deleted.

Progress lives in the checkpoint folder the caller gives; on a cluster that
is a shared folder.  For large key counts use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekcast.operators.staging import STAGED_SALES_COLUMNS, TRAFFIC_MEASURES, stage_all_daily, stage_sales
from weekcast.sources.tables import TABLE_SCHEMAS, stream_source_options, typed

BATCH_ID = "batch_id"
# Partition column of the upsert log: whether a batch's folder holds all keys.
ALL_KEYS = "all_keys"
BATCHES_PER_COPY = 50


def _schema(name: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in TABLE_SCHEMAS[name]))


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving rows of raw table ``name``: parquet files appearing under ``source``."""
    folder, opts = stream_source_options(spark, source)
    reader = spark.readStream.schema(_schema(name)).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed(reader.parquet(folder), name)


def stream_stage_sales(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       anchor: dt.date, available_now: bool = True) -> DataFrame:
    """Stage arriving sale rows into ``out_path``; returns the staged table once caught up.

    Invalid day text fails the stream.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    staged = stage_sales(read_stream(spark, source, "goodsale"), anchor)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(out_path)
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(out_path).select(*[F.col(c).cast(t).alias(c) for c, t in STAGED_SALES_COLUMNS])


def _newest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the largest ``order`` of every key, without that column; NULL counts as a key."""
    values = [c for c in rows.columns if c not in (*keys, order)]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("r")).select(*keys, "r.*")


def _log(spark: SparkSession, out_path: str, before: int | None = None) -> DataFrame:
    """Rows of the upsert log since its last copy of all keys; of the batches ``before`` one only, if given."""
    log = spark.read.parquet(out_path)
    if before is not None:
        log = log.where(F.col(BATCH_ID) < before)
    # Partition columns alone: no column of the files is read.
    start = log.where(F.col(ALL_KEYS) == 1).agg(F.max(BATCH_ID)).first()[0]
    return (log if start is None else log.where(F.col(BATCH_ID) >= start)).drop(ALL_KEYS)


def _upsert_log(out_path: str, keys: Sequence[str], batches_per_copy: int):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id > 0 and batch_id % batches_per_copy == 0
        if whole:
            changed = batch.withColumn(BATCH_ID, F.lit(batch_id))
            batch = _newest(_log(batch.sparkSession, out_path, batch_id).unionByName(changed), keys, BATCH_ID)
        batch.write.mode("overwrite").parquet(f"{out_path}/{ALL_KEYS}={int(whole)}/{BATCH_ID}={batch_id}")
    return write_batch


def stream_weekly_totals(updates: DataFrame, keys: Sequence[str], measures: Sequence[str],
                         out_path: str, checkpoint: str, available_now: bool = True,
                         batches_per_copy: int = BATCHES_PER_COPY):
    """Running sums of ``measures`` and a row count per ``keys``, emitted into an upsert log."""
    aggs = [F.sum(m).alias(m) for m in measures] + [F.count(F.lit(1)).alias("record_count")]
    totals = updates.groupBy(*keys).agg(*aggs)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_log(out_path, keys, batches_per_copy)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_totals(spark: SparkSession, out_path: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The newest emitted row of every key; a NULL sum (all inputs NULL) reads as 0."""
    return _newest(_log(spark, out_path), keys, BATCH_ID).select(
        *keys, *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures], "record_count")


def stream_weekly_sales(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        anchor: dt.date, available_now: bool = True) -> DataFrame:
    """Units and record count per ``(sku_id, own_week)``, kept current as sale rows arrive."""
    staged = stage_sales(read_stream(spark, source, "goodsale"), anchor)
    stream_weekly_totals(staged, ["sku_id", "own_week"], ["goods_num"], out_path, checkpoint, available_now)
    cur = current_totals(spark, out_path, ["sku_id", "own_week"], ["goods_num"])
    return cur.select("sku_id", F.col("own_week").cast("int").alias("own_week"),
                      F.col("goods_num").alias("units"), "record_count")


def stream_weekly_traffic(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          anchor: dt.date, available_now: bool = True) -> DataFrame:
    """Traffic sums per ``(goods_id, own_week)``, kept current as traffic rows arrive."""
    staged = stage_all_daily(read_stream(spark, source, "goodsdaily"), anchor)
    stream_weekly_totals(staged, ["goods_id", "own_week"], list(TRAFFIC_MEASURES), out_path, checkpoint,
                         available_now)
    cur = current_totals(spark, out_path, ["goods_id", "own_week"], list(TRAFFIC_MEASURES))
    return cur.select("goods_id", F.col("own_week").cast("int").alias("own_week"), *TRAFFIC_MEASURES)
