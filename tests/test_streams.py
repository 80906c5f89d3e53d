"""Streaming jobs: arrivals in several files, a stop and a restart, late rows after the restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.operators.staging import stage_sales
from weekcast.plans import results as R
from weekcast.streaming import jobs as streams


def _arrivals(spark, data_dir, name, folder, parts):
    """Split a test table into files that arrive one after another; the split is made up for the test."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).withColumn("_i", F.monotonically_increasing_id())
    buckets = df.withColumn("_b", F.col("_i") % parts)
    paths = []
    for b in range(parts):
        p = os.path.join(folder, f"batch{b}")
        buckets.where(F.col("_b") == b).drop("_i", "_b").write.parquet(p)
        paths.append(p)
    return paths


def _move_in(src, dest_dir, k):
    for f in sorted(os.listdir(src)):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dest_dir, f"arrival{k}-{f}"))


def test_weekly_sales_stream_resumes_without_loss_or_double_count(spark, scratch_dir):
    d = tables("odd")
    parts = _arrivals(spark, d, "goodsale", os.path.join(scratch_dir, "parts"), 3)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _move_in(parts[0], inbox, 0)
    _move_in(parts[1], inbox, 1)
    streams.stream_weekly_sales(spark, inbox, out, ckpt, STANDARD.anchor)
    _move_in(parts[2], inbox, 2)
    got = streams.stream_weekly_sales(spark, inbox, out, ckpt, STANDARD.anchor)
    assert_same_rows(got.collect(), R.weekly_sales(spark, d).collect())


def test_weekly_traffic_stream_equals_batch(spark, scratch_dir):
    d = tables("odd")
    parts = _arrivals(spark, d, "goodsdaily", os.path.join(scratch_dir, "parts"), 2)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _move_in(parts[1], inbox, 0)
    streams.stream_weekly_traffic(spark, inbox, out, ckpt, STANDARD.anchor)
    _move_in(parts[0], inbox, 1)
    got = streams.stream_weekly_traffic(spark, inbox, out, ckpt, STANDARD.anchor)
    assert_same_rows(got.collect(), R.weekly_traffic(spark, d).collect())


def test_totals_need_only_the_log_since_the_last_copy_of_all_keys(spark, scratch_dir):
    d = tables("odd")
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    os.makedirs(inbox)
    for k, part in enumerate(_arrivals(spark, d, "goodsale", os.path.join(scratch_dir, "parts"), 6)):
        _move_in(part, inbox, k)
    files = len(os.listdir(inbox))
    staged = stage_sales(streams.read_stream(spark, inbox, "goodsale", max_files_per_trigger=-(-files // 6)), STANDARD.anchor)
    keys = ["sku_id", "own_week"]
    streams.stream_weekly_totals(staged, keys, ["goods_num"], out, os.path.join(scratch_dir, "ckpt"), batches_per_copy=2)
    copies = sorted(os.listdir(os.path.join(out, "all_keys=1")))
    assert copies[:2] == ["batch_id=2", "batch_id=4"]
    want = R.weekly_sales(spark, d).collect()
    assert_same_rows(streams.current_totals(spark, out, keys, ["goods_num"]).collect(), want)
    read = streams._log(spark, out).agg(F.min("batch_id")).first()[0]
    assert read == int(copies[-1].split("=")[1])


def test_stage_stream_lands_every_row_once(spark, scratch_dir):
    d = tables("odd")
    parts = _arrivals(spark, d, "goodsale", os.path.join(scratch_dir, "parts"), 2)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _move_in(parts[0], inbox, 0)
    streams.stream_stage_sales(spark, inbox, out, ckpt, STANDARD.anchor)
    streams.stream_stage_sales(spark, inbox, out, ckpt, STANDARD.anchor)
    _move_in(parts[1], inbox, 1)
    got = streams.stream_stage_sales(spark, inbox, out, ckpt, STANDARD.anchor)
    assert_same_rows(got.collect(), R.stage_sales_result(spark, d).collect())


def test_stream_from_table_file(spark):
    d = tables("sf0.001")
    assert_same_rows(R.stream_weekly_sales(spark, d).collect(), R.weekly_sales(spark, d).collect())
