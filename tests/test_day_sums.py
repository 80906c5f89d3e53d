"""Sums kept up to date day by day equal a full rebuild, whatever arrives in whatever order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.operators.panel import weekly_sales
from weekcast.plans import jobs, planning
from weekcast.plans import results as R
from weekcast.sources import day_sums

KEYS, MEASURES = ["sku_id"], ["goods_num"]


def test_every_update_equals_a_rebuild(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "sums")
    sales = planning._sales(spark, tables("odd"))
    day = F.dayofmonth("data_date")
    # The arrivals, the correction and the missing values are made up for the test.
    corrected = sales.withColumn("goods_num", F.when(day == 5, None).when(day == 6, F.col("goods_num") + 1).otherwise(F.col("goods_num")))
    undated = corrected.limit(3).withColumn("data_date", F.lit(None).cast("date"))
    states = [sales.limit(0), sales.where(day > 20), sales.where((day > 20) | (day < 9)), sales, sales.union(sales.where(day == 3)),
              corrected, corrected.union(undated), corrected.where(day != 7)]
    for number, state in enumerate(states):
        assert day_sums.update(state, folder, KEYS, MEASURES) > 0 or number == 0
        assert day_sums.update(state.orderBy(F.rand(1)), folder, KEYS, MEASURES) == 0
        want = state.groupBy("data_date", "sku_id").agg(F.coalesce(F.sum("goods_num"), F.lit(0)), F.count("*"))
        assert_same_rows(day_sums.read(spark, folder, KEYS, MEASURES).collect(), want.collect())
        if number in (3, 6):
            assert day_sums.compact(spark, folder, KEYS, MEASURES) and len(day_sums._log(spark, folder)) == 1
            assert not day_sums.compact(spark, folder, KEYS, MEASURES)
            assert_same_rows(day_sums.read(spark, folder, KEYS, MEASURES).collect(), want.collect())


def test_only_changed_days_are_added(spark, scratch_dir):
    sales = planning._sales(spark, tables("sf0.001"))
    late = sales.where("data_date = '2018-01-10'").limit(2)
    jobs.refresh_weekly_sales(sales, scratch_dir, STANDARD)
    got = jobs.refresh_weekly_sales(sales.union(late), scratch_dir, STANDARD)
    assert_same_rows(got.collect(), weekly_sales(sales.union(late)).collect())
    last = spark.read.parquet(f"{scratch_dir}/{day_sums._log(spark, scratch_dir)[-1].part}")
    assert 1 <= last.count() <= 2 and last.agg(F.sum("record_count")).first()[0] == 2


def test_whole_table(spark):
    for _ in range(2):
        assert_same_rows(planning.refreshed_weekly_sales(spark, tables("sf0.01")).collect(), R.weekly_sales(spark, tables("sf0.01")).collect())
