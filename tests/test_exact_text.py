"""Odd ids, prices and paths, made up for these tests, survive every text format or fail the job."""

from __future__ import annotations

import os

import pytest

from tests.conftest import tables
from weekcast.functions.prices import parse_price
from weekcast.plans import results
from weekcast.sources.csv_text import read_header_csv, write_header_csv

IDS = [" lead", "trail ", "", None, "a,b", 'q"uote', '"', "00012", "nan", "\\"]


def test_ids_survive_header_csv(spark, scratch_dir):
    df = spark.createDataFrame([(x, i) for i, x in enumerate(IDS)], "id string, n bigint")
    write_header_csv(df, f"{scratch_dir}/t", ["n", "id"])
    back = read_header_csv(spark, f"{scratch_dir}/t", [("id", "string"), ("n", "bigint")])
    assert [r.id for r in back.orderBy("n").collect()] == IDS


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "1e", "", "--1"])
def test_prices_that_are_no_decimal_number_fail(spark, text):
    with pytest.raises(Exception, match="invalid price"):
        spark.createDataFrame([(text,)], "p string").select(parse_price("p")).collect()


def test_streams_read_table_folders_by_uri_and_resume(spark, scratch_dir):
    for name in ("goodsale", "goodsdaily"):
        table = spark.read.parquet(os.path.join(tables("sf0.001"), f"{name}.parquet"))
        table.repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    uri, rows = f"file://{scratch_dir}", spark.read.parquet(f"{scratch_dir}/goodsale.parquet").count()
    assert results.stream_stage_sales(spark, uri).count() == rows
    assert results.stream_stage_sales(spark, uri).count() == rows
    for stream, batch in ((results.stream_weekly_sales, results.weekly_sales),
                          (results.stream_weekly_traffic, results.weekly_traffic)):
        assert stream(spark, uri).count() == batch(spark, uri).count() > 0


def test_feature_table_has_the_path_ranks(spark):
    wide = {(r.frame, r.sku_id): r for r in results.feature_table_result(spark, tables("sf0.001")).collect()}
    ranks = results.group_rank(spark, tables("sf0.001")).collect()
    assert len(ranks) == 8 * len(wide)
    assert all(wide[r.frame, r.sku_id][f"path_rank_{r.win}"] == r.path_rank for r in ranks)


def test_single_reader_results_start_no_job_of_their_own(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy", "plans only")
    for result in (results.recency_score, results.trailing_mean, results.cumulative_windows, results.click_lags):
        result(spark, tables("sf0.001"))
    spark.sparkContext.setJobGroup("rest", "other tests")
    assert len(tracker.getJobIdsForGroup("lazy")) <= 4 * 5  # one job for the schema of each table
