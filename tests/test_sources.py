"""Sources and sinks: CSV round trip, staged tables, the delivered forecast file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.compare import assert_same_rows
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.operators.staging import stage_sales
from weekcast.plans import results as R
from weekcast.sources.tables import read_table


def test_csv_scan_round_trip_keeps_rows_and_order(spark):
    d = tables("odd")
    back = R.csv_scan(spark, d)
    raw = spark.read.parquet(os.path.join(d, "goodsdaily.parquet"))
    assert back.schema.simpleString() == read_table(spark, d, "goodsdaily").schema.simpleString()
    got, want = back.collect(), raw.collect()
    assert_same_rows(got, want)
    per_goods_got, per_goods_want = {}, {}
    for r in got:
        per_goods_got.setdefault(r.goods_id, []).append(tuple(r))
    for r in want:
        per_goods_want.setdefault(r.goods_id, []).append(tuple(r))
    assert per_goods_got == per_goods_want


def test_csv_reads_columns_by_name(spark, scratch_dir):
    from weekcast.sources.csv_text import read_header_csv
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "w") as fh:
        fh.write("b,a\n2,x\n,y\n")
    got = read_header_csv(spark, path, [("a", "string"), ("b", "bigint")]).collect()
    assert sorted(tuple(r) for r in got) == [("x", 2), ("y", None)]


def test_stage_roundtrip_keeps_types_and_rows(spark):
    d = tables("odd")
    back = R.stage_roundtrip(spark, d)
    assert back.schema.simpleString() == ("struct<data_date:date,goods_id:string,sku_id:string,goods_num:bigint,"
                                          "goods_price:string,orginal_shop_price:string,own_week:int>")
    assert_same_rows(back.collect(), stage_sales(read_table(spark, d, "goodsale"), STANDARD.anchor).collect())
    assert back.where(F.col("own_week") < 0).count() > 0


def test_forecast_export_lines_parse_to_rule_forecast(spark):
    d = tables("sf0.01")
    lines = R.forecast_export(spark, d).collect()
    rule = {r.sku_id: r for r in R.rule_forecast(spark, d).collect()}
    data = [r.line for r in lines if r.line_kind == "data"]
    assert sum(r.line_kind == "header" for r in lines) == 1
    assert len(data) == read_table(spark, d, "target_skus").count() == len(rule)
    for line in data:
        fields = line.split(",")
        assert len(fields) == 6
        want = rule[fields[0]]
        for i, f in enumerate(fields[1:], start=1):
            if f == "":
                assert want[f"week{i}"] is None
            else:
                assert float(f) == pytest.approx(want[f"week{i}"], rel=1e-9)


def test_prepare_facts_manifest_and_spine_traffic(spark):
    d = tables("odd")
    manifest = R.prepare_facts(spark, d)
    sales_rows = manifest.where("staged_table = 'sales'").agg(F.sum("record_count")).first()[0]
    assert sales_rows == read_table(spark, d, "goodsale").count()
    staged = R.stage_daily(spark, d) if hasattr(R, "stage_daily") else R.stage_daily_result(spark, d)
    firsts = staged.where("row_position = 1").groupBy("goods_id").count()
    assert firsts.where("count <> 1").count() == 0


def test_invalid_date_fails_staging(spark):
    # Made-up sale row with an impossible day.
    bad = table(spark, "goodsale", [("20180230", "g", "s", 1, "1", "1")])
    with pytest.raises(Exception, match="20180230"):
        stage_sales(bad, STANDARD.anchor).collect()
