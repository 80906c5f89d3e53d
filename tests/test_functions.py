"""Column functions: week bucket, day parsing, prices, category path, ratios."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from weekcast.config import STANDARD
from weekcast.functions.dates import parse_day, week_of
from weekcast.functions.prices import parse_price
from weekcast.functions.ratios import safe_ratio
from weekcast.functions.text import category_path
from weekcast.operators.quality import sales_quality


def test_week_bucket_floors_around_the_anchor(spark):
    days = ["20180317", "20180316", "20180310", "20180309", "20171202", "20171201"]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    got = [r.w for r in df.select(week_of(parse_day("d"), STANDARD.anchor).alias("w")).collect()]
    assert got == [-1, 0, 0, 1, 14, 15]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_day_text_fails_in_any_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("20180230",)], "d string")
        with pytest.raises(Exception, match="20180230"):
            df.select(parse_day("d")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_prices_drop_commas(spark):
    df = spark.createDataFrame([("59.90",), ("1,299.50",), ("800",), ("1,234,567.00",), (None,)], "p string")
    got = [r.v for r in df.select(parse_price("p").alias("v")).collect()]
    assert got == [59.9, 1299.5, 800.0, 1234567.0, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_price_text_that_is_no_number_fails(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("x",)], "p string")
        with pytest.raises(Exception, match="invalid price"):
            df.select(parse_price("p")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_each_text_is_parsed_once(spark):
    df = spark.createDataFrame([("1", "20180301")], "p string, d string")
    plan = df.select(parse_price("p").alias("price"), parse_day("d").alias("day"))._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") == 1 and plan.count("concat_ws") == 1


@pytest.mark.parametrize("text", ["1e5", "0x1p3", "1E5", "NaN", "12d", "1.2.3", "1 2", ""])
def test_prices_are_plain_decimals_only(spark, text):
    with pytest.raises(Exception, match="invalid price"):
        spark.createDataFrame([(text,)], "p string").select(parse_price("p")).collect()


def test_category_path_writes_nan_and_never_merges(spark):
    rows = [(64, 5004, 21622, None, None), (None, None, None, None, None), (1, 2, None, 3, None), (1, 2, 3, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"cat_level{i}_id bigint" for i in range(1, 6)))
    got = [r.p for r in df.select(category_path().alias("p")).collect()]
    assert got == ["64_5004_21622_nan_nan", "nan_nan_nan_nan_nan", "1_2_nan_3_nan", "1_2_3_nan_nan"]


def test_safe_ratio_is_null_for_zero_or_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 2.0), (3.0, None), (3.0, 2.0)], "a double, b double")
    got = [r.r for r in df.select(safe_ratio("a", "b").alias("r")).collect()]
    assert got == [None, None, None, None, 1.5]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert df.select(safe_ratio(F.col("a"), F.col("b"))).count() == 5
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_week_bucket_of_dates_after_anchor_are_negative(spark):
    df = spark.createDataFrame([(dt.date(2018, 3, 19),), (dt.date(2018, 3, 24),)], "d date")
    got = [r.w for r in df.select(week_of("d", STANDARD.anchor).alias("w")).collect()]
    assert got == [-1, -2]


def test_quality_report_fails_on_a_bad_list_price_beside_a_missing_paid_price(spark):
    # Made-up sale with a deliberately broken list price.
    sales = table(spark, "goodsale", [("20180301", "g", "s", 1, None, "12x")])
    with pytest.raises(Exception, match="invalid price"):
        sales_quality(sales, table(spark, "goods_sku_relation", []), STANDARD.anchor).collect()
