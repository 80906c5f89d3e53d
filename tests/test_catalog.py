"""Catalogue lookups: launch dates by stored order, product age, season factors and horizon."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.builders import table
from tests.compare import assert_same_rows, duck
from tests.conftest import tables
from weekcast.operators import catalog as cat
from weekcast.plans import results as R


def test_launch_date_uses_first_stored_row(spark, scratch_dir):
    # Made-up traffic of one goods: the first stored row has the later day.
    rows = [("20180310", "g1", 1, 1, 1, 1, 100), ("20180301", "g1", 1, 1, 1, 1, 5)]
    table(spark, "goodsdaily", rows).coalesce(1).write.parquet(os.path.join(scratch_dir, "goodsdaily.parquet"))
    table(spark, "goods_sku_relation", [("s1", "g1")]).write.parquet(os.path.join(scratch_dir, "goods_sku_relation.parquet"))
    table(spark, "goodsinfo", [("g1", 1, 2, 3, 4, 5, 6, 1)]).write.parquet(os.path.join(scratch_dir, "goodsinfo.parquet"))
    table(spark, "target_skus", [("s1",)]).write.parquet(os.path.join(scratch_dir, "target_skus.parquet"))
    launch = R.launch_date(spark, scratch_dir).collect()
    assert [(r.goods_id, r.open_date) for r in launch] == [("g1", dt.date(2017, 11, 30))]
    age = R.product_age(spark, scratch_dir).first()
    assert (age.onsale_train, age.onsale_test) == (106, 158)
    early = R.launch_date_earliest(spark, scratch_dir).first()
    assert early.open_date == dt.date(2018, 2, 24) and early.same_as_first is False


FIRST_ROW_SQL = """
WITH d AS (SELECT *, file_row_number AS pos FROM read_parquet('{path}', file_row_number = true))
SELECT goods_id, strptime(arg_min(data_date, pos), '%Y%m%d')::DATE - CAST(arg_min(onsale_days, pos) AS INTEGER) AS open_date
FROM d GROUP BY goods_id
"""

EARLIEST_SQL = """
WITH d AS (SELECT goods_id, strptime(data_date, '%Y%m%d')::DATE AS day, onsale_days FROM goodsdaily),
r AS (SELECT goods_id, arg_min(day - onsale_days, (day, -onsale_days)) AS open_date FROM d GROUP BY goods_id)
SELECT goods_id, open_date FROM r
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_launch_dates_match_duckdb(spark, scale):
    d = tables(scale)
    con = duck(d)
    expected = con.sql(FIRST_ROW_SQL.format(path=os.path.join(d, "goodsdaily.parquet"))).fetchall()
    assert_same_rows(R.launch_date(spark, d).collect(), expected)
    assert_same_rows(R.launch_date_earliest(spark, d).select("goods_id", "open_date").collect(),
                     con.sql(EARLIEST_SQL).fetchall())


def test_product_age_law(spark):
    df = R.product_age(spark, tables("sf0.01"))
    bad = df.where("onsale_test - onsale_train <> 52").count()
    assert bad == 0 and df.count() == R.season_adjust(spark, tables("sf0.01")).count()


def test_catalog_drops_uncatalogued_and_keeps_repeats(spark):
    relation = table(spark, "goods_sku_relation", [("s1", "g1"), ("s2", "g2")])
    info = table(spark, "goodsinfo", [("g1", 1, None, None, None, None, 7, 1), ("g1", 2, None, None, None, None, 7, 1)])
    rows = cat.sku_catalog(relation, info).collect()
    assert sorted((r.sku_id, r.cat_level1_id) for r in rows) == [("s1", 1), ("s1", 2)]


def test_enriched_spine_and_feature_table_cover_the_spine(spark):
    d = tables("odd")
    spine = R.enrich_spine(spark, d)
    n = spine.count()
    assert n == spine.select("sku_id").distinct().count() == R.season_adjust(spark, d).count()
    feats = R.feature_table_result(spark, d)
    assert feats.count() == 2 * n
    assert feats.select("frame", "sku_id").distinct().count() == 2 * n
    never = spine.where("sales_0 IS NULL").select("sku_id")
    assert spine.where("sales_0 IS NULL AND sales_14 IS NOT NULL").count() == 0
    assert never.count() == spine.where("sales_smo_0 IS NULL").count()
