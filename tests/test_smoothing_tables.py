"""Smoothed series over the test tables against an independent step-by-step recursion."""

from __future__ import annotations

import pytest

from tests.compare import duck
from tests.conftest import tables
from tests.test_series import recursion
from weekcast.plans import results as R

WEEKLY_SQL = """
SELECT sku_id, CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER) AS w,
       coalesce(sum(goods_num), 0) AS units
FROM goodsale GROUP BY 1, 2
"""


def _weekly(d):
    by_sku = {}
    for sku, w, units in duck(d).sql(WEEKLY_SQL).fetchall():
        by_sku.setdefault(sku, {})[w] = int(units)
    return by_sku


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kalman_smooth_matches_recursion(spark, scale):
    d = tables(scale)
    weekly = _weekly(d)
    got = {r.sku_id: r.sales_smooth for r in R.kalman_smooth(spark, d).collect()}
    spine = [r[0] for r in duck(d).sql("SELECT sku_id FROM target_skus").fetchall()]
    assert sorted(got) == sorted(spine)
    for sku in spine:
        if sku not in weekly:
            assert got[sku] is None
            continue
        y = [weekly[sku].get(k, 0) for k in range(15)]
        assert got[sku] == pytest.approx(recursion(y), abs=1e-9)


def test_kalman_history_matches_recursion(spark):
    d = tables("sf0.01")
    weekly = _weekly(d)
    last = max(w for by in weekly.values() for w in by)
    got = {}
    for r in R.kalman_smooth_history(spark, d).collect():
        got.setdefault(r.sku_id, {})[r.own_week] = (r.units, r.smoothed)
    assert sorted(got) == sorted(weekly)
    for sku, by in weekly.items():
        y = [by.get(k, 0) for k in range(last + 1)]
        s = recursion(y)
        assert [got[sku][k][0] for k in range(last + 1)] == y
        assert [got[sku][k][1] for k in range(last + 1)] == pytest.approx(s, abs=1e-9)


def test_approx_active_skus_within_five_percent(spark):
    d = tables("sf0.01")
    exact = dict(duck(d).sql(
        "SELECT CAST(floor(date_diff('day', strptime(data_date, '%Y%m%d')::DATE, DATE '2018-03-16') / 7.0) AS INTEGER), "
        "count(DISTINCT sku_id) FROM goodsale GROUP BY 1").fetchall())
    got = {r.own_week: r.active_skus for r in R.approx_weekly_active_skus(spark, d).collect()}
    assert sorted(got) == sorted(exact)
    assert all(abs(got[w] - exact[w]) <= 0.05 * exact[w] for w in exact)
