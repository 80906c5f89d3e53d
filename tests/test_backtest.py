"""Backtest: structure, coverage and the observed units it scores against."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import duck
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.plans import jobs

ACTUAL_SQL = """
SELECT sum(goods_num) FROM goodsale
WHERE sku_id IN (SELECT sku_id FROM target_skus)
  AND strptime(data_date, '%Y%m%d')::DATE BETWEEN DATE '{first}' AND DATE '{last}'
"""


def test_backtest_scores_every_method_on_observed_weeks(spark, scratch_dir):
    d = tables("sf0.01")
    rows = jobs.backtest(spark, d, scratch_dir, STANDARD, weeks_back=11, n_trees=5).collect()
    assert sorted((r.method, r.horizon_week) for r in rows) == sorted(
        (m, h) for m in ("regressor", "rule", "trailing_mean") for h in range(1, 6))
    spine = duck(d).sql("SELECT count(*) FROM target_skus").fetchall()[0][0]
    moved = STANDARD.anchor - dt.timedelta(days=77)
    for r in rows:
        assert r.skus == spine
        # forecast week h is week -(6 + h) of the moved anchor: days moved + 7(5 + h) + 1 .. moved + 7(6 + h)
        first = moved + dt.timedelta(days=7 * (5 + r.horizon_week) + 1)
        last = moved + dt.timedelta(days=7 * (6 + r.horizon_week))
        want = duck(d).sql(ACTUAL_SQL.format(first=first, last=last)).fetchall()[0][0] or 0
        assert r.actual_units == pytest.approx(float(want))
        assert r.mae >= 0 and r.rmse >= r.mae - 1e-9
