"""Planning results that SQL can't state, and blocks, groups and odd cases of those it can."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.operators import assortment
from weekcast.operators.intervals import coverage_of, error_quantiles, with_ranges
from weekcast.operators.reconcile import reconcile
from weekcast.operators.smoother_fit import fit_ratio, log_likelihoods
from weekcast.plans import jobs, planning, sql
from weekcast.plans.features import frame_table, inputs_from_tables


def likelihood(y: np.ndarray, ratio: float) -> float:
    """Of all values after the first one, from the full covariance of their differences to it."""
    n = len(y) - 1
    steps = np.minimum.outer(np.arange(1, n + 1), np.arange(1, n + 1))
    cover = ratio * steps + np.eye(n) + 1
    d = y[1:] - y[0]
    noise = d @ np.linalg.solve(cover, d) / n
    return -(n * (math.log(2 * math.pi * noise) + 1) + np.linalg.slogdet(cover)[1]) / 2


def test_ratio_is_the_most_likely_one(spark):
    # Made-up series: levels that move by known variances around which noise of variance 1 falls.
    rng = np.random.default_rng(5)
    series, rows = {}, []
    for key, ratio in ((1, 0.05), (2, 4.0), (None, 0.5)):
        series[key] = [np.cumsum(rng.normal(0, math.sqrt(ratio), n)) + rng.normal(0, 1, n) for n in rng.integers(20, 60, 40)]
        rows += [(key, y.tolist()) for y in series[key]]
    got = {r.key: r for r in fit_ratio(spark.createDataFrame(rows, "key long, y array<double>"), "key").collect()}
    assert set(got) == set(series)
    for key, ratio in ((1, 0.05), (2, 4.0), (None, 0.5)):
        def all_of(x: float) -> float:
            return sum(likelihood(y, x) for y in series[key])
        grid = np.exp(np.linspace(math.log(1e-4), math.log(1e3), 400))
        assert got[key].members == 40 and got[key].ratio == pytest.approx(ratio, rel=0.5)
        assert all_of(got[key].ratio) >= max(map(all_of, grid)) - 0.01
        assert got[key].gain == pytest.approx(all_of(got[key].ratio) - all_of(1.0), abs=0.01)


def test_smoother_fit_covers_every_category(spark):
    rows = planning.smoother_fit(spark, tables("sf0.01")).collect()
    assert sum(r.skus for r in rows) > 100 and all(1e-4 <= r.ratio <= 1e3 + 1e-6 and r.gain >= 0 for r in rows)


def test_classes_do_not_depend_on_blocks(spark):
    sales = planning._sales(spark, tables("odd"))
    want = duck(tables("odd")).sql(sql.load("abc_classes")).fetchall()
    assert_same_rows(assortment.abc_classes(sales, rows_per_block=20).collect(), want)


def test_reconciled_forecasts_match_a_dense_solver(spark):
    # Made-up forecasts: SKUs in unequal branches, a single child, a missing category, negative values.
    rng = np.random.default_rng(8)
    paths = [(1, 2, 3, None, None), (1, 2, 3, None, None), (1, 2, 4, 5, 6), (1, 7, None, None, None), (8, None, None, None, None)]
    rows = [(f"s{i}", *paths[int(rng.integers(5))]) for i in range(12)]
    catalog = spark.createDataFrame(rows, "sku_id string, " + ", ".join(f"cat_level{i}_id long" for i in range(1, 6)))
    values = [(f"s{i}", 1, float(rng.normal(2, 5)), None if i == 3 else float(rng.uniform(0, 9))) for i in range(14)]
    skus = spark.createDataFrame(values, "sku_id string, week int, forecast double, demand double")
    got = {(r.level, r.node): r for r in reconcile(skus, catalog).collect()}
    path = {r[0]: ["nan" if x is None else str(x) for x in r[1:]] for r in rows}
    nodes, demand = {}, {}
    for k, (sku, _, forecast, score) in enumerate(values):
        names = path.get(sku, ["nan"] * 5)
        for key in [("all", "all"), *[(f"cat{i}", "_".join(names[:i])) for i in range(1, 6)]]:
            nodes.setdefault(key, np.zeros(len(values)))[k] = 1
            demand[key] = demand.get(key, 0) + (score or 0)
        nodes["sku", sku] = np.eye(len(values))[k]
        demand["sku", sku] = forecast
    assert set(got) == set(nodes)
    sums, base = np.array(list(nodes.values())), np.array([demand[k] for k in nodes])
    weight = 1 / (abs(base) + 1)
    leaves = np.linalg.solve(sums.T @ (weight[:, None] * sums), sums.T @ (weight * base))
    for key, b, x in zip(nodes, base, sums @ leaves):
        assert got[key].base == pytest.approx(b, abs=1e-9) and got[key].reconciled == pytest.approx(x, abs=1e-8)


def test_ranges_hold_for_skus_left_out(spark):
    # Made-up past forecasts whose errors grow with the forecast.
    rng = np.random.default_rng(9)
    f = rng.uniform(-1, 40, 6000)
    rows = [(f"s{i}", 1 + i % 2, float(x), float(x + rng.normal(0, 1) * (abs(x) + 1) / 3)) for i, x in enumerate(f)]
    past = spark.createDataFrame(rows, "sku_id string, week int, forecast double, sold double")
    for r in coverage_of(past).collect():
        assert r.skus > 500 and abs(r.inside / r.skus - 0.8) < 0.05
    got = {(r.week, r.size): r for r in error_quantiles(past).collect()}
    for week in (1, 2):
        for size, (low, high) in enumerate(((-9, 1), (1, 10), (10, 99))):
            r = np.sort([(s - x) / (abs(x) + 1) for _, w, x, s in rows if w == week and low <= x < high])
            assert got[week, size].a == r[math.ceil(0.1 * len(r)) - 1] and got[week, size].b == r[math.ceil(0.9 * len(r)) - 1]
    unseen = with_ranges(spark.createDataFrame([("x", 5, 2.0)], "sku_id string, week int, forecast double"), error_quantiles(past))
    assert unseen.first().lower is None


def test_interval_job_keeps_every_sku_and_reports_coverage(spark, scratch_dir):
    run = jobs.forecast_intervals(spark, tables("sf0.001"), scratch_dir, STANDARD, n_trees=3)
    rows = run.intervals.collect()
    skus = duck(tables("sf0.001")).sql("SELECT count(*) FROM target_skus").fetchall()[0][0]
    assert len(rows) == 5 * skus and all(r.lower is None or r.lower <= r.upper for r in rows)
    assert sorted(r.week for r in run.coverage.collect()) == [1, 2, 3, 4, 5]


def test_tuning_scores_each_setting_on_the_unseen_week(spark, scratch_dir):
    d = tables("sf0.01")
    rows = jobs.tune_regressor(spark, d, scratch_dir, STANDARD, n_trees=3).collect()
    assert [(r.depth, r.learning_rate) for r in rows] == [(3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3)]
    assert [r.chosen for r in rows].count(True) == 1 and min(rows, key=lambda r: r.rmse).chosen
    units, label = duck(d).sql("""
        WITH s AS (SELECT sku_id, goods_num, strptime(data_date, '%Y%m%d')::DATE AS d FROM goodsale),
        k AS (SELECT sku_id FROM target_skus WHERE sku_id IN (SELECT sku_id FROM s WHERE d <= DATE '2018-01-26'))
        SELECT list(coalesce((SELECT sum(goods_num) FROM s WHERE s.sku_id = k.sku_id AND d BETWEEN DATE '2018-03-10' AND DATE '2018-03-16'), 0)),
               avg(coalesce((SELECT sum(goods_num) FROM s WHERE s.sku_id = k.sku_id AND d BETWEEN DATE '2018-01-20' AND DATE '2018-01-26'), 0))
        FROM k""").fetchall()[0]
    units = np.array(units, float)
    for r in rows:
        assert r.skus == len(units) and r.baseline_rmse == pytest.approx(math.sqrt(((units - label) ** 2).mean()))


def test_likelihoods_of_series_of_any_length_match_the_joint_density(spark):
    series, ratios = [[3.0, 1.0], [0.0, 2.0, 5.0, 1.0, 1.0], [4.0, 0.0, 1.0]], [0.01, 1.0, 50.0]
    frame = spark.createDataFrame([(i, y, ratios) for i, y in enumerate(series)], "i int, y array<double>, r array<double>").coalesce(1)
    for row in frame.select("y", log_likelihoods("y", "r").alias("likely")).collect():
        assert row.likely == pytest.approx([likelihood(np.array(row.y), ratio) for ratio in ratios])


def test_units_count_for_skus_sold_by_week_zero_only(spark):
    sales = spark.createDataFrame([("a", 3, 5), ("a", -7, 2), ("a", -7, 4), ("b", 0, 1), ("b", -6, 9), ("late", -7, 8)],
                                  "sku_id string, own_week int, goods_num long")
    assert {tuple(r) for r in jobs.units_of_known(sales, -7).collect()} == {("a", 6), ("b", 0)}


def test_rule_forecast_takes_computed_frames_without_reading_sales(spark):
    inp = inputs_from_tables(spark, tables("sf0.001"), STANDARD)
    frames = frame_table(inp, STANDARD, with_traffic=False, with_launch=False)
    got = jobs.rule_forecast(replace(inp, sales=None), STANDARD, frames)
    assert_same_rows(got.collect(), jobs.rule_forecast(inp, STANDARD).collect())


def test_past_of_staged_tables_is_the_past_of_the_raw_ones(spark):
    d = tables("sf0.001")
    staged, all_staged = jobs.staged_past(inputs_from_tables(spark, d, STANDARD), 11)
    raw, all_raw = jobs.past_inputs(spark, d, STANDARD.shifted(11))
    for got, want in ((staged.sales, raw.sales), (staged.daily, raw.daily), (all_staged, all_raw)):
        assert got.count() > 0 and got.schema == want.schema
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
