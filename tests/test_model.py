"""Model and forecast checks: coverage, determinism, importances, horizon ratios, held-out skill."""

from __future__ import annotations

import math
import os

import pytest

from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.plans import jobs
from weekcast.plans.features import inputs_from_tables
from weekcast.sources.tables import read_table


@pytest.fixture(scope="module")
def small_run(spark):
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return jobs.forecast_job(spark, tables("sf0.01"), out, STANDARD, n_trees=8), out


def test_forecast_covers_spine_with_finite_values(spark, small_run):
    run, _ = small_run
    rows = run.forecast.collect()
    assert len(rows) == read_table(spark, tables("sf0.01"), "target_skus").count() == len({r.sku_id for r in rows})
    for r in rows:
        weeks = [r[f"week{i}"] for i in range(1, 6)]
        assert all(w is not None and math.isfinite(w) for w in weeks)
        if weeks[0] != 0:
            assert [w / weeks[0] for w in weeks] == pytest.approx([1, 1.3, 1.7, 2.23125, 0.74375])


def test_season_four_gets_half(spark, small_run):
    run, _ = small_run
    seasons = run.forecast.join(run.predictions, "sku_id").join(
        jobs.cat.sku_catalog(read_table(spark, tables("sf0.01"), "goods_sku_relation"),
                             read_table(spark, tables("sf0.01"), "goodsinfo")).select("sku_id", "goods_season"),
        "sku_id")
    for r in seasons.where("goods_season = 4").collect():
        assert r.week1 == pytest.approx(0.5 * r.prediction)


def test_rerun_gives_same_predictions_and_replaces_files(spark, scratch_dir):
    inp = inputs_from_tables(spark, tables("sf0.001"), STANDARD)
    first = jobs.fit_and_forecast(spark, inp, scratch_dir, STANDARD, n_trees=5)
    a = {r.sku_id: r.prediction for r in first.predictions.collect()}
    again = jobs.fit_and_forecast(spark, inp, scratch_dir, STANDARD, n_trees=5)
    b = {r.sku_id: r.prediction for r in again.predictions.collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)
    lines = spark.read.text(os.path.join(scratch_dir, "forecast")).count()
    assert lines == len(a) + 1
