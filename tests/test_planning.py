"""Demand plan, feature drift, goods histories and CSV exports against plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.operators.drift import feature_drift
from weekcast.plans import jobs
from weekcast.plans import results as R
from weekcast.sources.csv_text import write_header_csv
from weekcast.sources.tables import STORAGE_ORDER, TABLE_SCHEMAS, read_table, table_path


def test_drift_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(f, str(i), None if rng.random() < 0.1 else float(rng.integers(0, 40) + shift), None if f == "train" else 1.0)
            for f, shift in (("train", 0), ("score", 9)) for i in range(500)]
    matrix = spark.createDataFrame(rows, "frame string, sku_id string, x double, y double")
    got = {r.feature: r for r in feature_drift(matrix, ["x", "y"], blocks=8).collect()}
    both = {f: np.sort([r[2] for r in rows if r[0] == f and r[2] is not None]) for f in ("train", "score")}
    for f, v in both.items():
        assert got["x"][f"{f}_nulls"] == 500 - len(v)
        assert got["x"][f"{f}_mean"] == pytest.approx(v.mean())
        for p in (25, 50, 75):
            assert got["x"][f"{f}_p{p}"] == v[int(np.ceil(len(v) * p / 100)) - 1]
    points = np.unique(np.concatenate(list(both.values())))
    share = [np.searchsorted(v, points, "right") / len(v) for v in both.values()]
    assert got["x"].ks_distance == pytest.approx(np.abs(share[0] - share[1]).max())
    assert got["x"].drifted is True
    assert got["y"].train_nulls == 500 and got["y"].train_mean is None and got["y"].score_p50 == 1.0
    assert got["y"].ks_distance is None and got["y"].drifted is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_goods_history_is_the_sum_of_its_skus(spark, scale):
    d = tables(scale)
    relation = read_table(spark, d, "goods_sku_relation")
    want = (R.kalman_smooth_history(spark, d).join(relation, "sku_id").groupBy("goods_id", "own_week")
            .agg({"units": "sum", "smoothed": "sum"}).select("goods_id", "own_week", "sum(units)", "sum(smoothed)"))
    assert_same_rows(R.weekly_goods_smooth(spark, d).collect(), want.collect())


def test_csv_exports_prepare_the_same_facts(spark, scratch_dir):
    d = tables("sf0.001")
    for name, schema in TABLE_SCHEMAS.items():
        rows = read_table(spark, d, name, keep_order=True).orderBy(STORAGE_ORDER)
        write_header_csv(rows, table_path(f"{scratch_dir}/csv", name, "csv"), [c for c, _ in reversed(schema)])
    one, _ = jobs.prepare_facts(spark, d, f"{scratch_dir}/a", STANDARD)
    two, _ = jobs.prepare_facts(spark, f"{scratch_dir}/csv", f"{scratch_dir}/b", STANDARD, file_format="csv")
    for x, y in ((one.sales, two.sales), (one.daily, two.daily)):  # traffic rows carry their stored position
        a, b = spark.read.parquet(x), spark.read.parquet(y)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
