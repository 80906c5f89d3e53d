"""Smoothing, reweighting, frames and their row statistics on hand-checked series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import sales_rows, table
from weekcast.config import STANDARD
from weekcast.functions.series import smooth_array, smooth_columns, smoothing_matrix
from weekcast.operators.staging import stage_sales
from weekcast.plans.features import Inputs, frame_table

GOLDEN = [10, 8, 0, 4, 6, 2, 0, 12, 10, 5, 3, 10, 10, 5, 10]
GOLDEN_SMOOTH = [8.954367, 6.863102, 3.634938, 4.041712, 4.490197, 3.428879, 3.796441, 7.960444,
                 8.084891, 6.294229, 5.797795, 8.099157, 8.499676, 7.399870, 8.699935]


def recursion(y):
    """The smoother written out step by step, independent of the matrix form."""
    n = len(y)
    m, p = [float(y[0])], [0.5]
    for t in range(1, n):
        v = p[-1] + 1.0
        k = v / (v + 1.0)
        m.append(m[-1] + k * (y[t] - m[-1]))
        p.append((1 - k) * v)
    s = [0.0] * n
    s[-1] = m[-1]
    for t in range(n - 2, -1, -1):
        s[t] = m[t] + p[t] / (p[t] + 1.0) * (s[t + 1] - m[t])
    return s


def test_matrix_equals_recursion():
    rng = np.random.default_rng(7)
    for n in (1, 2, 3, 15, 40):
        y = rng.integers(0, 50, n).astype(float)
        assert np.allclose(smoothing_matrix(n) @ y, recursion(list(y)), atol=1e-12)


def test_golden_series_both_forms(spark):
    df = spark.createDataFrame([(GOLDEN,), ([3, 0, 6],), ([5] * 15,), (None,)], "y array<bigint>")
    one = spark.createDataFrame([(GOLDEN,)], "y array<bigint>").select(*[F.col("y")[k].alias(f"y{k}") for k in range(15)])
    row = one.select(*smooth_columns([f"y{k}" for k in range(15)])).first()
    assert list(row) == pytest.approx(GOLDEN_SMOOTH, abs=1e-6)
    folded = [r.s for r in df.select(smooth_array(F.col("y")).alias("s")).collect()]
    assert folded[0] == pytest.approx(GOLDEN_SMOOTH, abs=1e-6)
    assert folded[1] == pytest.approx([36 / 13, 30 / 13, 54 / 13], abs=1e-12)
    assert folded[2] == pytest.approx([5.0] * 15, abs=1e-12)
    assert folded[3] is None


def _golden_inputs(spark):
    # Made-up shop: one spine SKU with the golden series, one that sold only
    # in week 40, one that never sold.
    rows = sales_rows("golden", "g1", dict(enumerate(GOLDEN))) + sales_rows("old", "g2", {40: 3})
    sales = stage_sales(table(spark, "goodsale", rows), STANDARD.anchor)
    relation = table(spark, "goods_sku_relation", [("golden", "g1"), ("old", "g2"), ("never", "g3")])
    info = table(spark, "goodsinfo", [("g1", 1, 2, 3, 4, 5, 7, 4), ("g2", 1, 2, 3, 4, 5, 7, 1)])
    spine = table(spark, "target_skus", [("golden",), ("old",), ("never",)])
    daily = spark.createDataFrame([], "data_date date, goods_id string, goods_click bigint, cart_click bigint, "
                                      "favorites_click bigint, sales_uv bigint, onsale_days int, own_week int, "
                                      "row_position bigint")
    return Inputs(sales, daily, relation, info, spine)


def test_golden_frames(spark):
    frames = frame_table(_golden_inputs(spark), STANDARD, with_traffic=False, with_launch=False)
    got = {(r.frame, r.sku_id): r for r in frames.collect()}
    train, score = got[("train", "golden")], got[("score", "golden")]
    assert [train[f"sales_lag_{j}"] for j in range(8)] == pytest.approx([12, 11, 6, 3, 6, 7, 4, 9])
    assert [score[f"sales_lag_{j}"] for j in range(8)] == pytest.approx([10, 8, 0, 4, 6, 2, 0, 12])
    assert [train[f"sales_win_{i}"] for i in range(1, 9)] == pytest.approx([12, 23, 29, 32, 38, 45, 49, 58])
    assert [score[f"sales_win_{i}"] for i in range(1, 9)] == pytest.approx([10, 18, 18, 22, 28, 30, 30, 42])
    assert train.mean_sale == pytest.approx(7.25) and score.mean_sale == pytest.approx(5.25)
    assert train.median_sale == pytest.approx(6.5) and score.median_sale == pytest.approx(5)
    assert train.recency_score == pytest.approx(7.571446, abs=1e-6)
    assert score.recency_score == pytest.approx(6.104083, abs=1e-6)
    assert train.label == 10 and score.label is None
    assert [train[f"smooth_lag_{j}"] for j in range(8)] == pytest.approx(GOLDEN_SMOOTH[7:15], abs=1e-6)


def test_zero_versus_missing(spark):
    frames = frame_table(_golden_inputs(spark), STANDARD, with_traffic=False, with_launch=False)
    got = {(r.frame, r.sku_id): r for r in frames.collect()}
    old, never = got[("train", "old")], got[("train", "never")]
    assert [old[f"sales_lag_{j}"] for j in range(8)] == [0.0] * 8 and old.label == 0.0
    assert [never[f"sales_lag_{j}"] for j in range(8)] == [None] * 8 and never.label is None
    assert never.recency_score is None and never.mean_sale is None and never.median_sale is None
    assert never.category_path == "nan_nan_nan_nan_nan"
