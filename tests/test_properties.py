"""Laws: conservation of units, invariance under repartitioning, smoother properties."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables
from weekcast.config import STANDARD
from weekcast.functions.series import smoothing_matrix
from weekcast.plans import results as R
from weekcast.plans.features import Inputs, feature_table, inputs_from_tables
from weekcast.sources.tables import read_table


def test_weekly_units_are_conserved(spark):
    d = tables("odd")
    total = read_table(spark, d, "goodsale").agg(F.sum("goods_num")).first()[0]
    assert R.weekly_sales(spark, d).agg(F.sum("units")).first()[0] == total
    daily = read_table(spark, d, "goodsdaily")
    traffic = R.weekly_traffic(spark, d)
    for m in ("goods_click", "cart_click", "favorites_click", "sales_uv"):
        assert traffic.agg(F.sum(m)).first()[0] == daily.agg(F.sum(m)).first()[0]


def test_features_do_not_depend_on_partitioning(spark):
    d = tables("odd")
    base = inputs_from_tables(spark, d, STANDARD)
    shuffled = Inputs(base.sales.repartition(7), base.daily.repartition(3), base.relation.repartition(5),
                      base.info.repartition(2), base.spine.repartition(4))
    a = feature_table(base, STANDARD).drop("category_path")
    b = feature_table(shuffled, STANDARD).drop("category_path")
    assert_same_rows(a.collect(), b.collect())


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=80))
def test_smoother_is_bounded_and_keeps_totals_in_range(series):
    y = np.array(series, dtype=float)
    s = smoothing_matrix(len(y)) @ y
    assert s.min() >= y.min() - 1e-6 and s.max() <= y.max() + 1e-6


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.floats(min_value=-1e6, max_value=1e6))
def test_smoother_keeps_constants(n, c):
    s = smoothing_matrix(n) @ np.full(n, c)
    assert np.allclose(s, c, rtol=1e-12, atol=1e-9)
