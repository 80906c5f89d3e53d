"""Plan shape: no Python in the hot path, no all-pairs joins, no unkeyed windows, pruned scans."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from weekcast.plans import results as R

FEATURE_RESULTS = ["weekly_sales", "weekly_sales_pivot", "goods_weekly_panel", "weekly_category_sales",
                   "kalman_smooth", "kalman_smooth_history", "supervised_frames", "cumulative_windows",
                   "group_totals", "group_shares", "group_rank", "approx_group_rank", "model_matrix",
                   "spine_coverage", "launch_date", "product_age", "four_week_goods_share"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FEATURE_RESULTS)
def test_no_python_udfs_cartesian_or_single_partition(spark, name):
    plan = plan_text(getattr(R, name)(spark, tables("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    # One partition is only acceptable for a global aggregate's partial rows,
    # never for a window or a sort over all rows.
    lines = [ln for ln in plan.split("\n") if ln.strip()]
    for i, ln in enumerate(lines):
        if "SinglePartition" in ln:
            assert i > 0 and "Aggregate(keys=[]" in lines[i - 1], lines[i - 1]


def test_weekly_sales_reads_only_needed_columns(spark):
    plan = plan_text(R.weekly_sales(spark, tables("sf0.001")))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "goods_price" not in schema and "goods_id" not in schema
    assert "sku_id" in schema and "goods_num" in schema


def test_fact_table_is_aggregated_before_it_meets_the_catalogue(spark):
    plan = R.weekly_category_sales(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # the sales scan sits below an aggregate that is below the join
    join_at = plan.index("Join Inner")
    assert "Aggregate [sku_id" in plan[join_at:]
