"""Every result that has reference SQL equals the DuckDB answer over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import tables
from weekcast.plans import planning
from weekcast.plans import results as R
from weekcast.plans import sql

# Result name -> library function, where the function's name differs.
RENAMED = {"stage_sales": R.stage_sales_result}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, name, scale):
    data_dir = tables(scale)
    fn = RENAMED.get(name) or getattr(R, name, None) or getattr(planning, name)
    df = fn(spark, data_dir)
    con = duck(data_dir)
    rel = con.sql(sql.load(name))
    expected_cols = [c for c in rel.columns]
    assert df.columns == expected_cols, f"{df.columns} != {expected_cols}"
    assert_same_rows(df.collect(), rel.fetchall())
