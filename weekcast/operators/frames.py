"""Supervised frames: eight lagged weeks of each series per spine SKU, one frame per row.

Frame ``train`` takes weeks 7..14 as lags 0..7 and week 0 as its label; frame
``score`` takes weeks 0..7 and has no label.  Both frames come from one row of
the enriched spine through a single ``inline`` generator, so the spine is
read once and no shuffle is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.config import FrameSpec, Preset
from weekcast.functions import sqltext as sql
from weekcast.functions.series import exact_median, plain_mean, running_sums, smooth_columns
from weekcast.operators.staging import TRAFFIC_MEASURES

STATIC_COLUMNS = ("goods_id", "brand_id", "goods_season", "cat_level1_id", "category_path",
                  "orginal_shop_price", "goods_price", "discount")

# Names of the traffic lags in frames, by measure.
TRAFFIC_LAG_NAMES = {"goods_click": "goods_click", "cart_click": "cart_click",
                     "favorites_click": "favorites_click", "sales_uv": "sales_uv"}

# Cumulative window names, by measure.
WINDOW_NAMES = {"cart_click": "cart_win", "favorites_click": "favorites_win", "sales_uv": "uv_win"}


def with_smoothed(spine: DataFrame, n_weeks: int) -> DataFrame:
    """Add ``sales_smooth`` (array, newest week first) and ``sales_smo_k`` from unweighted ``sales_k``."""
    smoothed = smooth_columns([f"sales_{k}" for k in range(n_weeks)])
    return spine.select("*", *[s.alias(f"sales_smo_{k}") for k, s in enumerate(smoothed)])


def reweighted_sales_sql(week: int, preset: Preset) -> str:
    """SQL text: ``sales_<week>`` as a double times the preset's weight for that week (1 if unlisted)."""
    w = preset.week_weights.get(week, 1.0)
    c = f"CAST(`sales_{week}` AS DOUBLE)"
    return c if w == 1.0 else f"{c} * {sql.double(w)}"


def reweighted_sales(week: int, preset: Preset) -> Column:
    return F.expr(reweighted_sales_sql(week, preset))


def _recency_sql(spec: FrameSpec, preset: Preset) -> str:
    terms = [f"{sql.double(w)} * `sales_smo_{spec.week_offset + j}`"
             for j, w in enumerate(spec.recency_weights) if w != 0]
    return f"({' + '.join(terms)}) / {sql.double(preset.recency_divisor)}"


def _frame_struct(spec: FrameSpec, preset: Preset, with_traffic: bool) -> str:
    fields = [("frame", f"'{spec.name}'"), ("sku_id", "`sku_id`")]
    fields += [(c, sql.name(c)) for c in STATIC_COLUMNS]
    fields.append(("onsale", f"CAST(`onsale_{spec.name}` AS INT)"))
    for j in range(preset.n_lags):
        week = spec.week_offset + j
        fields.append((f"sales_lag_{j}", reweighted_sales_sql(week, preset)))
        fields.append((f"smooth_lag_{j}", f"`sales_smo_{week}`"))
        for m in TRAFFIC_MEASURES:
            lag = f"`{m}_{week}`" if with_traffic else "CAST(NULL AS BIGINT)"
            fields.append((f"{TRAFFIC_LAG_NAMES[m]}_lag_{j}", lag))
    fields.append(("label", "CAST(`sales_0` AS DOUBLE)" if spec.has_label else "CAST(NULL AS DOUBLE)"))
    fields.append(("recency_score", _recency_sql(spec, preset)))
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields) + ")"


def supervised_frames(spine: DataFrame, preset: Preset, with_traffic: bool = True) -> DataFrame:
    """Both frames of every spine SKU, key ``(frame, sku_id)``.

    ``spine`` is the enriched spine with ``sales_smo_k`` added.  Lagged sales
    are reweighted (older weeks only); smoothed lags and traffic are not.  The
    recency score is computed per frame because its weights differ by frame.
    """
    structs = ", ".join(_frame_struct(spec, preset, with_traffic) for spec in preset.frames)
    return spine.selectExpr(f"inline(array({structs}))")


def with_window_features(frames: DataFrame, n_lags: int) -> DataFrame:
    """Trailing mean and median of lagged sales, and cumulative windows ``win = 1..n_lags``.

    ``sales_win_i`` adds sales lags 0..i-1 from lag 0 upward; cart,
    favourite and buyer windows likewise.  ``click_win_i`` is the goods clicks
    of lag i-1 alone, deliberately not cumulative.
    """
    sales = [f"sales_lag_{j}" for j in range(n_lags)]
    extra = [plain_mean(sales).alias("mean_sale"), exact_median(sales).alias("median_sale")]
    extra += [c.alias(f"sales_win_{i + 1}") for i, c in enumerate(running_sums(sales))]
    for m, name in WINDOW_NAMES.items():
        lags = [f"{m}_lag_{j}" for j in range(n_lags)]
        extra += [c.alias(f"{name}_{i + 1}") for i, c in enumerate(running_sums(lags))]
    extra += [F.col(f"goods_click_lag_{j}").alias(f"click_win_{j + 1}") for j in range(n_lags)]
    return frames.select("*", *extra)


def frame_columns(n_lags: int) -> list[str]:
    """Columns of :func:`supervised_frames` in order (recency score excluded)."""
    cols = ["frame", "sku_id", *STATIC_COLUMNS, "onsale"]
    for j in range(n_lags):
        cols += [f"sales_lag_{j}", f"smooth_lag_{j}"]
        cols += [f"{TRAFFIC_LAG_NAMES[m]}_lag_{j}" for m in TRAFFIC_MEASURES]
    return cols + ["label"]
