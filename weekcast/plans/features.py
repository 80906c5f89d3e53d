"""The feature job: staged facts and the catalogue to one feature row per frame and spine SKU."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weekcast.config import Preset
from weekcast.operators import catalog as cat
from weekcast.operators import frames as fr
from weekcast.operators import panel
from weekcast.operators import peers
from weekcast.operators.spine import enrich_spine
from weekcast.operators.staging import stage_daily, stage_sales
from weekcast.session import materialize
from weekcast.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """The inputs of the feature job.

    ``sales``: staged sale rows (``data_date`` date, ``own_week``, price text).
    ``daily``: staged traffic of spine goods with ``own_week`` and ``row_position``.
    """

    sales: DataFrame
    daily: DataFrame
    relation: DataFrame
    info: DataFrame
    spine: DataFrame


def inputs_from_tables(spark: SparkSession, data_dir: str, preset: Preset) -> Inputs:
    """Raw tables staged on the fly (lazily, nothing written)."""
    relation = read_table(spark, data_dir, "goods_sku_relation")
    spine = read_table(spark, data_dir, "target_skus")
    sales = stage_sales(read_table(spark, data_dir, "goodsale"), preset.anchor)
    daily = stage_daily(read_table(spark, data_dir, "goodsdaily", keep_order=True), spine, relation, preset.anchor)
    return Inputs(sales, daily, relation, read_table(spark, data_dir, "goodsinfo"), spine)


def spine_table(inp: Inputs, preset: Preset, with_traffic: bool = True, with_launch: bool = True) -> DataFrame:
    """The enriched spine with smoothed weekly sales: one row per spine SKU.

    One aggregate per fact table: sales give the weekly pivot and mean prices,
    traffic gives the weekly traffic pivot and the launch date.
    """
    weeks = range(preset.n_weeks)
    summary = panel.sku_sales_summary(inp.sales, weeks)
    catalog = cat.sku_catalog(inp.relation, inp.info)
    goods = None
    if with_traffic and with_launch:
        goods = panel.goods_traffic_summary(inp.daily, weeks)
    elif with_traffic:
        goods = panel.traffic_pivot(inp.daily, weeks)
    elif with_launch:
        goods = panel.goods_traffic_summary(inp.daily, weeks, with_measures=False)
    enriched = enrich_spine(inp.spine, summary, catalog, goods, preset)
    return fr.with_smoothed(enriched, preset.n_weeks)


def frame_table(inp: Inputs, preset: Preset, with_traffic: bool = True, with_launch: bool = True,
                shared: bool = True) -> DataFrame:
    """Both frames per spine SKU with lag columns, recency, mean, median and window columns.

    ``shared`` computes them once for plans that read them in several branches;
    a single reader leaves it off, so that only the columns it needs are built.
    """
    spine = spine_table(inp, preset, with_traffic, with_launch)
    frames = fr.supervised_frames(spine, preset, with_traffic)
    features = fr.with_window_features(frames, preset.n_lags)
    return materialize(features) if shared else features


def peer_table(frames: DataFrame, preset: Preset, groups: Sequence[str] = ("goods", "cat1", "path", "brand"),
               with_clicks: bool = True) -> DataFrame:
    """Frames plus group totals, path mean, shares, path deviation and click ratios."""
    n = preset.n_lags
    out = frames
    if "goods" in groups:
        out = peers.add_goods_totals(out, n, with_clicks)
    coarse = [p for p in ("cat1", "path", "brand") if p in groups]
    sizes = peers.key_counts(frames, coarse) if coarse else {}
    for prefix in coarse:
        out = peers.add_key_totals(out, prefix, n, with_mean=(prefix == "path"), groups=sizes[prefix])
    out = peers.add_shares(out, list(groups), n)
    if "path" in groups:
        out = peers.add_path_deviation(out, n)
    if "goods" in groups and with_clicks:
        out = peers.add_click_ratios(out, n)
    return out


def feature_table(inp: Inputs, preset: Preset) -> DataFrame:
    """Everything the model reads: frames with goods and path peers (no traffic needed).

    Clicks, carts, favourites, buyers, brand and top-category features are not
    model inputs, so this plan leaves out the traffic pivot and those groups.
    Launch dates still need the staged traffic.
    """
    frames = frame_table(inp, preset, with_traffic=False, with_launch=True)
    return peer_table(frames, preset, groups=("goods", "path"), with_clicks=False)
