"""One function per named result, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Results that are
plain lazy plans return the plan; results of jobs that must write (staging,
CSV, forecast files, streams) write below a fresh folder in the session's
shared checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import STANDARD
from weekcast.functions.dates import parse_day
from weekcast.functions.prices import parse_price
from weekcast.functions.ratios import safe_ratio
from weekcast.functions.text import category_path as path
from weekcast.operators import catalog as cat
from weekcast.operators import panel, peers, quality
from weekcast.operators import factors
from weekcast.operators import model as mdl
from weekcast.operators.drift import feature_drift
from weekcast.operators.forecast import demand_plan as plan_levels
from weekcast.operators.forecast import season_adjust as season_factors
from weekcast.operators.frames import frame_columns, reweighted_sales
from weekcast.operators.history import goods_weeks, smooth_history
from weekcast.operators.staging import (STAGED_DAILY_COLUMNS, STAGED_SALES_COLUMNS,
                                        stage_all_daily, stage_sales, spine_goods)
from weekcast.operators.staging import stage_daily as stage_daily_rows
from weekcast.plans import jobs
from weekcast.plans.features import (Inputs, feature_table, frame_table, inputs_from_tables, peer_table,
                                     spine_table)
from weekcast.session import resume_dir, run_dir
from weekcast.sources.csv_text import ORDER_COLUMN, read_header_csv, write_header_csv
from weekcast.sources.forecast_file import read_forecast_lines, write_forecast_text
from weekcast.sources.staging import read_staged, write_staged
from weekcast.sources.tables import STORAGE_ORDER, TABLE_SCHEMAS, read_table, table_path
from weekcast.streaming import jobs as streams

P = STANDARD
N = P.n_lags


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(read_table(spark, data_dir, "goodsale"), P.anchor)


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return inputs_from_tables(spark, data_dir, P)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.sku_catalog(read_table(spark, data_dir, "goods_sku_relation"),
                           read_table(spark, data_dir, "goodsinfo"))


# ---- staging, sources and sinks -------------------------------------------------

def stage_sales_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale row staged with a parsed day and week, written and read back."""
    out = f"{run_dir(spark, 'stage_sales')}/staged_sales"
    write_staged(_sales(spark, data_dir), out)
    return read_staged(spark, out, STAGED_SALES_COLUMNS)


def stage_daily_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows of spine goods with parsed days, weeks and stored position, written and read back."""
    out = f"{run_dir(spark, 'stage_daily')}/staged_daily"
    relation = read_table(spark, data_dir, "goods_sku_relation")
    spine = read_table(spark, data_dir, "target_skus")
    daily = read_table(spark, data_dir, "goodsdaily", keep_order=True)
    write_staged(stage_daily_rows(daily, spine, relation, P.anchor), out)
    return read_staged(spark, out, STAGED_DAILY_COLUMNS)


def prepare_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job; returns its per-week manifest."""
    _, manifest = jobs.prepare_facts(spark, data_dir, run_dir(spark, "prepare_facts"), P)
    return manifest


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales written partitioned by week and read back with the same types."""
    out = f"{run_dir(spark, 'stage_roundtrip')}/staged_sales"
    write_staged(_sales(spark, data_dir), out, partition_by="own_week")
    return read_staged(spark, out, STAGED_SALES_COLUMNS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw traffic through header CSV with reversed columns, read back by header name, in stored order."""
    out = f"{run_dir(spark, 'csv_scan')}/goodsdaily_csv"
    daily = read_table(spark, data_dir, "goodsdaily", keep_order=True)
    names = [c for c, _ in TABLE_SCHEMAS["goodsdaily"]]
    write_header_csv(daily.orderBy(STORAGE_ORDER), out, list(reversed(names)))
    back = read_header_csv(spark, out, TABLE_SCHEMAS["goodsdaily"], keep_order=True)
    return back.orderBy(ORDER_COLUMN).select(*names)


def forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule forecast written as the delivered text file, read back as tagged lines."""
    out = f"{run_dir(spark, 'forecast_export')}/forecast"
    cols = ["sku_id", "week1", "week2", "week3", "week4", "week5"]
    write_forecast_text(jobs.rule_forecast(_inputs(spark, data_dir), P), out, cols)
    return read_forecast_lines(spark, out, cols)


# ---- weekly panels -----------------------------------------------------------------

def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and record count per SKU and week over the whole history."""
    return panel.weekly_sales(_sales(spark, data_dir))


def weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic sums per goods and week."""
    return panel.weekly_traffic(stage_all_daily(read_table(spark, data_dir, "goodsdaily"), P.anchor))


def weekly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks 0..14 of units per SKU that ever sold, zero-filled."""
    return panel.weekly_sales_pivot(_sales(spark, data_dir), range(P.n_weeks))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with both price texts parsed to doubles."""
    s = read_table(spark, data_dir, "goodsale")
    return s.select("data_date", "goods_id", "sku_id", "goods_num",
                    parse_price("goods_price").alias("goods_price"),
                    parse_price("orginal_shop_price").alias("orginal_shop_price"))


def sku_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list and paid price per SKU and their difference."""
    return panel.price_profile(read_table(spark, data_dir, "goodsale"))


def sku_sales_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale day, active weeks, units and rows per SKU."""
    return panel.sku_sales_span(_sales(spark, data_dir))


def goods_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units, traffic and units per click per goods."""
    sku_weeks = panel.weekly_sales(_sales(spark, data_dir))
    traffic = panel.weekly_traffic(stage_all_daily(read_table(spark, data_dir, "goodsdaily"), P.anchor))
    return panel.goods_weekly_panel(sku_weeks, read_table(spark, data_dir, "goods_sku_relation"), traffic)


def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and selling SKUs per top category and week."""
    return panel.weekly_group_sales(panel.weekly_sales(_sales(spark, data_dir)),
                                    _catalog(spark, data_dir), "cat_level1_id")


def weekly_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and selling SKUs per brand and week."""
    return panel.weekly_group_sales(panel.weekly_sales(_sales(spark, data_dir)),
                                    _catalog(spark, data_dir), "brand_id")


def approx_weekly_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct selling SKUs and exact rows per week."""
    return panel.weekly_active_skus(_sales(spark, data_dir))


def kalman_smooth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed weekly units of every SKU over its whole history."""
    return smooth_history(panel.weekly_sales(_sales(spark, data_dir)))


# ---- catalogue ------------------------------------------------------------------

def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU with its goods' category levels, brand and season."""
    return _catalog(spark, data_dir)


def target_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct goods with spine SKUs and their spine SKU count."""
    return spine_goods(read_table(spark, data_dir, "target_skus"), read_table(spark, data_dir, "goods_sku_relation"))


def category_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category path text of every spine SKU."""
    spine = read_table(spark, data_dir, "target_skus")
    return spine.join(_catalog(spark, data_dir), "sku_id", "left").select("sku_id", path().alias("category_path"))


def launch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch date of each goods from its first stored traffic row."""
    daily = read_table(spark, data_dir, "goodsdaily", keep_order=True)
    days = daily.select("goods_id", parse_day("data_date").alias("data_date"), "onsale_days", STORAGE_ORDER)
    return cat.launch_dates(days, order=STORAGE_ORDER)


def launch_date_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch date from each goods' earliest traffic row, and whether it agrees with the first stored row."""
    days = stage_all_daily(read_table(spark, data_dir, "goodsdaily"), P.anchor)
    first = launch_date(spark, data_dir).withColumnRenamed("open_date", "first_open")
    early = cat.launch_dates_earliest(days)
    return early.join(first, "goods_id", "left").select(
        "goods_id", "open_date", F.coalesce(F.col("open_date") == F.col("first_open"), F.lit(False)).alias("same_as_first"))


def product_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on sale of each spine SKU at both as-of dates."""
    return cat.product_age(read_table(spark, data_dir, "target_skus"), _catalog(spark, data_dir),
                           launch_date(spark, data_dir), P)


def season_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season code and factor of each spine SKU."""
    return season_factors(read_table(spark, data_dir, "target_skus"), _catalog(spark, data_dir), P)


# ---- validation -----------------------------------------------------------------

def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts over raw sale rows."""
    return quality.sales_quality(read_table(spark, data_dir, "goodsale"),
                                 read_table(spark, data_dir, "goods_sku_relation"), P.anchor)


def traffic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts over raw traffic rows."""
    return quality.traffic_quality(read_table(spark, data_dir, "goodsdaily"), P.anchor)


def spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs each spine SKU appears in."""
    relation = read_table(spark, data_dir, "goods_sku_relation")
    return quality.spine_coverage(read_table(spark, data_dir, "target_skus"), relation, _catalog(spark, data_dir),
                                  _sales(spark, data_dir), read_table(spark, data_dir, "goodsdaily"), P.n_weeks)


# ---- series and frames ------------------------------------------------------------

def kalman_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed 15-week sales series of every spine SKU."""
    spine = spine_table(_inputs(spark, data_dir), P, with_traffic=False, with_launch=False)
    series = F.array(*[F.col(f"sales_smo_{k}") for k in range(P.n_weeks)])
    never_sold = F.col("sales_0").isNull()
    return spine.select("sku_id", F.when(never_sold, F.lit(None)).otherwise(series).alias("sales_smooth"))


def reweight_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine weekly sales with the older-week weights applied."""
    spine = spine_table(_inputs(spark, data_dir), P, with_traffic=False, with_launch=False)
    return spine.select("sku_id", *[reweighted_sales(k, P).alias(f"sales_{k}") for k in range(P.n_weeks)])


def _frames(spark: SparkSession, data_dir: str, traffic: bool, launch: bool, shared: bool = True) -> DataFrame:
    return frame_table(_inputs(spark, data_dir), P, with_traffic=traffic, with_launch=launch, shared=shared)


def enrich_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per spine SKU: weekly sales and traffic of weeks 0..14, catalogue, prices, launch, smoothed sales."""
    return spine_table(_inputs(spark, data_dir), P, with_traffic=True, with_launch=True)


def feature_table_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame feature and every peer feature per frame and spine SKU, path ranks included, in wide form."""
    frames = _frames(spark, data_dir, True, True)
    return peers.add_path_ranks(peer_table(frames, P), frames, N)


def supervised_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring frames: lagged series, static attributes and the label."""
    return _frames(spark, data_dir, True, True, shared=False).select(*frame_columns(N))


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of the eight most recent smoothed weeks, per frame."""
    return _frames(spark, data_dir, False, False, shared=False).select("frame", "sku_id", "recency_score")


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the eight lagged weekly sales, per frame."""
    return _frames(spark, data_dir, False, False, shared=False).select("frame", "sku_id", "mean_sale")


def trailing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the eight lagged weekly sales, per frame."""
    return _frames(spark, data_dir, False, False, shared=False).select("frame", "sku_id", "median_sale")


def cumulative_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sales, cart, favourite and buyer counts per frame and window."""
    f = _frames(spark, data_dir, True, False, shared=False)
    return peers.by_window(f, ["sales_win", "cart_win", "favorites_win", "uv_win"], N)


def click_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods clicks of the window's last lag, per frame and window."""
    return peers.by_window(_frames(spark, data_dir, True, False, shared=False), ["click_win"], N)


def sales_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sales over one week of goods clicks, per frame and window."""
    f = _frames(spark, data_dir, True, False, shared=False)
    f = f.select("*", *[safe_ratio(f"sales_win_{i}", f"click_win_{i}").alias(f"sales_per_click_{i}")
                        for i in range(1, N + 1)])
    return peers.by_window(f, ["sales_per_click"], N)


# ---- peer groups ----------------------------------------------------------------------

def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods, top-category, path and brand sales totals and goods click totals."""
    f = peer_table(_frames(spark, data_dir, True, False), P)
    return peers.by_window(f, ["goods_sales_total", "cat1_sales_total", "path_sales_total",
                               "brand_sales_total", "goods_click_total"], N)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cumulative sales of the SKUs sharing a category path."""
    f = peer_table(_frames(spark, data_dir, False, False), P, groups=("path",), with_clicks=False)
    return peers.by_window(f, ["path_sales_mean"], N)


def group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of goods, brand, top-category and path sales."""
    f = peer_table(_frames(spark, data_dir, False, False), P, with_clicks=False)
    return peers.by_window(f, ["goods_share", "brand_share", "cat1_share", "path_share"], N)


def click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the goods' one-week click total."""
    f = peer_table(_frames(spark, data_dir, True, False), P, groups=("goods",))
    return peers.by_window(f, ["click_share"], N)


def group_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sales minus the category path's mean."""
    f = peer_table(_frames(spark, data_dir, False, False), P, groups=("path",), with_clicks=False)
    return peers.by_window(f, ["path_deviation"], N)


def _sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _frames(spark, data_dir, False, False)
    return peers.by_window(f, ["sales_win"], N, keys=("frame", "sku_id", "category_path"))


def group_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank of cumulative sales within the category path."""
    ranked = peers.path_ranks(_sales_windows(spark, data_dir))
    return ranked.select("frame", "sku_id", "win", "path_rank")


def approx_group_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rank fraction within the category path from a quantile sketch."""
    ranked = peers.approx_path_rank_fraction(_sales_windows(spark, data_dir))
    return ranked.select("frame", "sku_id", "win", "rank_fraction")


def four_week_goods_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the last four weeks and the share of the goods' spine units."""
    f = _frames(spark, data_dir, False, False).where(F.col("frame") == "score")
    f = peers.add_goods_totals(f, 4, with_clicks=False)
    return f.select("sku_id", F.col("sales_win_4").cast("bigint").alias("units_4w"),
                    F.col("goods_sales_total_4").cast("bigint").alias("goods_units_4w"),
                    safe_ratio("sales_win_4", "goods_sales_total_4").alias("share_4w"))


# ---- model and forecast ---------------------------------------------------------------

def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty model inputs and the label per frame and spine SKU."""
    return mdl.model_matrix(feature_table(_inputs(spark, data_dir), P), N)


def _fit(spark: SparkSession, data_dir: str, name: str) -> jobs.ForecastRun:
    return jobs.fit_and_forecast(spark, _inputs(spark, data_dir), run_dir(spark, name), P)


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree fit; the prediction for every spine SKU's scoring row."""
    return _fit(spark, data_dir, "gbt_predict").predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the thirty model inputs in the fitted regressor."""
    return _fit(spark, data_dir, "feature_importance").importances


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast job: preparation, features, one fit, importances and the delivered file."""
    return jobs.forecast_job(spark, data_dir, run_dir(spark, "forecast"), P).forecast


def rule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five weeks per spine SKU from the recency score, written as the delivered file and read back."""
    return jobs.write_rule_forecast(spark, _inputs(spark, data_dir), f"{run_dir(spark, 'rule_forecast')}/forecast", P)


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast added up for purchasing: per SKU, goods, brand, category level and in total."""
    weeks = jobs.forecast_job(spark, data_dir, run_dir(spark, "demand_plan"), P).forecast
    return plan_levels(weeks, _catalog(spark, data_dir))


def factor_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's season and week factors beside those observed a year earlier."""
    return factors.factor_review(_sales(spark, data_dir), _catalog(spark, data_dir),
                                 read_table(spark, data_dir, "goodsinfo"), P)


def spine_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution shift of each model feature between the training and the scoring frame."""
    return feature_drift(model_matrix(spark, data_dir), mdl.model_features(N))


def weekly_goods_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed weekly units of each goods over the whole history."""
    weeks = goods_weeks(weekly_sales(spark, data_dir), read_table(spark, data_dir, "goods_sku_relation"))
    return smooth_history(weeks, "goods_id").where("goods_id is not null")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per method and horizon week after refitting on older weeks."""
    return jobs.backtest(spark, data_dir, run_dir(spark, "forecast_backtest"), P)


# ---- streams ---------------------------------------------------------------------

def stream_stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows staged by a restartable stream."""
    base = resume_dir(spark, "stream_stage_sales", data_dir)
    return streams.stream_stage_sales(spark, table_path(data_dir, "goodsale"), f"{base}/out", f"{base}/checkpoint",
                                      P.anchor)


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per SKU kept current by a stream."""
    base = resume_dir(spark, "stream_weekly_sales", data_dir)
    return streams.stream_weekly_sales(spark, table_path(data_dir, "goodsale"), f"{base}/out", f"{base}/checkpoint",
                                       P.anchor)


def stream_weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly traffic per goods kept current by a stream."""
    base = resume_dir(spark, "stream_weekly_traffic", data_dir)
    return streams.stream_weekly_traffic(spark, table_path(data_dir, "goodsdaily"), f"{base}/out",
                                         f"{base}/checkpoint", P.anchor)
