"""Results for planning the assortment: classes, patterns, launches, prices, new SKUs, tuning and ranges.

One function per result, each taking ``(spark, data_dir)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import STANDARD
from weekcast.operators import assortment, lookalikes, panel
from weekcast.operators.catalog import sku_catalog
from weekcast.operators.smoother_fit import fit_ratio, sku_series
from weekcast.operators.staging import stage_all_daily, stage_sales
from weekcast.plans import jobs
from weekcast.session import resume_dir, run_dir
from weekcast.sources.tables import read_table

P = STANDARD


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(read_table(spark, data_dir, "goodsale"), P.anchor)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_catalog(read_table(spark, data_dir, "goods_sku_relation"), read_table(spark, data_dir, "goodsinfo"))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, rank and class of every SKU sold in the last year."""
    return assortment.abc_classes(_sales(spark, data_dir))


def intermittent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling pattern and smoothed weekly units of every SKU that ever sold."""
    return assortment.intermittent_demand(panel.weekly_sales(_sales(spark, data_dir)))


def launch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and relaunches of every goods with clicks and units of the first four weeks."""
    return assortment.launch_history(stage_all_daily(read_table(spark, data_dir, "goodsdaily"), P.anchor),
                                     _sales(spark, data_dir), read_table(spark, data_dir, "goods_sku_relation"))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the units of each goods react to its price."""
    return assortment.price_response(_sales(spark, data_dir), read_table(spark, data_dir, "goods_sku_relation"))


# SKUs first sold in this span were new then and have five full weeks of sales since.
FIRST_START, LAST_START = dt.date(2017, 3, 1), dt.date(2018, 2, 10)


def new_sku_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five weeks of every spine SKU that never sold, from the starts of similar SKUs."""
    return lookalikes.new_sku_forecast(read_table(spark, data_dir, "target_skus"), _sales(spark, data_dir),
                                       _catalog(spark, data_dir), FIRST_START, LAST_START)


def smoother_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoother's most likely variance ratio in each top category."""
    series = sku_series(panel.weekly_sales(_sales(spark, data_dir)))
    category = _catalog(spark, data_dir).select("sku_id", "cat_level1_id")
    fitted = fit_ratio(series.join(category, "sku_id", "left"), "cat_level1_id")
    return fitted.select("cat_level1_id", F.col("members").alias("skus"), "ratio", "gain")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and range of every spine SKU and week; the coverage report is written beside the run's files."""
    return jobs.forecast_intervals(spark, data_dir, run_dir(spark, "forecast_intervals"), P).intervals


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of SKUs, categories and the market that add up."""
    return jobs.reconciled_forecast(spark, data_dir, run_dir(spark, "reconciled_forecast"), P)


def tune_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of four regressor settings on an unseen week, and the best of them."""
    return jobs.tune_regressor(spark, data_dir, run_dir(spark, "tune_regressor"), P)


def refreshed_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per SKU; a later call over the same folder groups only the days that changed since."""
    return jobs.refresh_weekly_sales(_sales(spark, data_dir), resume_dir(spark, "refreshed_weekly_sales", data_dir), P)
