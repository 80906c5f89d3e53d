"""End-to-end jobs: preparation, forecast, rule-based forecast and backtest.

Jobs hand data to each other through written tables, never through the
driver: the preparation job writes staged facts, the forecast job reads them,
writes its feature table once and reads it back for both fitting and
scoring, which also cuts the lineage a lost executor would have to replay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import Preset
from weekcast.functions.dates import week_of
from weekcast.operators import catalog as cat
from weekcast.operators import model as mdl
from weekcast.operators.forecast import FORECAST_COLUMNS, season_adjust, spread_horizon
from weekcast.operators.intervals import coverage_of, error_quantiles, with_ranges
from weekcast.operators.reconcile import reconcile
from weekcast.operators.staging import (STAGED_DAILY_COLUMNS, STAGED_SALES_COLUMNS, stage_daily,
                                        stage_sales)
from weekcast.plans.features import Inputs, feature_table, frame_table
from weekcast.session import materialize
from weekcast.sources import day_sums
from weekcast.sources.forecast_file import read_forecast, write_forecast_text
from weekcast.sources.staging import read_staged, write_staged
from weekcast.sources.tables import read_table

FORECAST_SCHEMA = [("sku_id", "string")] + [(f"week{i}", "double") for i in range(1, 6)]


@dataclass(frozen=True)
class StagedPaths:
    sales: str
    daily: str


def prepare_facts(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset,
                  file_format: str = "parquet") -> tuple[StagedPaths, DataFrame]:
    """Stage raw sales (all SKUs, partitioned by week) and spine traffic (stored order kept).

    The raw tables are parquet, or header CSV with ``file_format="csv"``.  Both
    outputs are replaced on a rerun.  Returns the paths and a manifest
    ``(staged_table, own_week, record_count, measure_total)`` computed from the
    written tables, so it describes what was actually stored.
    """
    paths = StagedPaths(f"{out_dir}/staged_sales", f"{out_dir}/staged_daily")
    relation = read_table(spark, data_dir, "goods_sku_relation", file_format=file_format)
    spine = read_table(spark, data_dir, "target_skus", file_format=file_format)
    sales = stage_sales(read_table(spark, data_dir, "goodsale", file_format=file_format), preset.anchor)
    traffic = read_table(spark, data_dir, "goodsdaily", keep_order=True, file_format=file_format)
    daily = stage_daily(traffic, spine, relation, preset.anchor)
    write_staged(sales, paths.sales, partition_by="own_week")
    write_staged(daily, paths.daily)
    return paths, manifest(spark, paths)


MOST_PARTS = 30


def refresh_weekly_sales(sales: DataFrame, folder: str, preset: Preset) -> DataFrame:
    """Units and record count per ``(sku_id, own_week)``, from sums per day kept in ``folder``.

    ``sales`` are staged sales.  Only days that changed since the last call are grouped by SKU
    again; late, repeated, corrected and removed records all count.
    """
    spark = sales.sparkSession
    day_sums.update(sales, folder, ["sku_id"], ["goods_num"])
    day_sums.compact(spark, folder, ["sku_id"], ["goods_num"], MOST_PARTS)
    week = week_of(F.col("data_date"), preset.anchor)
    return (day_sums.read(spark, folder, ["sku_id"], ["goods_num"]).groupBy("sku_id", week.alias("own_week"))
            .agg(F.sum("goods_num").alias("units"), F.sum("record_count").alias("record_count")))


def manifest(spark: SparkSession, paths: StagedPaths) -> DataFrame:
    def per_week(df: DataFrame, table: str, measure: str) -> DataFrame:
        return (df.groupBy("own_week")
                .agg(F.count(F.lit(1)).alias("record_count"),
                     F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("measure_total"))
                .select(F.lit(table).alias("staged_table"), F.col("own_week").cast("int").alias("own_week"),
                        "record_count", "measure_total"))
    sales = read_staged(spark, paths.sales, STAGED_SALES_COLUMNS)
    daily = read_staged(spark, paths.daily, STAGED_DAILY_COLUMNS)
    return per_week(sales, "sales", "goods_num").unionByName(per_week(daily, "daily", "goods_click"))


def staged_inputs(spark: SparkSession, data_dir: str, paths: StagedPaths, file_format: str = "parquet") -> Inputs:
    return Inputs(read_staged(spark, paths.sales, STAGED_SALES_COLUMNS),
                  read_staged(spark, paths.daily, STAGED_DAILY_COLUMNS),
                  read_table(spark, data_dir, "goods_sku_relation", file_format=file_format),
                  read_table(spark, data_dir, "goodsinfo", file_format=file_format),
                  read_table(spark, data_dir, "target_skus", file_format=file_format))


@dataclass(frozen=True)
class ForecastRun:
    forecast: DataFrame
    predictions: DataFrame
    importances: DataFrame
    matrix: DataFrame
    model: PipelineModel


def fit_and_forecast(spark: SparkSession, inp: Inputs, out_dir: str, preset: Preset,
                     n_trees: int | None = None) -> ForecastRun:
    """Feature table (written once), one fitted model, importances, and the five-week forecast file."""
    features_path = f"{out_dir}/features"
    matrix_cols = mdl.model_matrix(feature_table(inp, preset), preset.n_lags)
    matrix_cols.write.mode("overwrite").parquet(features_path)
    # Spine-sized and read by both the fit and the scoring, so kept in memory (spilling to disk).
    matrix = spark.read.parquet(features_path).persist(StorageLevel.MEMORY_AND_DISK)
    model = mdl.fit_regressor(matrix, preset, n_trees)
    model.write().overwrite().save(f"{out_dir}/model")
    names = mdl.model_features(preset.n_lags)
    imp = mdl.importances(spark, model, names)
    imp.write.mode("overwrite").parquet(f"{out_dir}/importances")
    predictions = mdl.predict(model, matrix)
    catalog = cat.sku_catalog(inp.relation, inp.info)
    weeks = spread_horizon(predictions, season_adjust(inp.spine, catalog, preset), preset)
    write_forecast_text(weeks, f"{out_dir}/forecast", FORECAST_COLUMNS)
    matrix.unpersist()  # later readers take it from its file
    return ForecastRun(read_forecast(spark, f"{out_dir}/forecast", FORECAST_SCHEMA), predictions,
                       spark.read.parquet(f"{out_dir}/importances"), matrix, model)


def forecast_job(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset,
                 n_trees: int | None = None, file_format: str = "parquet") -> ForecastRun:
    """Preparation, feature table, fit, importances and the delivered forecast, in that order."""
    paths, _ = prepare_facts(spark, data_dir, f"{out_dir}/staged", preset, file_format)
    return fit_and_forecast(spark, staged_inputs(spark, data_dir, paths, file_format), out_dir, preset, n_trees)


def rule_forecast(inp: Inputs, preset: Preset, frames: DataFrame | None = None) -> DataFrame:
    """Five weeks per spine SKU from the scoring frame's recency score instead of a model.

    ``frames`` are frames that a job has already computed from ``inp``, so that sales are not read again for them.
    """
    if frames is None:
        frames = frame_table(inp, preset, with_traffic=False, with_launch=False, shared=False)
    score = frames.where(F.col("frame") == "score").select("sku_id", F.col("recency_score").alias("prediction"))
    catalog = cat.sku_catalog(inp.relation, inp.info)
    return spread_horizon(score, season_adjust(inp.spine, catalog, preset), preset)


def write_rule_forecast(spark: SparkSession, inp: Inputs, out_dir: str, preset: Preset) -> DataFrame:
    """Write :func:`rule_forecast` as the delivered text file and read it back."""
    write_forecast_text(rule_forecast(inp, preset), out_dir, FORECAST_COLUMNS)
    return read_forecast(spark, out_dir, FORECAST_SCHEMA)


def past_inputs(spark: SparkSession, data_dir: str, past: Preset) -> tuple[Inputs, DataFrame]:
    """What was known at the anchor of ``past``, and all staged sales, in which later weeks are negative."""
    relation = read_table(spark, data_dir, "goods_sku_relation")
    spine = read_table(spark, data_dir, "target_skus")
    all_sales = stage_sales(read_table(spark, data_dir, "goodsale"), past.anchor)
    daily = stage_daily(read_table(spark, data_dir, "goodsdaily", keep_order=True), spine, relation, past.anchor)
    return Inputs(all_sales.where(F.col("own_week") >= 0), daily.where(F.col("own_week") >= 0), relation,
                  read_table(spark, data_dir, "goodsinfo"), spine), all_sales


def staged_past(inp: Inputs, weeks_back: int) -> tuple[Inputs, DataFrame]:
    """:func:`past_inputs` taken from tables that are already staged: weeks are only counted from an earlier anchor."""
    sales, daily = (facts.withColumn("own_week", F.col("own_week") - weeks_back) for facts in (inp.sales, inp.daily))
    return replace(inp, sales=sales.where(F.col("own_week") >= 0), daily=daily.where(F.col("own_week") >= 0)), sales


def past_forecasts(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset, weeks_back: int = 11,
                   n_trees: int | None = None, staged: Inputs | None = None) -> DataFrame:
    """Refit with the anchor moved back: ``method, sku_id, horizon_week, f, a``, forecast beside what was sold.

    Features see only history up to the moved anchor.  The scoring frame
    implies week ``-7``, so forecast week h is compared with week ``-(6 + h)``
    relative to the moved anchor; ``weeks_back = 11`` makes week 5 end at the
    real anchor.  Methods: the regressor's forecast, the rule forecast, and
    the trailing eight-week mean as a naive yardstick, each over every spine
    SKU (no sale in a week counts as 0 units).  ``staged`` are tables that a job has
    already staged for ``preset``, so that the raw ones are not read again.
    """
    past = preset.shifted(weeks_back)
    inp, all_sales = staged_past(staged, weeks_back) if staged else past_inputs(spark, data_dir, past)
    run = fit_and_forecast(spark, inp, out_dir, past, n_trees)
    rule = rule_forecast(inp, past, run.matrix)
    naive_mean = (run.matrix.where(F.col("frame") == "score")
                  .select("sku_id", *[F.col("mean_sale").alias(f"week{i}") for i in range(1, 6)]))
    horizon = [(h, -(6 + h)) for h in range(1, 6)]
    actual = (all_sales.where(F.col("own_week").isin([w for _, w in horizon]))
              .groupBy("sku_id").agg(*[F.coalesce(F.sum(F.when(F.col("own_week") == w, F.col("goods_num"))), F.lit(0))
                                       .alias(f"actual{h}") for h, w in horizon]))
    methods = {"regressor": run.forecast, "rule": rule, "trailing_mean": naive_mean}
    pairs = None
    for name, fc in methods.items():
        joined = inp.spine.select("sku_id").join(fc, "sku_id", "left").join(actual, "sku_id", "left")
        per_week = [F.struct(F.lit(h).alias("horizon_week"),
                             F.coalesce(F.col(f"week{h}"), F.lit(0.0)).alias("f"),
                             F.coalesce(F.col(f"actual{h}"), F.lit(0)).cast("double").alias("a"))
                    for h, _ in horizon]
        part = joined.select(F.lit(name).alias("method"), "sku_id", F.inline(F.array(*per_week)))
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs


def backtest(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset, weeks_back: int = 11,
             n_trees: int | None = None) -> DataFrame:
    """Error of :func:`past_forecasts`, one row per method and horizon week."""
    err = F.col("f") - F.col("a")
    return (past_forecasts(spark, data_dir, out_dir, preset, weeks_back, n_trees).groupBy("method", "horizon_week")
            .agg(F.count(F.lit(1)).alias("skus"), F.sum("a").alias("actual_units"),
                 F.sum("f").alias("forecast_units"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias")))


def _by_week(forecast: DataFrame, *columns: str) -> DataFrame:
    """One row per SKU and forecast week 1 to 5."""
    return forecast.select("sku_id", *columns, F.inline(F.array(*[
        F.struct(F.lit(i).alias("week"), F.col(f"week{i}").alias("forecast")) for i in range(1, 6)])))


@dataclass(frozen=True)
class IntervalRun:
    intervals: DataFrame
    coverage: DataFrame


def forecast_intervals(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset,
                       n_trees: int | None = None) -> IntervalRun:
    """A range around every forecast, and how well such ranges held for SKUs that they weren't made from.

    Ranges come from the errors of :func:`past_forecasts`.  The coverage report is
    one row per week: SKUs of the fifth that was left out, and how many of them
    sold within ranges made from the rest.  It is also written to ``coverage``.
    Past and present forecasts read the same staged tables.
    """
    paths, _ = prepare_facts(spark, data_dir, f"{out_dir}/now/staged", preset)
    inp = staged_inputs(spark, data_dir, paths)
    past = materialize(past_forecasts(spark, data_dir, f"{out_dir}/past", preset, n_trees=n_trees, staged=inp)
                       .where(F.col("method") == "regressor")
                       .select("sku_id", F.col("horizon_week").alias("week"), F.col("f").alias("forecast"), F.col("a").alias("sold")))
    coverage_of(past).write.mode("overwrite").parquet(f"{out_dir}/coverage")
    weeks = _by_week(fit_and_forecast(spark, inp, f"{out_dir}/now", preset, n_trees).forecast)
    ranges = with_ranges(weeks, error_quantiles(past)).select("sku_id", "week", "forecast", "lower", "upper")
    return IntervalRun(ranges, spark.read.parquet(f"{out_dir}/coverage"))


def reconciled_forecast(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset,
                        n_trees: int | None = None) -> DataFrame:
    """The forecasts of one fitted model, made to agree with category and market forecasts from the recency score."""
    paths, _ = prepare_facts(spark, data_dir, f"{out_dir}/staged", preset)
    inp = staged_inputs(spark, data_dir, paths)
    run = fit_and_forecast(spark, inp, out_dir, preset, n_trees)
    score = run.matrix.where(F.col("frame") == "score").select("sku_id", "recency_score")
    factor = F.get(F.array(*map(F.lit, preset.horizon_factors)), F.col("week") - 1)
    skus = _by_week(run.forecast.join(score, "sku_id", "left"), "recency_score").withColumn("demand", F.col("recency_score") * factor)
    return reconcile(skus, cat.sku_catalog(inp.relation, inp.info))


def units_of_known(sales: DataFrame, week: int) -> DataFrame:
    """``sku_id, units``: what each SKU sold in ``week``, for SKUs with a sale in week 0 or before.  One pass over sales."""
    units = F.sum(F.when(F.col("own_week") == week, F.col("goods_num")))
    return (sales.groupBy("sku_id").agg(F.max("own_week").alias("first_week"), F.coalesce(units, F.lit(0)).alias("units"))
            .where("first_week >= 0").select("sku_id", "units"))


def tune_regressor(spark: SparkSession, data_dir: str, out_dir: str, preset: Preset, weeks_back: int = 7,
                   depths: Sequence[int] = (3, 6), rates: Sequence[float] = (0.1, 0.3), n_trees: int | None = None) -> DataFrame:
    """Error of each tree depth and learning rate on a week that no model has seen; the best one is ``chosen``.

    Models learn from what was known ``weeks_back`` weeks before the anchor and predict
    the units of the week that ends at the anchor.  Scored are spine SKUs that had
    sold by then; a SKU without a sale in that week sold 0.  ``baseline_rmse`` is the
    error of the mean training label.  One number per model reaches the driver.
    """
    past = preset.shifted(weeks_back)
    inp, all_sales = past_inputs(spark, data_dir, past)
    mdl.model_matrix(feature_table(inp, past), past.n_lags).write.mode("overwrite").parquet(f"{out_dir}/features")
    matrix = spark.read.parquet(f"{out_dir}/features").persist(StorageLevel.MEMORY_AND_DISK)
    truth = materialize(inp.spine.select("sku_id").join(units_of_known(all_sales, -weeks_back), "sku_id"))

    def rmse(predicted: DataFrame) -> tuple[int, float]:
        error = F.col("prediction") - F.col("units")
        return tuple(truth.join(predicted, "sku_id").agg(F.count(F.lit(1)), F.sqrt(F.avg(error * error))).first())

    mean = mdl.training_rows(matrix).agg(F.avg("label")).first()[0]
    skus, baseline = rmse(truth.select("sku_id", F.lit(mean).cast("double").alias("prediction")))
    rows = []
    for depth in sorted(depths):
        for rate in sorted(rates):
            model = mdl.fit_regressor(matrix, replace(past, max_depth=depth, learning_rate=rate), n_trees)
            rows.append((depth, rate, skus, rmse(mdl.predict(model, matrix))[1], baseline))
    matrix.unpersist()
    best = min(rows, key=lambda r: r[3])  # the first of equals has the smaller depth, then rate
    return spark.createDataFrame([(*r, r is best) for r in rows], "depth int, learning_rate double, skus bigint, rmse double, "
                                                                  "baseline_rmse double, chosen boolean")
