"""Additive-model jobs and the combined forecast timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import additive as AD
from loadcast.operators import baseline as B
from loadcast.operators import evaluate as E
from loadcast.operators import residuals as R
from loadcast.operators import series as SE
from loadcast.plans.series import long_series
from loadcast.workspace import cut_lineage, materialize, run_dir

KEYS = ["series_id", "metric"]


def additive_data(spark: SparkSession, tables: str) -> DataFrame:
    """All history as training (no start date) and the last 96 hours as test."""
    return SE.holdout_split(long_series(spark, tables), train_from=None)


def _additive(spark: SparkSession, tables: str) -> DataFrame:
    return cut_lineage(AD.additive_fit(additive_data(spark, tables)))


def additive_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, forecast the 96-hour holdout with 80% bounds, score; forecasts are written."""
    fitted = _additive(spark, tables)
    out = run_dir(spark, "additive_model")
    fitted.write.mode("overwrite").partitionBy("series_id", "metric").parquet(f"{out}/forecasts")
    test = fitted.where(F.col("segment") == "test")
    scores = E.scores(test).withColumn("model", F.lit("fb_prophet"))
    status = fitted.groupBy(*KEYS).agg(F.first("status").alias("status"), F.first("error").alias("error"))
    result = status.join(scores, KEYS, "left").select("model", *KEYS, "status", "error", "mae", "mape",
                                                      F.col("n_test").cast("long"))
    result.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def additive_components(spark: SparkSession, tables: str) -> DataFrame:
    """Trend, daily, weekly and yearly seasonality and regressor effect per hour."""
    return _additive(spark, tables).where(F.col("status") == "ok").select(
        *KEYS, "ts", "segment", "trend", "daily", "weekly", "yearly", "regressors", "yhat")


def additive_residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """How well each additive model fits its training hours: the points of four residual plots, each with the series' residual tests."""
    fitted = AD.additive_fit(additive_data(spark, tables)).where("status = 'ok' and segment = 'train'")
    residuals = materialize(fitted.select(*KEYS, "ts", (F.col("y") - F.col("yhat")).alias("e")), "additive_residuals")
    return R.residual_plots(residuals).join(R.residual_tests(residuals), KEYS)


def forecast_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Training values, test actuals and each model's forecasts with bounds, per series.

    Rows ``(model, series_id, metric, segment, ts, value, lower, upper)``: the
    baseline and the additive model forecast the same series' last hours.
    """
    split = B.baseline_holdout(long_series(spark, tables))
    base_fc = B.seasonal_mean_forecast(split)
    base = B.timeline(split, base_fc).select(F.lit("algorithmic_approach").alias("model"), *KEYS,
                                             "segment", "ts", "value",
                                             F.lit(None).cast("double").alias("lower"),
                                             F.lit(None).cast("double").alias("upper"))
    fitted = _additive(spark, tables).where(F.col("status") == "ok")
    observed = fitted.select(F.lit("fb_prophet").alias("model"), *KEYS, "segment", "ts",
                             F.col("y").alias("value"), F.lit(None).cast("double").alias("lower"),
                             F.lit(None).cast("double").alias("upper"))
    predicted = fitted.where(F.col("segment") == "test").select(
        F.lit("fb_prophet").alias("model"), *KEYS, F.lit("forecast").alias("segment"), "ts",
        F.col("yhat").alias("value"), "lower", "upper")
    return base.unionByName(observed).unionByName(predicted)
