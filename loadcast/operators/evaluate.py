"""Forecast errors per model and series.

All metrics are plain aggregates over ``(actual, prediction)`` pairs grouped
by the series keys, so they combine map-side and shuffle one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ZERO_ACTUAL = 0.1
BAND_Z = 1.96


def mae() -> F.Column:
    return F.avg(F.abs(F.col("y") - F.col("yhat")))


def absolute_percentage_error(y: F.Column, yhat: F.Column, zero: float = ZERO_ACTUAL) -> F.Column:
    """The error of one forecast as a fraction of the actual value; an actual of zero counts as ``zero``."""
    z = F.when(y == 0, F.lit(zero)).otherwise(y)
    return F.abs(z - yhat) / F.abs(z)


def mape(zero: float = ZERO_ACTUAL) -> F.Column:
    """Mean absolute percentage error as a fraction; zero actuals count as ``zero``."""
    return F.avg(absolute_percentage_error(F.col("y"), F.col("yhat"), zero))


def scores(pairs: DataFrame, keys=("series_id", "metric")) -> DataFrame:
    """MAE, MAPE and the number of scored rows per key (rows with a prediction)."""
    scored = pairs.where(F.col("yhat").isNotNull())
    return scored.groupBy(*keys).agg(mae().alias("mae"), mape().alias("mape"),
                                     F.count("*").alias("n_test"))


def error_metrics(pairs: DataFrame, keys=("series_id", "metric"), z: float = BAND_Z) -> DataFrame:
    """MAE, MAPE, MSE, RMSE, R squared and a ``z``-sigma residual band per key.

    R squared is ``1 - SSE / SST`` and may be negative; it is NULL when the
    actuals are constant.  The band is ``z`` times the population standard
    deviation of the residuals.
    """
    scored = pairs.where(F.col("yhat").isNotNull())
    scored = scored.withColumn("_e", F.col("y") - F.col("yhat")).withColumn(
        "_ybar", F.avg("y").over(Window.partitionBy(*keys)))
    agg = scored.groupBy(*keys).agg(
        mae().alias("mae"), mape().alias("mape"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        F.sum((F.col("y") - F.col("_ybar")) * (F.col("y") - F.col("_ybar"))).alias("_sst"),
        (F.min("y") < F.max("y")).alias("_varies"), F.stddev_pop("_e").alias("_sd"))
    return agg.select(*keys, "mae", "mape", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_varies"), 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                      (F.lit(z) * F.col("_sd")).alias("band"))


def residual_band(pairs: DataFrame, calibration: DataFrame | None = None,
                  keys=("series_id", "metric"), z: float = BAND_Z) -> DataFrame:
    """Prediction plus and minus ``z`` population standard deviations of residuals.

    The deviation comes from ``calibration`` pairs when given (for example a
    validation split), else from ``pairs`` themselves.
    """
    source = calibration if calibration is not None else pairs
    sd = (source.where(F.col("yhat").isNotNull())
          .groupBy(*keys).agg(F.stddev_pop(F.col("y") - F.col("yhat")).alias("_sd")))
    return (pairs.join(sd, list(keys), "left")
            .withColumn("lower", F.col("yhat") - F.lit(z) * F.col("_sd"))
            .withColumn("upper", F.col("yhat") + F.lit(z) * F.col("_sd"))
            .drop("_sd"))
