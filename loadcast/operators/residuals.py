"""Checks of a model's residuals: the points behind four plots, and tests of what a good model leaves.

All take ``residuals`` (series_id, metric, ts, e) of any model.  Residuals that
hardly vary (standard deviation below 1e-9) have no shape to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.normal import chi_square_tail, normal_density, normal_quantile
from loadcast.operators.diagnostics import autocorrelation
from loadcast.workspace import materialize

KEYS = ("series_id", "metric")
LEAST_SPREAD = 1e-9
BINS, DENSITY_POINTS, DENSITY_EDGE, LAGS = 10, 50, 3.92, 10
#: Tail probabilities below this are given as 0.
LEAST_P = 1e-10


def _standardised(residuals: DataFrame, keys) -> DataFrame:
    """Residuals as z, with their number n and lowest and highest z."""
    shape = (residuals.groupBy(*keys).agg(F.count("e").alias("n"), F.avg("e").alias("_mean"), F.stddev_pop("e").alias("_sd"),
                                          F.min("e").alias("_low"), F.max("e").alias("_high")).where(F.col("_sd") >= LEAST_SPREAD))
    z = lambda c: (F.col(c) - F.col("_mean")) / F.col("_sd")
    return residuals.where("e is not null").join(shape, list(keys)).select(*keys, "ts", "n", z("e").alias("z"), z("_low").alias("low"), z("_high").alias("high"))


def _quantiles(z: DataFrame, keys) -> DataFrame:
    """Each z beside the normal quantile of its rank.

    Ranks come from the counts of narrow steps of z and the order within a
    step, so no task sorts a whole series.
    """
    stepped = z.select(*keys, "n", "z", F.floor(F.greatest(F.lit(-40.0), F.least(F.lit(40.0), F.col("z") * 8))).alias("_step"))
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    starts = stepped.groupBy(*keys, "_step").count().select(*keys, "_step", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_step").orderBy("z"))
    point = F.col("_before") + F.col("_within")
    return (stepped.withColumn("_within", within).join(starts, [*keys, "_step"])
            .select(*keys, F.lit("quantile").alias("plot"), point.alias("point"), normal_quantile(point / (F.col("n") + 1)).alias("x"), F.col("z").alias("y")))


def _histogram(z: DataFrame, keys) -> DataFrame:
    width = (F.col("high") - F.col("low")) / BINS
    number = F.least(F.floor((F.col("z") - F.col("low")) / width), F.lit(BINS - 1))
    bins = z.groupBy(*keys, "n", "low", "high").agg(*[F.count_if(number == k).alias(f"_{k}") for k in range(BINS)])
    points = F.array(*[F.struct(F.lit(k + 1).alias("point"), (F.col("low") + k * width).alias("x"), (F.col(f"_{k}") / F.col("n") / width).alias("y")) for k in range(BINS)])
    return bins.select(*keys, F.lit("histogram").alias("plot"), F.inline(points))


def _density(z: DataFrame, keys) -> DataFrame:
    at = [DENSITY_EDGE * (2 * k / (DENSITY_POINTS - 1) - 1) for k in range(DENSITY_POINTS)]
    width = F.pow("n", F.lit(-0.2)) * F.sqrt(F.col("n") / (F.col("n") - 1))
    spread = z.select(*keys, "z", width.alias("_width"))
    means = spread.groupBy(*keys).agg(*[F.avg(normal_density((F.lit(x) - F.col("z")) / F.col("_width")) / F.col("_width")).alias(f"_{k}") for k, x in enumerate(at)])
    points = F.array(*[F.struct(F.lit(k + 1).alias("point"), F.lit(x).alias("x"), F.col(f"_{k}").alias("y")) for k, x in enumerate(at)])
    return means.select(*keys, F.lit("density").alias("plot"), F.inline(points))


def residual_plots(residuals: DataFrame, keys=KEYS) -> DataFrame:
    """The points (plot, point from 1 by x, x, y) of four plots of standardised residuals.

    ``quantile``: each residual over the normal quantile of its rank.
    ``histogram``: the share of 10 equal bins over their width, at their lower edge.
    ``density``: a kernel estimate with normal kernels at 50 places.
    ``correlogram``: autocorrelation at lags 0 to 10.
    Series whose residuals hardly vary have no points.
    """
    z = materialize(_standardised(residuals, keys), "standardised_residuals")
    acf = autocorrelation(z.withColumnRenamed("z", "y"), keys, max_lag=LAGS)
    correlogram = acf.select(*keys, F.lit("correlogram").alias("plot"), (F.col("lag") + 1).alias("point"), F.col("lag").cast("double").alias("x"), F.col("acf").alias("y"))
    plots = [_quantiles(z, keys), _histogram(z, keys), _density(z, keys), correlogram]
    shaped = [p.select(*keys, "plot", F.col("point").cast("int"), "x", "y") for p in plots]
    return shaped[0].unionByName(shaped[1]).unionByName(shaped[2]).unionByName(shaped[3])


def residual_tests(residuals: DataFrame, keys=KEYS) -> DataFrame:
    """Normality, remaining autocorrelation and changing variance of each series' residuals.

    Jarque-Bera over skew and kurtosis (3 for a normal distribution), Ljung-Box
    over the first lag, each with its tail probability, and the squares of the
    last third of the residuals over those of the first.  All are NULL where residuals hardly vary.
    """
    place, total = F.row_number().over(Window.partitionBy(*keys).orderBy("ts")), F.count("*").over(Window.partitionBy(*keys))
    third = F.round(F.col("_n") / 3)
    placed = residuals.where("e is not null").select(*keys, "ts", "e", place.alias("_at"), total.alias("_n"))
    squares = lambda some: F.sum(F.when(some, F.col("e") * F.col("e")))
    varies = F.stddev_pop("e") >= LEAST_SPREAD
    shape = placed.groupBy(*keys).agg(
        F.count("*").alias("n"), varies.alias("_varies"), F.when(varies, F.skewness("e")).alias("skew"), F.when(varies, F.kurtosis("e") + 3).alias("kurtosis"),
        F.when(varies, F.try_divide(squares(F.col("_at") > F.col("_n") - third), squares(F.col("_at") <= third))).alias("variance_ratio"))
    first = autocorrelation(placed.select(*keys, "ts", F.col("e").alias("y")), keys, max_lag=1).where("lag = 1").select(*keys, F.col("acf").alias("_r"))
    n, r = F.col("n"), F.col("_r")
    jarque_bera = n / 6 * (F.pow("skew", F.lit(2)) + F.pow(F.col("kurtosis") - 3, F.lit(2)) / 4)
    tested = shape.join(first, list(keys), "left").withColumns({"jarque_bera": jarque_bera, "ljung_box": F.when(F.col("_varies"), n * (n + 2) * r * r / (n - 1))})
    tail = lambda c, degrees: F.when(chi_square_tail(F.col(c), degrees) >= LEAST_P, chi_square_tail(F.col(c), degrees)).when(F.col(c).isNotNull(), 0.0)
    return tested.select(*keys, "n", "skew", "kurtosis", "jarque_bera", tail("jarque_bera", 2).alias("jb_p"), "ljung_box", tail("ljung_box", 1).alias("lb_p"), "variance_ratio")
