"""Decomposition, autocorrelation and stationarity queries over the prepared series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import diagnostics as D
from loadcast.operators import residuals as R
from loadcast.operators import series as SE
from loadcast.operators.baseline import history_residuals
from loadcast.operators.hourly import MEASURES
from loadcast.plans import sql_parts as S
from loadcast.plans.series import long_series
from loadcast.sources import tables as T
from loadcast.workspace import materialize, read_partitioned, run_dir


def _cma_terms() -> str:
    terms = ["lag(y, 12) OVER w / 2"] + [
        (f"lag(y, {-k}) OVER w" if k < 0 else ("y" if k == 0 else f"lead(y, {k}) OVER w"))
        for k in range(-11, 12)] + ["lead(y, 12) OVER w / 2"]
    return "(" + " + ".join(terms) + ") / 24.0"


_FLOORED = S.PREPARED_CTE + f""",
floored AS (
  SELECT series_id, metric, ts, CASE WHEN y <= 0 THEN 0.01 ELSE y END AS y FROM long),
cma AS (
  SELECT series_id, metric, ts, y, {_cma_terms()} AS trend,
         (row_number() OVER w - 1) % 24 AS phase
  FROM floored WINDOW w AS (PARTITION BY series_id, metric ORDER BY ts))"""


def _decompose_sql(mult: bool) -> str:
    detr = "y / trend" if mult else "y - trend"
    cen = "s / c" if mult else "s - c"
    resid = "y / (trend * seasonal)" if mult else "y - trend - seasonal"
    return "WITH " + _FLOORED + f""",
pm AS (SELECT series_id, metric, phase, avg({detr}) AS s FROM cma WHERE trend IS NOT NULL GROUP BY ALL),
sea AS (SELECT series_id, metric, phase, {cen} AS seasonal
        FROM pm JOIN (SELECT series_id, metric, avg(s) AS c FROM pm GROUP BY ALL) USING (series_id, metric))
SELECT c.series_id, c.metric, c.ts, c.y AS observed, c.trend, s.seasonal,
       CASE WHEN c.trend IS NOT NULL THEN {resid.replace('y', 'c.y').replace('trend', 'c.trend').replace('seasonal', 's.seasonal')} END AS residual
FROM cma c LEFT JOIN sea s USING (series_id, metric, phase)"""


CENTERED_MOVING_AVERAGE_SQL = "WITH " + _FLOORED + "\nSELECT series_id, metric, ts, trend FROM cma"
DECOMPOSE_ADDITIVE_SQL = _decompose_sql(False)
DECOMPOSE_MULTIPLICATIVE_SQL = _decompose_sql(True)

AUTOCORRELATION_SQL = "WITH " + S.PREPARED_CTE + """,
d AS (SELECT series_id, metric, ts, y - avg(y) OVER (PARTITION BY series_id, metric) AS d,
             count(*) OVER (PARTITION BY series_id, metric) AS n FROM long WHERE y IS NOT NULL),
lags AS (SELECT DISTINCT series_id, metric, n, unnest(range(0, CAST(least(ceil(10 * log10(n)), n - 1) AS BIGINT) + 1)) AS lag FROM d),
num AS (
  SELECT l.series_id, l.metric, l.lag, l.n,
         (SELECT sum(a.d * b.d) FROM d a JOIN d b ON a.series_id = b.series_id AND a.metric = b.metric
                 AND b.ts = a.ts - l.lag * INTERVAL 1 HOUR
          WHERE a.series_id = l.series_id AND a.metric = l.metric) AS num,
         (SELECT sum(d * d) FROM d WHERE d.series_id = l.series_id AND d.metric = l.metric) AS den
  FROM lags l),
acf AS (SELECT series_id, metric, CAST(lag AS INTEGER) AS lag, n,
               CASE WHEN den > 0 THEN coalesce(num, 0) / den END AS acf FROM num),
banded AS (
  SELECT *, coalesce(sum(CASE WHEN lag > 0 THEN acf * acf END) OVER (PARTITION BY series_id, metric ORDER BY lag
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior FROM acf)
SELECT series_id, metric, lag, acf,
       CASE WHEN lag > 0 AND acf IS NOT NULL THEN -1.96 * sqrt((1 + 2 * prior) / n) END AS band_low,
       CASE WHEN lag > 0 AND acf IS NOT NULL THEN 1.96 * sqrt((1 + 2 * prior) / n) END AS band_high
FROM banded"""


def _written_series(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared series written once, for operators that read them more than once."""
    return materialize(long_series(spark, tables).select("series_id", "metric", "ts", "y"), "workload_series")


def centered_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return D.centered_moving_average(SE.floor_nonpositive(long_series(spark, tables))).select(
        "series_id", "metric", "ts", "trend")


def decompose_additive(spark: SparkSession, tables: str) -> DataFrame:
    return D.decompose(SE.floor_nonpositive(_written_series(spark, tables)), "additive")


def decompose_multiplicative(spark: SparkSession, tables: str) -> DataFrame:
    return D.decompose(SE.floor_nonpositive(_written_series(spark, tables)), "multiplicative")


def autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    return D.autocorrelation(_written_series(spark, tables)).drop("n")


def partial_autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    return D.partial_autocorrelation(D.autocorrelation(_written_series(spark, tables)))


def _training(spark: SparkSession, tables: str) -> DataFrame:
    """Training hours of the standard holdout: tests never see the test window."""
    return SE.holdout_split(long_series(spark, tables)).where(F.col("segment") == "train")


def adf_test(spark: SparkSession, tables: str) -> DataFrame:
    """ADF statistic, lag chosen by AIC and MacKinnon p-value per series and metric."""
    return D.stationarity_tests(_training(spark, tables), tests=("adf",)).select(
        "series_id", "metric", "n", "adf_stat", "adf_lag", "adf_pvalue", "status")


def kpss_test(spark: SparkSession, tables: str) -> DataFrame:
    """KPSS statistic, Bartlett bandwidth and p-value per series and metric."""
    return D.stationarity_tests(_training(spark, tables), tests=("kpss",)).select(
        "series_id", "metric", "n", "kpss_stat", "kpss_lags", "kpss_pvalue", "status")


def differencing_order(spark: SparkSession, tables: str) -> DataFrame:
    """d per series and metric from both tests on the training hours."""
    return D.differencing_order(D.stationarity_tests(_training(spark, tables))).select(
        "series_id", "metric", "adf_pvalue", "kpss_pvalue", "d", "status")


def _baseline_residuals(spark: SparkSession, tables: str) -> DataFrame:
    return materialize(history_residuals(long_series(spark, tables)), "baseline_residuals")


def baseline_residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Points of the quantile, histogram, density and correlogram plots of the baseline's residuals over each series' history."""
    return R.residual_plots(_baseline_residuals(spark, tables))


def baseline_residual_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Tests of normality, autocorrelation and changing variance of the baseline's residuals over each series' history."""
    return R.residual_tests(_baseline_residuals(spark, tables))


def decomposition_job(spark: SparkSession, tables: str) -> DataFrame:
    """Floor, resample to hours, fill, decompose both ways and correlate each series.

    Components and autocorrelations are written per series and metric; the
    returned summary has, per series, metric and mode, the seasonal range and
    the residual spread, and the number of floored negative values.
    """
    exported = T.hourly_series(spark, tables)
    resampled = SE.resample_mean(exported)
    filled = SE.fill_forward_backward(resampled, MEASURES, ts="bucket_start")
    prepared = filled.withColumnRenamed("bucket_start", "ts").withColumn(
        "total_min", F.col("work_min") + F.col("travel_min") + F.col("home_travel_min"))
    long = SE.series_to_long(prepared, carry=[])
    floored = SE.floor_nonpositive(long)
    out = run_dir(spark, "decomposition")
    parts = []
    for mode in ("additive", "multiplicative"):
        comp = D.decompose(floored.select("series_id", "metric", "ts", "y"), mode)
        comp.write.mode("overwrite").partitionBy("series_id", "metric").parquet(f"{out}/{mode}")
        comp = read_partitioned(spark, f"{out}/{mode}", comp.schema)
        parts.append(comp.groupBy("series_id", "metric").agg(
            F.lit(mode).alias("mode"),
            (F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"),
            F.stddev_samp("residual").alias("residual_std")))
    D.autocorrelation(floored).write.mode("overwrite").partitionBy("series_id", "metric").parquet(
        f"{out}/autocorrelation")
    negatives = floored.groupBy("series_id", "metric").agg(F.max("n_negative").alias("n_negative"))
    return parts[0].unionByName(parts[1]).join(negatives, ["series_id", "metric"], "left")
