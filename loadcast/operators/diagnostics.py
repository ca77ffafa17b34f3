"""Time-series diagnostics for every series at once: trend, decomposition,
autocorrelation and stationarity tests.

Trend, seasonal means and autocorrelations are windows and aggregates keyed
by ``(series_id, metric)``.  The few steps that are a small solve per series
(Durbin-Levinson, the unit-root regressions) run as grouped pandas jobs on
one series at a time; a series is at most one row per hour, so a group is
always small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.session import ship_package

KEYS = ("series_id", "metric")
PERIOD = 24
BAND_Z = 1.96

# KPSS level-stationarity critical values (Kwiatkowski et al. 1992) and their p-values.
KPSS_CRITICAL = (0.347, 0.463, 0.574, 0.739)
KPSS_PVALUES = (0.10, 0.05, 0.025, 0.01)

# MacKinnon (1994) response surface for the Dickey-Fuller t statistic with a constant,
# one variable: bounds, switch point and the small-p and large-p polynomial coefficients.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def centered_moving_average(long: DataFrame, period: int = PERIOD, keys=KEYS) -> DataFrame:
    """Trend as a centred moving average over one period; NULL near both ends.

    Written as an explicit sum of shifted values, so every row adds the
    same terms in the same order and the result does not depend on how the
    engine slides its frame.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    half = period // 2
    y = F.col("y")

    def shifted(k: int) -> F.Column:
        return y if k == 0 else (F.lead("y", k).over(w) if k > 0 else F.lag("y", -k).over(w))

    if period % 2 == 0:
        terms = [shifted(-half) / 2] + [shifted(k) for k in range(-half + 1, half)] + [shifted(half) / 2]
    else:
        terms = [shifted(k) for k in range(-half, half + 1)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return long.withColumn("trend", total / F.lit(float(period)))


def decompose(long: DataFrame, mode: str = "additive", period: int = PERIOD, keys=KEYS) -> DataFrame:
    """Observed, trend, seasonal and residual per row, additively or multiplicatively.

    The seasonal pattern is the mean detrended value per phase (row position
    modulo ``period``), centred so it averages 0 (additive) or 1
    (multiplicative) over a period.
    """
    mult = mode == "multiplicative"
    w = Window.partitionBy(*keys).orderBy("ts")
    base = centered_moving_average(long, period, keys).withColumn(
        "phase", F.pmod(F.row_number().over(w) - 1, F.lit(period)))
    detr = (F.col("y") / F.col("trend")) if mult else (F.col("y") - F.col("trend"))
    phase_means = (base.where(F.col("trend").isNotNull())
                   .groupBy(*keys, "phase").agg(F.avg(detr).alias("_s")))
    centre = phase_means.groupBy(*keys).agg(F.avg("_s").alias("_c"))
    seasonal = phase_means.join(centre, list(keys)).select(
        *keys, "phase", ((F.col("_s") / F.col("_c")) if mult else (F.col("_s") - F.col("_c")))
        .alias("seasonal"))
    out = base.join(seasonal, [*keys, "phase"], "left")
    trend, seas = F.col("trend"), F.col("seasonal")
    resid = (F.col("y") / (trend * seas)) if mult else (F.col("y") - trend - seas)
    return out.select(*keys, "ts", F.col("y").alias("observed"), "trend", "seasonal",
                      F.when(trend.isNotNull(), resid).alias("residual"))


def default_lags(n: int) -> int:
    return int(math.ceil(10 * math.log10(n))) if n > 0 else 0


def autocorrelation(long: DataFrame, keys=KEYS, max_lag: int | None = None) -> DataFrame:
    """ACF up to ``min(ceil(10 log10 n), n - 1)`` per series, with Bartlett's 95% band.

    All lag products come from one window pass and one aggregate; the
    largest lag needed is read from a per-series count first.
    """
    counts = long.groupBy(*keys).agg(F.count("y").alias("n"))
    if max_lag is None:
        biggest = counts.agg(F.max("n")).first()[0] or 1
        max_lag = default_lags(biggest)
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    d = long.where(F.col("y").isNotNull()).withColumn("_d", F.col("y") - F.avg("y").over(w_all))
    prods = d.select(*keys, "y", "_d", *[(F.col("_d") * F.lag("_d", k).over(w)).alias(f"_p{k}")
                                    for k in range(1, max_lag + 1)])
    sums = prods.groupBy(*keys).agg(F.count("_d").alias("n"), (F.min("y") < F.max("y")).alias("_varies"),
                                    F.sum(F.col("_d") * F.col("_d")).alias("_p0"),
                                    *[F.sum(f"_p{k}").alias(f"_p{k}") for k in range(1, max_lag + 1)])
    rows = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_p{k}").alias("_num"))
                     for k in range(0, max_lag + 1)])
    kmax = F.least(F.ceil(10 * F.log10("n")), F.col("n") - 1)
    acf = (sums.select(*keys, "n", "_varies", "_p0", F.inline(rows))
           .where(F.col("lag") <= kmax)
           .withColumn("acf", F.when(F.col("_varies"), F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_p0"))))
    wk = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("acf") * F.col("acf"))).over(wk), F.lit(0.0))
    half = F.lit(BAND_Z) * F.sqrt((1 + 2 * prior) / F.col("n"))
    half = F.when((F.col("lag") > 0) & F.col("acf").isNotNull(), half)
    return acf.select(*keys, F.col("lag").cast("int"), "acf", (-half).alias("band_low"),
                      half.alias("band_high"), F.col("n").cast("long").alias("n"))


def durbin_levinson(r: np.ndarray, kmax: int) -> np.ndarray:
    """Partial autocorrelations 0..kmax from autocorrelations ``r`` (r[0] = 1)."""
    pacf = np.full(kmax + 1, np.nan)
    if kmax < 0:
        return pacf
    pacf[0] = 1.0
    phi = np.zeros(0)
    for k in range(1, kmax + 1):
        if phi.size == 0:
            a = r[1]
        else:
            a = (r[k] - np.dot(phi, r[1:k][::-1])) / (1.0 - np.dot(phi, r[1:k]))
        phi = np.append(phi - a * phi[::-1], a)
        pacf[k] = a
    return pacf


PACF_SCHEMA = "series_id string, metric string, lag int, pacf double, band_low double, band_high double"


def _pacf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    n = int(pdf["n"].iloc[0])
    kmax = min(default_lags(n), n // 2 - 1)
    r = pdf["acf"].to_numpy(dtype=float)
    out = pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "metric": pdf["metric"].iloc[0],
                        "lag": np.arange(0, max(kmax, -1) + 1, dtype="int32")})
    if kmax < 0 or np.isnan(r).any() or len(r) <= kmax:
        out["pacf"] = np.nan
    else:
        out["pacf"] = durbin_levinson(r, kmax)
    half = BAND_Z / math.sqrt(n) if n > 0 else np.nan
    valid = (out["lag"] > 0) & out["pacf"].notna()
    out["band_low"] = np.where(valid, -half, np.nan)
    out["band_high"] = np.where(valid, half, np.nan)
    return out


def partial_autocorrelation(acf: DataFrame, keys=KEYS) -> DataFrame:
    """PACF by Durbin-Levinson on each series' ACF rows (a few dozen per series)."""
    ship_package(acf.sparkSession)
    return acf.select(*keys, "lag", "acf", "n").groupBy(*keys).applyInPandas(_pacf_group, PACF_SCHEMA)


# ---------------------------------------------------------------- stationarity

def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid, rank


def _aic(ssr: float, nobs: int, k: int) -> float:
    return nobs * math.log(2 * math.pi * ssr / nobs) + nobs + 2 * k


def _adf_design(x: np.ndarray, lags: int):
    dx = np.diff(x)
    nobs = dx.size - lags
    cols = [x[lags:lags + nobs]]
    cols += [dx[lags - j:lags - j + nobs] for j in range(1, lags + 1)]
    cols.append(np.ones(nobs))
    return dx[lags:], np.column_stack(cols)


def _norm_cdf(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """MacKinnon's approximate p-value of a Dickey-Fuller t statistic (constant only)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def adf(x: np.ndarray, max_lag: int | None = None) -> tuple[float, int, float]:
    """Augmented Dickey-Fuller test with a constant; lag chosen by AIC on a common sample."""
    n = x.size
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(n // 2 - 2, max_lag))
    y_full, x_full = _adf_design(x, max_lag)
    best = None
    for lags in range(0, max_lag + 1):
        cols = np.concatenate([[0], np.arange(1, lags + 1), [x_full.shape[1] - 1]])
        _, resid, _ = _ols(y_full, x_full[:, cols])
        aic = _aic(float(resid @ resid), y_full.size, cols.size)
        if best is None or aic < best[0]:
            best = (aic, lags)
    lags = best[1]
    y, xm = _adf_design(x, lags)
    beta, resid, _ = _ols(y, xm)
    dof = y.size - xm.shape[1]
    sigma2 = float(resid @ resid) / dof
    cov = sigma2 * np.linalg.pinv(xm.T @ xm)
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    return stat, lags, adf_pvalue(stat)


def kpss(x: np.ndarray, lags: int | None = None) -> tuple[float, int, float]:
    """KPSS level-stationarity statistic, Bartlett bandwidth and interpolated p-value."""
    n = x.size
    e = x - x.mean()
    if lags is None:
        cov_lags = int(n ** (2.0 / 9.0))
        s0 = float(e @ e) / n
        s1 = 0.0
        for i in range(1, cov_lags + 1):
            prod = float(e[i:] @ e[:n - i]) / (n / 2.0)
            s0 += prod
            s1 += i * prod
        gamma = 1.1447 * ((s1 / s0) ** 2) ** (1.0 / 3.0)
        lags = int(gamma * n ** (1.0 / 3.0))
    lags = min(lags, n - 1)
    s_hat = float(e @ e)
    for i in range(1, lags + 1):
        s_hat += 2 * float(e[i:] @ e[:n - i]) * (1.0 - i / (lags + 1.0))
    s_hat /= n
    eta = float(np.sum(np.cumsum(e) ** 2)) / (n * n)
    stat = eta / s_hat
    p = float(np.interp(stat, KPSS_CRITICAL, KPSS_PVALUES))
    return stat, lags, p


STATIONARITY_SCHEMA = ("series_id string, metric string, n long, adf_stat double, adf_lag int, "
                       "adf_pvalue double, kpss_stat double, kpss_lags int, kpss_pvalue double, "
                       "status string, error string")


def _stationarity_group(pdf: pd.DataFrame, tests: tuple[str, ...]) -> pd.DataFrame:
    x = pdf.sort_values("ts")["y"].dropna().to_numpy(dtype=float)
    row = {"series_id": pdf["series_id"].iloc[0], "metric": pdf["metric"].iloc[0], "n": x.size,
           "adf_stat": None, "adf_lag": None, "adf_pvalue": None, "kpss_stat": None,
           "kpss_lags": None, "kpss_pvalue": None, "status": "ok", "error": None}
    try:
        if x.size < 8 or np.ptp(x) == 0:
            raise ValueError("series too short or constant")
        if "adf" in tests:
            row["adf_stat"], row["adf_lag"], row["adf_pvalue"] = adf(x)
        if "kpss" in tests:
            row["kpss_stat"], row["kpss_lags"], row["kpss_pvalue"] = kpss(x)
    except Exception as exc:  # a bad series gets a status row; the others go on
        row["status"], row["error"] = "failed", f"{type(exc).__name__}: {exc}"
    return pd.DataFrame([row])


def stationarity_tests(long: DataFrame, keys=KEYS, tests: tuple[str, ...] = ("adf", "kpss")) -> DataFrame:
    """The named tests per series in one grouped pass; failures become status rows.

    The number of partitions is given, so that adaptive execution does not
    merge the small but slow series into one task.
    """
    spark = long.sparkSession
    ship_package(spark)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return (long.select(*keys, "ts", "y").repartition(tasks, *keys).groupBy(*keys)
            .applyInPandas(lambda pdf: _stationarity_group(pdf, tests), STATIONARITY_SCHEMA))


def differencing_order(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """d = 1 only when ADF fails to reject a unit root and KPSS rejects stationarity."""
    d = F.when((F.col("adf_pvalue") > alpha) & (F.col("kpss_pvalue") < alpha), 1).otherwise(0)
    return tests.withColumn("d", d.cast("int"))
