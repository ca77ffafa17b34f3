"""Additive forecasting model: piecewise-linear trend, Fourier seasonalities
and calendar regressors, fitted per series in grouped pandas tasks.

Following Taylor and Letham (2018): 25 potential changepoints in the first
80% of the history; daily (order 4), weekly (order 3) and yearly (order 10)
Fourier terms, each used once the history covers two cycles; non-binary
regressors standardised.  The Laplace prior on trend changes is approximated
by a few rounds of reweighted ridge, the normal priors on the other terms by
ridge, and intervals are analytic (``z`` times the residual deviation)
rather than simulated.  Each task returns, for every history and future
hour, the forecast, its bounds and the contribution of each component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import ship_package

KEYS = ["series_id", "metric"]
REGRESSORS = ["is_holiday", "is_weekend", "season"]
SEASONALITIES = (("daily", 1.0, 4), ("weekly", 7.0, 3), ("yearly", 365.25, 10))
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
Z80 = 1.2815515655446004

OUTPUT_SCHEMA = ("series_id string, metric string, ts timestamp_ntz, segment string, y double, "
                 "yhat double, lower double, upper double, trend double, daily double, weekly double, "
                 "yearly double, regressors double, status string, error string")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    ang = 2 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.column_stack([np.sin(ang), np.cos(ang)])


def design(days: np.ndarray, t0: float, span: float, cps: np.ndarray, history_days: float,
           regs: np.ndarray) -> tuple[np.ndarray, dict]:
    t = (days - t0) / span
    blocks = {"trend": np.column_stack([np.ones(days.size), t, np.maximum(0.0, t[:, None] - cps[None, :])])}
    for name, period, order in SEASONALITIES:
        if history_days >= 2 * period:
            blocks[name] = _fourier(days, period, order)
    if regs.shape[1]:
        blocks["regressors"] = regs
    cols, spans, start = [], {}, 0
    for name, block in blocks.items():
        cols.append(block)
        spans[name] = slice(start, start + block.shape[1])
        start += block.shape[1]
    return np.column_stack(cols), spans


def fit_predict(train: pd.DataFrame, future: pd.DataFrame, regressors=REGRESSORS,
                z: float = Z80) -> pd.DataFrame:
    days_tr = train["_days"].to_numpy(dtype=float)
    y = train["y"].to_numpy(dtype=float)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t0, span = days_tr.min(), max(days_tr.max() - days_tr.min(), 1e-9)
    n_cp = min(CHANGEPOINTS, max(int(len(y) * CHANGEPOINT_RANGE) - 1, 0))
    cp_idx = np.linspace(0, int(len(y) * CHANGEPOINT_RANGE), n_cp + 1).round().astype(int)[1:]
    cps = (days_tr[np.sort(cp_idx)] - t0) / span if n_cp else np.zeros(0)
    both = pd.concat([train, future])
    raw = both[list(regressors)].to_numpy(dtype=float)
    tr_regs = raw[:len(train)]
    keep = [j for j in range(raw.shape[1]) if np.ptp(tr_regs[:, j]) > 0]
    regs = raw[:, keep]
    for j in range(regs.shape[1]):
        col = tr_regs[:, keep[j]]
        if not set(np.unique(col)) <= {0.0, 1.0}:
            regs[:, j] = (regs[:, j] - col.mean()) / col.std()
    history_days = days_tr.max() - days_tr.min()
    x_all, spans = design(both["_days"].to_numpy(dtype=float), t0, span, cps, history_days, regs)
    x = x_all[:len(train)]
    k = x.shape[1]
    hinge = np.zeros(k, dtype=bool)
    hinge[spans["trend"].start + 2:spans["trend"].stop] = True
    base = np.full(k, 1.0 / SEASONALITY_SCALE ** 2)
    base[spans["trend"].start:spans["trend"].start + 2] = 1.0 / 25.0
    beta = np.linalg.lstsq(x, ys, rcond=None)[0]
    sigma2 = max(float(np.mean((ys - x @ beta) ** 2)), 1e-12)
    for _ in range(4):
        pen = base.copy()
        pen[hinge] = 1.0 / (CHANGEPOINT_SCALE * (np.abs(beta[hinge]) + 1e-4))
        beta = np.linalg.solve(x.T @ x + sigma2 * np.diag(pen), x.T @ ys)
        sigma2 = max(float(np.mean((ys - x @ beta) ** 2)), 1e-12)
    resid_sd = float(np.std(ys - x @ beta)) * scale
    comp = {name: (x_all[:, sl] @ beta[sl]) * scale for name, sl in spans.items()}
    yhat = x_all @ beta * scale
    out = pd.DataFrame({
        "series_id": both["series_id"].to_numpy(), "metric": both["metric"].to_numpy(),
        "ts": both["ts"].to_numpy(), "segment": both["segment"].to_numpy(),
        "y": both["y"].to_numpy(dtype=float), "yhat": yhat, "lower": yhat - z * resid_sd,
        "upper": yhat + z * resid_sd})
    for name in ("trend", "daily", "weekly", "yearly", "regressors"):
        out[name] = comp.get(name, np.zeros(len(both)))
    out["status"], out["error"] = "ok", None
    return out


def _group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    train = pdf[(pdf["segment"] == "train") & pdf["y"].notna()]
    future = pdf[pdf["segment"] != "train"]
    try:
        if len(train) < 10:
            raise ValueError(f"only {len(train)} training rows")
        return fit_predict(train, future)
    except Exception as exc:  # the failing series reports itself; others go on
        return pd.DataFrame([{"series_id": pdf["series_id"].iloc[0], "metric": pdf["metric"].iloc[0],
                              "ts": None, "segment": None, "y": None, "yhat": None, "lower": None,
                              "upper": None, "trend": None, "daily": None, "weekly": None,
                              "yearly": None, "regressors": None, "status": "failed",
                              "error": f"{type(exc).__name__}: {exc}"}])


def additive_fit(data: DataFrame) -> DataFrame:
    """Forecasts, bounds and components for every row of every series and metric.

    ``data`` holds ``(series_id, metric, ts, segment, y, is_holiday, is_weekend,
    season)``; ``train`` rows are fitted, all rows are predicted.
    """
    ship_package(data.sparkSession)
    days = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("ts")) / 86400.0
    parts = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (data.withColumn("_days", days).repartition(parts, *KEYS).groupBy(*KEYS)
            .applyInPandas(_group, OUTPUT_SCHEMA))
