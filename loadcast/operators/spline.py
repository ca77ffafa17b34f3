"""Cubic-spline refill of zero or missing values, one series per grouped task.

Each series is refilled independently with a not-a-knot cubic spline
through its known hours, solved in linear time (see ``second_derivatives``).  A series is at most one row per hour, so a task holds one
bounded series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.calendar import epoch_hours
from loadcast.session import ship_package

MIN_KNOTS = 4


def second_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives of the not-a-knot cubic spline through ``(x, y)`` (n >= 4).

    The not-a-knot conditions give ``M0`` from ``M1, M2`` and ``M[n-1]`` from
    ``M[n-3], M[n-2]``; substituting them into the first and last interior
    equations leaves a diagonally dominant tridiagonal system in
    ``M1 .. M[n-2]``, solved by the Thomas algorithm.
    """
    n = x.size
    h = np.diff(x)
    slope = np.diff(y) / h
    k = n - 2
    sub, diag, sup = h[:-1].copy(), 2 * (h[:-1] + h[1:]), h[1:].copy()
    rhs = 6 * (slope[1:] - slope[:-1])
    # M0 = ((h0 + h1) M1 - h0 M2) / h1, substituted into the first interior row.
    diag[0] += h[0] * (h[0] + h[1]) / h[1]
    sup[0] -= h[0] * h[0] / h[1]
    # M[n-1] = ((h[-2] + h[-1]) M[n-2] - h[-1] M[n-3]) / h[-2], into the last interior row.
    diag[-1] += h[-1] * (h[-2] + h[-1]) / h[-2]
    sub[-1] -= h[-1] * h[-1] / h[-2]
    c, d = np.zeros(k), np.zeros(k)
    c[0], d[0] = sup[0] / diag[0], rhs[0] / diag[0]
    for i in range(1, k):
        den = diag[i] - sub[i] * c[i - 1]
        c[i] = sup[i] / den
        d[i] = (rhs[i] - sub[i] * d[i - 1]) / den
    inner = np.zeros(k)
    inner[-1] = d[-1]
    for i in range(k - 2, -1, -1):
        inner[i] = d[i] - c[i] * inner[i + 1]
    m = np.zeros(n)
    m[1:-1] = inner
    m[0] = ((h[0] + h[1]) * m[1] - h[0] * m[2]) / h[1]
    m[-1] = ((h[-2] + h[-1]) * m[-2] - h[-1] * m[-3]) / h[-2]
    return m


def evaluate(x: np.ndarray, y: np.ndarray, m: np.ndarray, at: np.ndarray) -> np.ndarray:
    i = np.clip(np.searchsorted(x, at) - 1, 0, x.size - 2)
    h = x[i + 1] - x[i]
    a, b = x[i + 1] - at, at - x[i]
    return (m[i] * a ** 3 + m[i + 1] * b ** 3) / (6 * h) + (y[i] / h - m[i] * h / 6) * a \
        + (y[i + 1] / h - m[i + 1] * h / 6) * b


def refill(x: np.ndarray, v: np.ndarray, unknown: np.ndarray) -> np.ndarray:
    """Values with unknown points replaced by the spline inside the knots, else 0."""
    out = np.where(unknown, 0.0, v)
    kx, ky = x[~unknown], v[~unknown]
    if kx.size < MIN_KNOTS:
        return out
    inside = unknown & (x > kx[0]) & (x < kx[-1])
    if inside.any():
        out[inside] = evaluate(kx, ky, second_derivatives(kx, ky), x[inside])
    return out


def _refill_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("_h")
    v = pdf["_v"].to_numpy(dtype=float)
    unknown = np.isnan(v) | (v == 0)
    x = (pdf["_h"] - pdf["_h"].iloc[0]).to_numpy(dtype=float)
    return pd.DataFrame({"_key": pdf["_key"].to_numpy(), "_h": pdf["_h"].to_numpy(),
                         "_v": refill(x, np.nan_to_num(v), unknown)})


def interpolate_cubic(df: DataFrame, column: str = "work_min", key: str = "series_id",
                      ts: str = "ts") -> DataFrame:
    """Refill zero or missing ``column`` values by a per-series not-a-knot cubic spline."""
    ship_package(df.sparkSession)
    slim = df.select(F.col(key).alias("_key"), epoch_hours(ts).alias("_h"),
                     F.col(column).cast("double").alias("_v"))
    filled = slim.groupBy("_key").applyInPandas(_refill_group, "_key string, _h long, _v double")
    return filled.select(F.col("_key").alias(key),
                         F.timestamp_add("HOUR", F.col("_h"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias(ts),
                         F.col("_v").alias(column))
