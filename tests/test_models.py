"""Planted-signal and property tests of the forecasting models."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from loadcast.operators import additive as AD

T0 = dt.datetime(2023, 1, 2)


def test_additive_components_add_up_and_recover_trend():
    hours = pd.date_range("2023-01-01", periods=24 * 60, freq="h")
    t = np.arange(hours.size) / 24.0
    trend = np.where(t < 30, 2 * t, 60 + 0.5 * (t - 30))
    y = 100 + trend + 10 * np.sin(2 * np.pi * t) + 5 * np.sin(2 * np.pi * t / 7)
    pdf = pd.DataFrame({"series_id": "s", "metric": "m", "ts": hours, "y": y,
                        "segment": ["train"] * (hours.size - 96) + ["test"] * 96,
                        "is_holiday": 0, "is_weekend": (hours.dayofweek >= 5).astype(int), "season": 0})
    pdf["_days"] = (hours - pd.Timestamp("1970-01-01")).total_seconds() / 86400.0
    out = AD.fit_predict(pdf[pdf["segment"] == "train"], pdf[pdf["segment"] == "test"])
    parts = out[["trend", "daily", "weekly", "yearly", "regressors"]].sum(axis=1)
    assert np.allclose(parts, out["yhat"])
    test = out[out["segment"] == "test"]
    assert np.mean(np.abs(test["y"] - test["yhat"])) < 3.0
    assert np.all(test["lower"] <= test["yhat"]) and np.all(test["yhat"] <= test["upper"])
