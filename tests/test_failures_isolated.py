"""A broken series yields a status row; the good series are unaffected."""

import datetime as dt

import numpy as np

from loadcast.operators import diagnostics as D

T0 = dt.datetime(2024, 1, 1)


def test_bad_series_give_status_rows(spark):
    rng = np.random.default_rng(0)
    rows = [("good", "m", T0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(rng.normal(size=300))]
    rows += [("constant", "m", T0 + dt.timedelta(hours=i), 5.0) for i in range(300)]
    rows += [("short", "m", T0 + dt.timedelta(hours=i), float(i)) for i in range(3)]
    rows += [("empty", "m", T0, None)]
    df = spark.createDataFrame(rows, "series_id string, metric string, ts timestamp_ntz, y double")
    out = {r["series_id"]: r for r in D.stationarity_tests(df).collect()}
    assert out["good"]["status"] == "ok" and out["good"]["adf_pvalue"] is not None
    for bad in ("constant", "short", "empty"):
        assert out[bad]["status"] == "failed" and out[bad]["error"]
