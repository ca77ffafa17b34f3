"""Small hand-made inputs with results worked out by hand from the definitions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.functions import parse
from loadcast.operators import baseline as B
from loadcast.operators import diagnostics as D
from loadcast.operators import evaluate as E
from loadcast.operators import series as SE
from loadcast.operators.quantile import exact_quantile

T0 = dt.datetime(2024, 1, 1)


def hours(values, start=T0, series="s", metric="m"):
    return [(series, metric, start + dt.timedelta(hours=i), None if v is None else float(v))
            for i, v in enumerate(values)]


def long_df(spark, values, **kw):
    return spark.createDataFrame(hours(values, **kw), "series_id string, metric string, ts timestamp_ntz, y double")


def ys(df, col="y"):
    return [r[col] for r in df.orderBy("ts").collect()]


def test_minutes_and_times_parse(spark):
    texts = [" 12 ", "12,5", "NaN", "1e3", "-4", "7.", "Infinity", "1e400", None, "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.parse_minutes("t")).collect()]
    assert got == [12.0, None, None, 1000.0, -4.0, 7.0, None, None, None, None]
    times = ["2023-02-03 10:00:00", "2023-02-03T10:00:00", "2023-02-03 10:00:00.250",
             "03.02.2023 10:00", "31.02.2023 10:00", "not recorded", "2023-02-03 25:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(parse.parse_time("t")).collect()]
    ten = dt.datetime(2023, 2, 3, 10)
    assert got == [ten, ten, ten + dt.timedelta(milliseconds=250), ten, None, None, None]


def test_impute_and_range(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 1, 30))],
        "work_min double, work_start timestamp_ntz, work_end timestamp_ntz")
    from loadcast.operators.clean import impute_work_minutes, keep_range
    assert impute_work_minutes(df).first()["work_min"] == 1.5
    vals = spark.createDataFrame([(v,) for v in [None, -1.0, 0.0, 0.5, 10000.0, 10001.0]], "work_min double")
    assert sorted(r[0] for r in keep_range(vals).collect()) == [0.5, 10000.0]


def test_exact_quantile_small_and_refined(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    n, thr = exact_quantile(df, "v", 0.995)
    assert n == 5 and math.isclose(thr, 98.08)
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.gamma(2.0, 30.0, 5000).round(2), np.full(400, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    for q in (0.5, 0.995, 0.0, 1.0):
        _, got = exact_quantile(df, "v", q)
        assert math.isclose(got, float(np.quantile(vals, q)), rel_tol=1e-12)


def test_floor_nonpositive(spark):
    out = SE.floor_nonpositive(long_df(spark, [-1, 0, 0.005]))
    assert ys(out) == [0.01, 0.01, 0.005]
    assert out.first()["n_negative"] == 1


def test_interpolate_and_fill(spark):
    df = long_df(spark, [None, 1, None, None, 4, None])
    got = ys(SE.interpolate_linear(df, ["y"], key="series_id"))
    assert got == [0.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    df = long_df(spark, [None, 1, None, 4])
    assert ys(SE.fill_forward_backward(df, ["y"])) == [1.0, 1.0, 1.0, 4.0]


def test_gap_fill_matches_window_interpolation(spark):
    rows = [("a", T0 + dt.timedelta(hours=h), float(v)) for h, v in [(0, 1), (3, 7), (4, 2), (9, 12)]]
    sparse = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, y double")
    fast = SE.fill_gaps_linear(sparse, ["y"])
    dense = SE.densify(sparse, ["y"]).drop("present")
    slow = SE.interpolate_linear(dense, ["y"])
    assert ys(fast) == ys(slow)
    assert ys(fast)[1] == pytest.approx(3.0)


def test_gap_fill_chunks_give_the_same_rows(spark):
    # Gaps of 1, 2, 4, 5 and 11 hours, a second short series and a series of one row.
    hours = {"a": [(0, 1), (1, 5), (3, 7), (7, 2), (12, 12), (23, 0)], "b": [(2, 4), (4, 6)],
             "c": [(5, 9)]}
    rows = [(k, T0 + dt.timedelta(hours=h), float(v)) for k, hv in hours.items() for h, v in hv]
    sparse = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, y double")
    whole = SE.fill_gaps_linear(sparse, ["y"]).orderBy("series_id", "ts").collect()
    for chunk in (1, 2, 3):
        split = SE.fill_gaps_linear(sparse, ["y"], chunk_hours=chunk).orderBy("series_id", "ts")
        assert split.collect() == whole
    assert len(whole) == 24 + 3 + 1


def test_fill_coverage_counts_the_rows_gap_filling_adds(spark):
    hours = {"a": [(0, 1), (3, 7), (4, 2), (9, 12)], "b": [(5, 1)]}
    rows = [(k, T0 + dt.timedelta(hours=h), float(v)) for k, hv in hours.items() for h, v in hv]
    sparse = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, y double")
    cov = {r["series_id"]: r for r in SE.fill_coverage(sparse).collect()}
    built = {r["series_id"]: r["count"]
             for r in SE.fill_gaps_linear(sparse, ["y"]).groupBy("series_id").count().collect()}
    assert {k: r["n_hours"] for k, r in cov.items()} == built == {"a": 10, "b": 1}
    assert cov["a"]["n_filled_hours"] == 6 and cov["a"]["filled_share"] == pytest.approx(0.6)
    assert cov["b"]["filled_share"] == 0.0


def test_round_hour_half_to_even(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(minutes=30),), (T0 + dt.timedelta(minutes=90),),
                                (T0 + dt.timedelta(minutes=89),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(cal.round_hour("t")).collect()]
    assert got == [T0, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=1)]


def test_decompose_additive_period_4(spark):
    vals = [12, 10, 9, 15, 16, 14, 13, 19, 20, 18, 17, 23]
    out = D.decompose(long_df(spark, vals), "additive", period=4).orderBy("ts").collect()
    trend = [r["trend"] for r in out]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:-2] == pytest.approx([12, 13, 14, 15, 16, 17, 18, 19])
    assert [r["seasonal"] for r in out[:4]] == pytest.approx([2, -1, -3, 2])
    assert all(abs(r["residual"]) < 1e-12 for r in out[2:-2])


def test_acf_pacf_and_kpss(spark):
    acf = D.autocorrelation(long_df(spark, [1, 2, 3, 4, 5]))
    rows = sorted(acf.collect(), key=lambda r: r["lag"])
    assert [r["acf"] for r in rows][:3] == pytest.approx([1.0, 0.4, -0.1])
    pacf = D.durbin_levinson(np.array([1.0, 0.4, -0.1]), 2)
    assert pacf[2] == pytest.approx(-0.309524, abs=1e-6)
    stat, _, _ = D.kpss(np.array([1.0, 2, 3, 4, 5]), lags=0)
    assert stat == pytest.approx(0.52)


def test_adf_pvalue_at_critical_values():
    assert D.adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.002)
    assert D.adf_pvalue(-3.43) == pytest.approx(0.01, abs=0.001)
    assert D.adf_pvalue(-2.57) == pytest.approx(0.10, abs=0.002)


def test_stationarity_decides_d(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=600)
    walk = np.cumsum(rng.normal(size=600))
    rows = hours(noise, series="noise") + hours(walk, series="walk")
    df = spark.createDataFrame(rows, "series_id string, metric string, ts timestamp_ntz, y double")
    d = {r["series_id"]: r["d"] for r in D.differencing_order(D.stationarity_tests(df)).collect()}
    assert d == {"noise": 0, "walk": 1}


def test_baseline_hour_of_day(spark):
    vals = [i % 24 for i in range(240)]
    split = B.baseline_holdout(long_df(spark, vals, start=dt.datetime(2024, 1, 1)))
    fc = B.seasonal_mean_forecast(split, n=72)
    assert E.scores(fc).first()["mae"] == pytest.approx(0.0)
    shifted = B.seasonal_mean_forecast(split, n=72, slot_offset=1)
    assert E.scores(shifted).first()["mae"] == pytest.approx(46 / 24)


def test_error_metrics(spark):
    pairs = spark.createDataFrame([("s", "m", 0.0, 1.0), ("s", "m", 10.0, 12.0), ("s", "m", 20.0, 17.0)],
                                  "series_id string, metric string, y double, yhat double")
    r = E.error_metrics(pairs).first()
    assert r["mae"] == pytest.approx(2.0)
    assert r["mape"] == pytest.approx(3.116667, abs=1e-6)
    assert r["rmse"] == pytest.approx(2.160247, abs=1e-6)
    assert r["r2"] == pytest.approx(0.93)
    assert r["band"] == pytest.approx(4.234084, abs=1e-6)


def test_numeric_columns_skip_text_and_booleans(spark):
    from loadcast.operators.profile import drop_incomplete, numeric_columns
    df = spark.createDataFrame([(1, 2.0, "a", True), (None, 3.0, "b", False)],
                               "a int, b double, c string, d boolean")
    assert numeric_columns(df) == ["a", "b"]
    assert drop_incomplete(df, numeric_columns(df)).count() == 1


def test_with_each_repeats_rows_per_entry(spark):
    from loadcast.operators.joins import with_each
    df = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    out = with_each(df, [{"m": "x", "i": 1}, {"m": "y", "i": 2}], {"m": "string", "i": "int"})
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        [(k, m, i) for k in ("a", "b", "b") for m, i in (("x", 1), ("y", 2))])
    empty = with_each(df, [], {"m": "string", "i": "int"})
    assert empty.columns == ["k", "m", "i"] and empty.count() == 0
