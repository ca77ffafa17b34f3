"""Inputs on which statistics have no value, and text that is not JSON; all rows are made up for the tests."""

import datetime as dt

from loadcast.operators import compare, diagnostics, evaluate, profile

HOURS = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=k) for k in range(96)]


def test_constant_series_has_no_autocorrelation(spark):
    df = spark.createDataFrame([("s", "m", t, 33.7) for t in HOURS], "series_id string, metric string, ts timestamp_ntz, y double")
    acf = diagnostics.autocorrelation(df)
    assert {r["acf"] for r in acf.collect()} == {None}


def test_constant_actuals_have_no_r2(spark):
    df = spark.createDataFrame([("s", "m", t, 33.7, 30.0 + k) for k, t in enumerate(HOURS)],
                               "series_id string, metric string, ts timestamp_ntz, y double, yhat double")
    assert evaluate.error_metrics(df).first()["r2"] is None


def test_only_whole_json_counts_as_valid(spark):
    texts = {'{"mae": 1.5}': True, '{"mae": 1.5} trailing': False, "{'mae': 7}": False, '{"mae": NaN}': True, '{"mae": 1': False,
             '[{"mae": 1}, {"mae": 2}]': True, '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False, "3": False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = {r["body"]: r["valid"] for r in df.select("body", compare.json_valid(df["body"]).alias("valid")).collect()}
    assert got == texts


def test_profile_takes_very_large_values(spark):
    df = spark.createDataFrame([(1e30,), (2.0,)], "travel_min double")
    row = profile.numeric_profile(profile.to_values(df, ["travel_min"], dataset="d")).first()
    assert (row["n"], row["max"], row["sum"], row["q50"]) == (2, 1e30, 1e30, 5e29)


def test_stationarity_tests_can_run_alone(spark):
    df = spark.createDataFrame([("s", "m", t, float(k * 7 % 11)) for k, t in enumerate(HOURS)], "series_id string, metric string, ts timestamp_ntz, y double")
    row = diagnostics.stationarity_tests(df, tests=("kpss",)).first()
    assert row["kpss_stat"] is not None and row["adf_stat"] is None
