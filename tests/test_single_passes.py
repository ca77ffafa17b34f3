"""Jobs sort, shuffle and compute their inputs no more often than their results need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.operators import series as SE
from loadcast.operators.clean import TASK_COLUMNS
from loadcast.plans import profiling, publishing, reports
from loadcast.sources.forecasts import ForecastStore

T0 = dt.datetime(2024, 1, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, tmp_path):
    """Three export lines of two tasks, two weeks of one series and a holiday, all made up for the test."""
    lines = [("a.csv", 1, "30"), ("b.csv", 1, "30"), ("b.csv", 2, "45"), ("c.csv", 1, "31"), ("c.csv", 1, "31")]
    known = {"measured_work_time": F.col("minutes"), "task_creation_time": F.lit("2024-01-02 08:00:00"), "region_id": F.lit(7).cast("long")}
    tasks = spark.createDataFrame(lines, "source_file string, task_id long, minutes string")
    tasks.select(*[c if c in ("source_file", "task_id") else known.get(c, F.lit(None).cast("string")).alias(c) for c in TASK_COLUMNS]).write.parquet(
        f"{tmp_path}/incident_tasks.parquet")
    spark.createDataFrame([("s", T0 + dt.timedelta(hours=h), 1.0, float(h % 24), 2.0, 3.0) for h in range(336)],
                          "series_id string, ts timestamp_ntz, incidents double, work_min double, travel_min double, home_travel_min double").write.parquet(
        f"{tmp_path}/hourly_series.parquet")
    spark.createDataFrame([(dt.date(2024, 1, 1), "New Year", "national")], "holiday_date date, holiday_name string, scope string").write.parquet(
        f"{tmp_path}/holiday_calendar.parquet")
    return str(tmp_path)


def test_interpolation_sorts_once_in_each_direction(spark):
    df = spark.createDataFrame([("s", T0, 1.0, 2.0, 3.0)], "series_id string, ts timestamp_ntz, a double, b double, c double")
    assert plan(SE.interpolate_linear(df, ["a", "b", "c"])).count("Sort [") == 2


def test_file_audit_aggregates_without_sorting(spark, tables):
    audit = reports.export_file_audit(spark, tables)
    assert "SortAggregate" not in plan(audit)
    assert sorted(map(tuple, audit.collect())) == [("a.csv", 1, 1, 0, 0, 0), ("b.csv", 2, 2, 0, 1, 0), ("c.csv", 2, 1, 1, 1, 1)]


def test_latest_forecasts_take_one_shuffle(spark, tmp_path):
    store = ForecastStore(spark, str(tmp_path / "runs"))
    runs = [("m", "s", "work_min", T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=2), y) for d, y in ((1, None), (0, 5.0))]
    store.save(spark.createDataFrame(runs, "model string, series_id string, metric string, origin timestamp_ntz, ts timestamp_ntz, yhat double"))
    latest = store.latest()
    assert plan(latest).count("Exchange ") == 1
    assert [(r["origin"], r["yhat"], r["n_runs"]) for r in latest.collect()] == [(T0 + dt.timedelta(days=1), None, 2)]


def test_publishing_prepares_series_once(spark, tables, tmp_path, monkeypatch):
    calls, prepare = [], SE.prepare_hourly_series
    monkeypatch.setattr(SE, "prepare_hourly_series", lambda *args: calls.append(1) or prepare(*args))
    publishing.publish(spark, tables, f"{tmp_path}/published")
    assert len(calls) == 1


def test_profiling_computes_its_inputs_once(spark, tables, monkeypatch):
    # A checkpoint computes its rows twice, which only suits small tables.
    kept, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args, **named: kept.append(df.columns) or checkpoint(df, *args, **named))
    assert profiling.preliminary_profile_job(spark, tables).count() > 0
    assert not [c for c in kept if "created_at" in c or "ts" in c]
