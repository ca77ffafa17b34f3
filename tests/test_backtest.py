"""Backtest and outlook of the baseline against a plain loop over small invented series, and ids made of digits."""

import random
from datetime import datetime, timedelta

import pytest

from loadcast.operators import baseline as B
from loadcast.plans import baseline, cleaning, series
from loadcast.sources import tables as T
from loadcast.streaming.incremental_clean import IncrementalCleaner
from loadcast.workspace import run_dir
from tests.oracle import tables_dir

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def workload():
    rnd = random.Random(7)
    starts = {"001": (datetime(2023, 12, 30, 5), 24 * 90), "short": (datetime(2024, 1, 1, 1), 110), "tiny": (datetime(2024, 1, 1), 50)}
    return {s: {start + k * HOUR: float(rnd.choice([0, 3, 8, 13])) for k in range(n)} for s, (start, n) in starts.items()}


@pytest.fixture(scope="module")
def long(spark, workload):
    rows = [(s, "work_min", ts, y) for s, values in workload.items() for ts, y in values.items()]
    return spark.createDataFrame(rows, "series_id string, metric string, ts timestamp_ntz, y double").repartition(3)


def slot_mean(values, until, hour):
    latest = sorted((ts for ts in values if ts <= until and ts.hour == hour), reverse=True)[:72]
    return sum(values[ts] for ts in latest) / len(latest) if latest else None


def test_backtest_equals_a_loop_over_origins(long, workload):
    want = {}
    for s, values in workload.items():
        for origin in values:
            ahead = [origin + k * HOUR for k in range(1, 97)]
            if origin.hour == 0 and origin - 23 * HOUR in values and ahead[-1] in values:
                pairs = [(values[ts], slot_mean(values, origin, ts.hour)) for ts in ahead]
                want[s, origin] = (sum(abs(y - f) for y, f in pairs) / 96, sum(abs((y or 0.1) - f) / (y or 0.1) for y, f in pairs) / 96)
    got = {(r.series_id, r.origin): (r.mae, r.mape) for r in B.backtest(long).collect()}
    assert got.keys() == want.keys() and {s for s, _ in got} == {"001"}
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_latest_origin_agrees_with_the_holdout(spark):
    folder = tables_dir("sf0.001")
    latest = {}
    for r in baseline.baseline_backtest_job(spark, folder).collect():
        latest[r.series_id, r.metric] = max(latest.get((r.series_id, r.metric), (r.origin, 0, 0)), (r.origin, r.mae, r.mape))
    scores = {(r.series_id, r.metric): (r.mae, r.mape) for r in baseline.seasonal_baseline_scores(spark, folder).collect()}
    assert latest and all(latest[k][1:] == pytest.approx(scores[k]) for k in latest)


def test_outlook_uses_recorded_hours_only(long, workload):
    rows = B.outlook(long).collect()
    for s, values in workload.items():
        end = max(values)
        future = {r.ts: r for r in rows if r.series_id == s and r.segment == "future"}
        assert sorted(future) == [end + k * HOUR for k in range(1, 97)]
        assert all(r.y is None and r.yhat == pytest.approx(slot_mean(values, end, ts.hour)) for ts, r in future.items())
        widths = {round(r.upper - r.lower, 9) for r in rows if r.series_id == s and r.upper is not None}
        # The short ones have no hour to learn from before their holdout.
        assert len(widths) == (s == "001")


def test_ids_made_of_digits_stay_text(spark, tmp_path):
    hours = T.hourly_series(spark, tables_dir("sf0.001")).where("series_id = 'all_regions'").selectExpr("'001' as series_id", "* except (series_id)")
    tasks = T.incident_tasks(spark, tables_dir("sf0.001")).selectExpr("* except (source_file)", "'202301' as source_file")
    hours.write.parquet(str(tmp_path / "hourly_series.parquet"))
    tasks.write.parquet(str(tmp_path / "incident_tasks.parquet"))
    calendar = T.holiday_calendar(spark, tables_dir("sf0.001"))
    calendar.write.parquet(str(tmp_path / "holiday_calendar.parquet"))
    assert {r.series_id for r in baseline.seasonal_baseline_forecast(spark, str(tmp_path)).select("series_id").distinct().collect()} == {"001"}
    cleaner = IncrementalCleaner(spark, run_dir(spark, "digits"), calendar)
    cleaner.run_all(tasks)
    got, want = cleaner.clean_table(tasks), cleaning.build_clean_incidents(spark, str(tmp_path))
    assert got.schema["source_file"].dataType.simpleString() == "string"
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert series.build_hourly_series(spark, str(tmp_path)).schema["series_id"].dataType.simpleString() == "string"
