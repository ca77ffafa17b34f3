"""The clean table grown file by file, with a moving threshold and a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.operators import clean as C
from loadcast.plans.cleaning import write_clean_incidents
from loadcast.streaming.incremental_clean import IncrementalCleaner
from loadcast.workspace import run_dir


def test_moved_threshold_rewrites_only_its_bands(spark, monkeypatch):
    # Export lines made up for the test: the threshold rises, falls below a whole band, and rises again.
    minutes = {"a": [20 + k % 50 for k in range(300)] + [90, 95], "b": [300, 310, 700] + [30] * 40, "c": [25.5] * 3000, "d": [900] * 30}
    lines = [(k, f, str(m)) for f, all_of in minutes.items() for k, m in enumerate(all_of)]
    given = {"task_id": F.col("task_id"), "source_file": F.col("source_file"), "region_id": F.lit(1).cast("long"),
             "measured_work_time": F.col("minutes"), "task_creation_time": F.lit("2024-01-01 10:00:00")}
    raw = spark.createDataFrame(lines, "task_id long, source_file string, minutes string").select(
        *[given.get(c, F.lit(None).cast("string")).alias(c) for c in C.TASK_COLUMNS])
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1), "New Year", "national")], "holiday_date date, holiday_name string, scope string")
    state = run_dir(spark, "moving")
    cleaner = IncrementalCleaner(spark, state, calendar, files_per_run=1)

    def check(files):
        got, want = cleaner.clean_table(raw), write_clean_incidents(raw.where(F.col("source_file").isin(files)), calendar)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)

    assert cleaner.run_all(raw, max_runs=2) == 2
    check(["a", "b"])
    with monkeypatch.context() as stopped:
        stopped.setattr(IncrementalCleaner, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cleaner.run_once(raw)
    check(["a", "b"])
    cleaner = IncrementalCleaner(spark, state, calendar, files_per_run=1)
    assert cleaner.run_once(raw) == ["c"]
    check(["a", "b", "c"])
    assert cleaner.run_all(raw) == 1
    check(list(minutes))
    # Rows far below every threshold are written once, by the run of their file.
    finished = [r["run"] for r in cleaner._finished()]
    low = spark.read.parquet(f"{state}/incidents").where(F.col("run").isin(finished) & (F.col("work_min") <= 32))
    assert low.count() == sum(m <= 32 for all_of in minutes.values() for m in all_of)
