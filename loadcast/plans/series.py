"""Series jobs: hourly workload from incidents, and prepared series from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import hourly as H
from loadcast.operators import series as SE
from loadcast.plans import sql_parts as S
from loadcast.plans.cleaning import clean_incidents
from loadcast.sources import tables as T
from loadcast.sources.exports import write_partitioned
from loadcast.workspace import read_partitioned, run_dir

HOURLY_WORKLOAD_BY_REGION_SQL = "WITH " + S.HOURLY_CTE + f"""
SELECT series_id, ts, incidents, work_min, travel_min, home_travel_min,
       work_min + travel_min + home_travel_min AS total_min, {S.calendar('ts')}
FROM hourly_sparse"""

BUILD_HOURLY_SERIES_SQL = "WITH " + S.BUILD_SERIES_CTE + "\nSELECT * FROM built"

SPLIT_HOURLY_SERIES_SQL = "WITH " + S.BUILD_SERIES_CTE + """
SELECT CASE WHEN ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2023-12-31' THEN 'train'
            WHEN ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-19' THEN 'validation'
            WHEN ts >= TIMESTAMP '2024-02-20' AND ts < TIMESTAMP '2024-03-20' THEN 'test' END AS split,
       *
FROM built
WHERE split IS NOT NULL"""

SERIES_BOUNDS_SQL = """
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       count(DISTINCT ts) AS n_hours,
       date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts) AS n_missing_hours,
       count(*) - count(DISTINCT ts) AS n_repeated
FROM hourly_series GROUP BY series_id"""

HOURLY_SERIES_COVERAGE_SQL = "WITH " + S.HOURLY_CTE + """,
spans AS (
  SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts,
         date_diff('hour', min(ts), max(ts)) + 1 AS n_hours, count(DISTINCT ts) AS n_present_hours
  FROM hourly_sparse GROUP BY series_id)
SELECT series_id, first_ts, last_ts, n_hours, n_present_hours,
       n_hours - n_present_hours AS n_filled_hours,
       CAST(n_hours - n_present_hours AS DOUBLE) / n_hours AS filled_share
FROM spans"""

DENSIFY_HOURS_SQL = "WITH " + S.PREPARED_CTE + """
SELECT series_id, ts, present, incidents, work_min, travel_min, home_travel_min FROM dense"""

PREPARE_HOURLY_SERIES_SQL = "WITH " + S.PREPARED_CTE + "\nSELECT * FROM prepared"

SERIES_TO_LONG_SQL = "WITH " + S.PREPARED_CTE + "\nSELECT * FROM long"

CALENDAR_FEATURES_SQL = "WITH " + S.PREPARED_CTE + f"""
SELECT ts, {S.calendar('ts')} FROM (SELECT DISTINCT ts FROM prepared)"""

FUTURE_FRAME_SQL = "WITH " + S.PREPARED_CTE + f""",
frame AS (
  SELECT series_id, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL 1 HOUR AS ts
  FROM (SELECT series_id, max(ts) AS last_ts FROM prepared GROUP BY series_id),
       range(1, 97) r(step))
SELECT series_id, step, ts, {S.calendar('ts')} FROM frame"""

FILL_FORWARD_BACKWARD_SQL = "WITH " + S.PREPARED_CTE + """
SELECT series_id, ts,
""" + ",\n".join(
    f"coalesce({m}, last({m} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first({m} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {m}"
    for m in H.MEASURES) + "\nFROM dense"

RESAMPLE_MEAN_SQL = """
WITH b AS (
  SELECT series_id, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMP '1970-01-01') AS bucket_start,
         avg(incidents) AS incidents, avg(work_min) AS work_min, avg(travel_min) AS travel_min,
         avg(home_travel_min) AS home_travel_min
  FROM hourly_series GROUP BY ALL),
g AS (SELECT series_id, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start
      FROM b GROUP BY series_id)
SELECT g.series_id, g.bucket_start, b.incidents, b.work_min, b.travel_min, b.home_travel_min
FROM g LEFT JOIN b USING (series_id, bucket_start)"""

FLOOR_NONPOSITIVE_SQL = "WITH " + S.PREPARED_CTE + """
SELECT series_id, metric, ts, CASE WHEN y <= 0 THEN 0.01 ELSE y END AS y,
       count(*) FILTER (WHERE y < 0) OVER (PARTITION BY series_id, metric) AS n_negative
FROM long"""

LAG_FEATURES_SQL = "WITH " + S.PREPARED_CTE + """,
lagged AS (
  SELECT series_id, metric, ts, y,
         lag(y, 1) OVER w AS lag_1, lag(y, 24) OVER w AS lag_24, lag(y, 48) OVER w AS lag_48,
         lag(y, 72) OVER w AS lag_72, lag(y, 96) OVER w AS lag_96
  FROM long WINDOW w AS (PARTITION BY series_id, metric ORDER BY ts))
SELECT series_id, metric, ts,
       CASE WHEN ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2023-12-31' THEN 'train'
            WHEN ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-19' THEN 'validation'
            WHEN ts >= TIMESTAMP '2024-02-20' AND ts < TIMESTAMP '2024-03-20' THEN 'test' END AS split,
       y, lag_1, lag_24, lag_48, lag_72, lag_96, [lag_1, lag_24, lag_48, lag_72, lag_96] AS features
FROM lagged
WHERE lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_48 IS NOT NULL AND lag_72 IS NOT NULL
  AND lag_96 IS NOT NULL AND split IS NOT NULL"""


def hourly_workload_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Sparse hourly workload per region and in total, before gap filling."""
    return H.hourly_workload_by_region(clean_incidents(spark, tables),
                                       T.holiday_calendar(spark, tables))


def hourly_series_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each gap-free hourly series is interpolated filler.

    Per series: first and last hour, hour count, hours with incidents and
    the share of added hours, computed from the sparse hourly workload, so
    a series stretched by a stray 1970 or 2099 creation time shows up
    before anyone builds or models it.
    """
    return SE.fill_coverage(H.hourly_workload(clean_incidents(spark, tables)))


def build_hourly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Whole series job: clean incidents to gap-free hourly series, written per series."""
    from loadcast.plans.cleaning import build_clean_incidents
    clean = build_clean_incidents(spark, tables)
    series = SE.fill_hourly_gaps(H.hourly_workload(clean), T.holiday_calendar(spark, tables))
    out = run_dir(spark, "hourly_series")
    write_partitioned(series, out, ["series_id"])
    return read_partitioned(spark, out, series.schema)


def split_hourly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Train, validation and test periods by fixed dates, written per split and series.

    Only hours from the first split's start to the last one's end are made, as stray creation times stretch series over decades.
    """
    period = (min(start for _, start, _ in SE.DEFAULT_SPLITS), max(end for *_, end in SE.DEFAULT_SPLITS))
    sparse = H.hourly_workload(clean_incidents(spark, tables))
    split = SE.split_by_dates(SE.fill_hourly_gaps(sparse, T.holiday_calendar(spark, tables), period))
    out = run_dir(spark, "hourly_series_splits")
    write_partitioned(split, out, ["split", "series_id"])
    return read_partitioned(spark, out, split.schema).select("split", *H.SERIES_COLUMNS)


def prepared_series(spark: SparkSession, tables: str) -> DataFrame:
    return SE.prepare_hourly_series(T.hourly_series(spark, tables), T.holiday_calendar(spark, tables))


def long_series(spark: SparkSession, tables: str) -> DataFrame:
    return SE.series_to_long(prepared_series(spark, tables))


def series_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return SE.series_bounds(T.hourly_series(spark, tables))


def densify_hours(spark: SparkSession, tables: str) -> DataFrame:
    return SE.densify_hours(T.hourly_series(spark, tables))


def prepare_hourly_series(spark: SparkSession, tables: str) -> DataFrame:
    return prepared_series(spark, tables)


def series_to_long(spark: SparkSession, tables: str) -> DataFrame:
    return long_series(spark, tables)


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    return SE.calendar_features(prepared_series(spark, tables), T.holiday_calendar(spark, tables))


def future_frame(spark: SparkSession, tables: str) -> DataFrame:
    return SE.future_frame(prepared_series(spark, tables), T.holiday_calendar(spark, tables))


def fill_forward_backward(spark: SparkSession, tables: str) -> DataFrame:
    dense = SE.densify_hours(T.hourly_series(spark, tables)).drop("present")
    return SE.fill_forward_backward(dense, H.MEASURES).select("series_id", "ts", *H.MEASURES)


def resample_mean(spark: SparkSession, tables: str, step_hours: int = 1) -> DataFrame:
    return SE.resample_mean(T.hourly_series(spark, tables), step_hours=step_hours).select(
        "series_id", "bucket_start", *H.MEASURES)


def floor_nonpositive(spark: SparkSession, tables: str) -> DataFrame:
    return SE.floor_nonpositive(long_series(spark, tables))


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    return SE.lag_features(long_series(spark, tables))


def interpolate_cubic_work(spark: SparkSession, tables: str) -> DataFrame:
    """Zero work minutes of each prepared series refilled by a cubic spline."""
    from loadcast.operators.spline import interpolate_cubic
    return interpolate_cubic(prepared_series(spark, tables).select("series_id", "ts", "work_min"))
