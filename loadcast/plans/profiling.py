"""The profiling job: counts, means, statistics, correlations and dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import profile as P
from loadcast.operators.clean import CATEGORY_COLUMNS
from loadcast.operators.hourly import SERIES_COLUMNS
from loadcast.plans import sql_parts as S
from loadcast.plans.cleaning import clean_incidents
from loadcast.plans.series import prepared_series
from loadcast.workspace import materialize, run_dir

INCIDENT_NUMERIC = ["travel_min", "work_min", "home_travel_min", "is_holiday", "is_weekend", "season"]
SERIES_NUMERIC = [c for c in SERIES_COLUMNS if c not in ("series_id", "ts")]

_PERIOD = "created_at BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2024-04-30 00:00:00'"

INCIDENTS_BY_REGION_SQL = "WITH " + S.CLEAN_CTE + f"""
SELECT region_id, n_incidents,
       CAST(row_number() OVER (ORDER BY n_incidents DESC, region_id) AS INTEGER) AS rank
FROM (SELECT region_id, count(*) AS n_incidents FROM clean
      WHERE {_PERIOD} AND region_id IS NOT NULL GROUP BY region_id)"""

HOURLY_DURATION_MEANS_SQL = "WITH " + S.CLEAN_CTE + f"""
SELECT region_id, date_trunc('hour', created_at) AS ts, avg(travel_min) AS mean_travel_min,
       avg(work_min) AS mean_work_min, avg(home_travel_min) AS mean_home_travel_min
FROM clean WHERE {_PERIOD} AND region_id IS NOT NULL GROUP BY ALL"""


def _values_sql(source: str, cols, dataset: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {dataset} AS dataset, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value "
        f"FROM {source} WHERE {c} IS NOT NULL" for c in cols)


_PROFILE_VALUES = ("WITH " + S.CLEAN_CTE + ", " + S.PREPARED_CTE.strip() + """,
vals AS (""" + _values_sql("clean", INCIDENT_NUMERIC, "'incidents'") + "\nUNION ALL\n"
                   + _values_sql("prepared", SERIES_NUMERIC, "series_id") + ")")

NUMERIC_PROFILE_SQL = _PROFILE_VALUES + """
SELECT dataset, column_name, count(value) AS n,
       CAST(sum(CAST(value AS DECIMAL(38, 12))) AS DOUBLE) / count(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max,
       CAST(sum(CAST(value AS DECIMAL(38, 12))) AS DOUBLE) AS sum
FROM vals GROUP BY dataset, column_name"""


def _corr_sql(source: str, cols, dataset: str) -> str:
    parts = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if a <= b else (b, a)
            r = (f"CASE WHEN regr_count({x}, {y}) >= 2 AND regr_sxx({x}, {y}) * regr_syy({x}, {y}) > 0 "
                 f"THEN regr_sxy({x}, {y}) / sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})) END")
            parts.append(f"SELECT {dataset} AS dataset, '{a}' AS col_a, '{b}' AS col_b, {r} AS r "
                         f"FROM {source} GROUP BY 1")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = ("WITH " + S.CLEAN_CTE + ", " + S.PREPARED_CTE.strip() + "\n"
                          + _corr_sql("clean",
                                      INCIDENT_NUMERIC, "'incidents'")
                          + "\nUNION ALL\n" + _corr_sql("prepared", SERIES_NUMERIC, "series_id"))

CATEGORY_DICTIONARY_SQL = "WITH " + S.CLEAN_CTE + ",\nvals AS (" + "\nUNION\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM clean" for c in CATEGORY_COLUMNS) + """)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C" ASC NULLS FIRST) - 1 AS INTEGER) AS value_index
FROM vals"""

ONE_HOT_CATEGORIES_SQL = "WITH " + S.CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT task_id, source_file, '{c}_' || {c} AS feature, 1 AS indicator FROM clean WHERE {c} IS NOT NULL"
    for c in CATEGORY_COLUMNS)


def _profiled(spark: SparkSession, tables: str) -> DataFrame:
    return P.in_profiled_period(clean_incidents(spark, tables))


def incidents_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return P.count_by(_profiled(spark, tables)).select(
        "region_id", F.col("n_incidents").cast("long"), "rank")


def hourly_duration_means(spark: SparkSession, tables: str) -> DataFrame:
    return P.hourly_means(_profiled(spark, tables), ["travel_min", "work_min", "home_travel_min"])


def profile_of(clean: DataFrame, prepared: DataFrame) -> DataFrame:
    """Statistics with exact quartiles of each numeric column of clean incidents and of each prepared series.

    The exact quartiles read the values several times, so the long value
    table is written once instead of re-parsing the exports per pass.
    """
    values = P.to_values(clean, INCIDENT_NUMERIC, "incidents").unionByName(P.to_values(prepared, SERIES_NUMERIC, dataset_col="series_id"))
    return P.numeric_profile(materialize(values, "profile_values")).select(
        "dataset", "column_name", F.col("n").cast("long"), "mean", "std", "min", "q25", "q50",
        "q75", "max", "sum")


def numeric_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile_of(clean_incidents(spark, tables), prepared_series(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    inc = P.correlation_pairs(clean_incidents(spark, tables), INCIDENT_NUMERIC, "incidents")
    ser = P.correlation_pairs(prepared_series(spark, tables), SERIES_NUMERIC, dataset_col="series_id")
    return inc.unionByName(ser)


def category_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return P.category_dictionary(clean_incidents(spark, tables), CATEGORY_COLUMNS)


def one_hot_categories(spark: SparkSession, tables: str) -> DataFrame:
    return P.one_hot_long(clean_incidents(spark, tables), CATEGORY_COLUMNS,
                          ["task_id", "source_file"])


def preliminary_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Whole profiling job; writes every profile table and returns the numeric profile."""
    # As Parquet each is computed once, and every profile reads only its own columns.
    clean = materialize(clean_incidents(spark, tables), "profiled_incidents")
    prepared = materialize(prepared_series(spark, tables), "profiled_series")
    out = run_dir(spark, "preliminary_profile")
    profiled = P.in_profiled_period(clean)
    P.count_by(profiled).write.mode("overwrite").parquet(f"{out}/incidents_by_region")
    P.hourly_means(profiled, ["travel_min", "work_min", "home_travel_min"]).write.mode(
        "overwrite").parquet(f"{out}/hourly_duration_means")
    profile_of(clean, prepared).write.mode("overwrite").parquet(f"{out}/numeric_profile")
    P.correlation_pairs(clean, INCIDENT_NUMERIC, "incidents").unionByName(
        P.correlation_pairs(prepared, SERIES_NUMERIC, dataset_col="series_id")).write.mode(
        "overwrite").parquet(f"{out}/correlation_matrix")
    P.category_dictionary(clean, CATEGORY_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/category_dictionary")
    return spark.read.parquet(f"{out}/numeric_profile")
