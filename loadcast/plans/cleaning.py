"""The cleaning job and its reports: raw export lines to the clean incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.calendar import round_hour
from loadcast.operators import clean as C
from loadcast.plans import sql_parts as S
from loadcast.sources import tables as T
from loadcast.sources.exports import read_task_exports, read_text, write_text
from loadcast.operators.quantile import exact_quantile
from loadcast.workspace import materialize, run_dir

CLEAN_INCIDENTS_SQL = "WITH " + S.CLEAN_CTE + "\nSELECT * FROM clean"

WORK_TRIM_THRESHOLD_SQL = "WITH " + S.PARSED_CTE + """
SELECT n_values, threshold,
       (SELECT count(*) FROM ranged WHERE work_min > threshold) AS n_above
FROM threshold"""

CLEANING_STAGE_COUNTS_SQL = "WITH " + S.PARSED_CTE + """,
typed AS (
  SELECT *, work_raw IS NULL AS imp,
         coalesce(work_raw, date_diff('microsecond', work_start, work_end) / 60000000.0::DOUBLE) AS w
  FROM parsed),
flags AS (
  SELECT imp, NOT is_forwarded AS k1,
         NOT is_forwarded AND NOT (work_raw IS NULL AND work_start IS NULL AND work_end IS NULL) AS k2,
         created_at IS NOT NULL AS has_created, w FROM typed),
f3 AS (SELECT *, k2 AND coalesce(w > 0 AND w <= 10000, false) AS k3 FROM flags),
f4 AS (SELECT *, k3 AND coalesce(w <= (SELECT threshold FROM threshold), false) AS k4 FROM f3)
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM f4), 0),
  (2, 'forwarded_dropped', (SELECT count(*) FILTER (WHERE k1) FROM f4), 0),
  (3, 'all_missing_dropped', (SELECT count(*) FILTER (WHERE k2) FROM f4), 0),
  (4, 'range_kept', (SELECT count(*) FILTER (WHERE k3) FROM f4), (SELECT count(*) FILTER (WHERE k3 AND imp) FROM f4)),
  (5, 'quantile_kept', (SELECT count(*) FILTER (WHERE k4) FROM f4), (SELECT count(*) FILTER (WHERE k4 AND imp) FROM f4)),
  (6, 'creation_time_kept', (SELECT count(*) FILTER (WHERE k4 AND has_created) FROM f4),
      (SELECT count(*) FILTER (WHERE k4 AND has_created AND imp) FROM f4))
) AS t(stage_order, stage, n_rows, n_imputed)"""

_QUARANTINE_PARTS = [
    (src, S.time(src) if kind == "time" else S.minutes(src))
    for src, (_, kind) in C.PARSED_TEXT_COLUMNS.items()]

INCIDENT_PARSE_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT task_id, source_file, '{src}' AS column_name, {src} AS raw_value FROM incident_tasks "
    f"WHERE NOT {S.missing_text(src)} AND {parsed} IS NULL"
    for src, parsed in _QUARANTINE_PARTS)

ROUND_TO_HOUR_SQL = "WITH " + S.CLEAN_CTE + """
SELECT task_id, source_file, created_at,
       make_timestamp(CAST(round_even(epoch_us(created_at) / 3600000000.0, 0) AS BIGINT) * 3600000000) AS rounded_hour
FROM clean"""


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return T.incident_tasks(spark, tables), T.holiday_calendar(spark, tables)


def clean_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Clean incident rows for queries built on top of them, from typed rows that are written once."""
    raw, cal = _inputs(spark, tables)
    return _clean_typed(raw, cal)


def build_clean_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Whole cleaning job over the ``incident_tasks`` table of a folder."""
    return write_clean_incidents(*_inputs(spark, tables))


def clean_exports(spark: SparkSession, exports: str, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole cleaning job over a folder of ``;``-separated task exports: clean incidents and rejected lines.

    Both are written as delimited text with a header and read back from it.
    Rejected are lines with more fields than their file's header (source_file and
    rejected_line, its text), as it is unknown which of the fields is wrong.  The raw
    files are read a single time.
    """
    lines = read_task_exports(spark, exports, rejected="rejected_line")
    typed = materialize(C.range_checked_or_rejected(lines, "rejected_line"), "export_lines")
    checked = typed.where("rejected_line is null")
    _, threshold = exact_quantile(checked, "work_min", C.TRIM_QUANTILE)
    clean = C.finish_clean(checked, threshold, calendar)
    rejected = typed.where("rejected_line is not null").select("source_file", "rejected_line")
    out = run_dir(spark, "clean_exports")
    write_text(clean, f"{out}/clean_incidents")
    write_text(rejected, f"{out}/rejected_lines")
    return read_text(spark, f"{out}/clean_incidents", clean.schema), read_text(spark, f"{out}/rejected_lines", rejected.schema)


def _clean_typed(raw: DataFrame, cal: DataFrame) -> DataFrame:
    """Clean incidents, with the raw text read and parsed a single time.

    Rules 1-4 are per row; their typed output is written, and the threshold
    passes read one Parquet column of it instead of the exports.
    """
    checked = materialize(C.range_checked(raw), "clean_incidents_checked")
    _, threshold = exact_quantile(checked, "work_min", C.TRIM_QUANTILE)
    return C.finish_clean(checked, threshold, cal)


def write_clean_incidents(raw: DataFrame, cal: DataFrame) -> DataFrame:
    """Apply the cleaning rules to raw lines and write the clean table.

    Returns the written table read back, which also cuts the lineage for
    the jobs that continue from it.
    """
    spark = raw.sparkSession
    out = run_dir(spark, "clean_incidents")
    _clean_typed(raw, cal).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*C.CLEAN_COLUMNS)


def work_trim_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """The exact 0.995 quantile of valid work minutes, its n and the count above it."""
    raw = T.incident_tasks(spark, tables)
    checked = materialize(C.range_checked(raw).select("work_min"), "work_minutes")
    n, thr = exact_quantile(checked, "work_min", C.TRIM_QUANTILE)
    above = checked.where(F.col("work_min") > F.lit(thr)).select(F.count("*").alias("n_above"))
    return above.select(F.lit(n).cast("long").alias("n_values"),
                        F.lit(thr).cast("double").alias("threshold"),
                        F.col("n_above").cast("long"))


def approx_work_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based trim threshold: rank error at most 0.0001 n."""
    return C.approx_work_threshold(T.incident_tasks(spark, tables))


def cleaning_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines left after each rule; written beside the clean table."""
    raw = T.incident_tasks(spark, tables)
    _, thr = C.work_threshold(raw)
    report = C.stage_counts(raw, thr)
    out = run_dir(spark, "clean_incidents_report")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def incident_parse_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines whose present time or minute text does not parse; written beside the clean table."""
    out = run_dir(spark, "clean_incidents_quarantine")
    C.parse_quarantine(T.incident_tasks(spark, tables)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def round_to_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Creation time of each clean incident rounded to the nearest hour, half to even."""
    return clean_incidents(spark, tables).select(
        "task_id", "source_file", "created_at", round_hour("created_at").alias("rounded_hour"))


def clean_incidents_incremental(spark: SparkSession, tables: str,
                                files_per_run: int = 12) -> DataFrame:
    """Incremental cleaning over export files, stopped after two runs and resumed.

    The second cleaner starts from the state folder alone, as a restarted
    process would; the final table equals the full cleaning job.
    """
    from loadcast.streaming.incremental_clean import IncrementalCleaner

    raw, cal = _inputs(spark, tables)
    state = run_dir(spark, "clean_incidents_incremental")
    IncrementalCleaner(spark, state, cal, files_per_run).run_all(raw, max_runs=2)
    resumed = IncrementalCleaner(spark, state, cal, files_per_run)
    resumed.run_all(raw)
    return resumed.clean_table(raw)
