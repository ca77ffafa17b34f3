"""Cleaning of raw task export lines into typed incident rows.

Rules run in a fixed order because the trim threshold depends on every row
that survives the earlier ones:

1. drop forwarded tasks (non-blank forwarded time);
2. drop lines where work minutes, work start and work end are all missing;
3. impute missing work minutes as end minus start, in fractional minutes;
4. keep ``0 < work_min <= 10000``;
5. keep ``work_min`` at or below the global 0.995 quantile of step 4's rows;
6. drop lines without a creation time.

Steps 1-4 and 6 are per-row filters.  Step 5 needs one scalar computed over
the whole table, which ``work_threshold`` obtains from a pass that reads only
the four columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.calendar import minutes_between, with_calendar_flags
from loadcast.functions.parse import is_blank, is_missing_text, parse_minutes, parse_time
from loadcast.operators.quantile import approx_quantile, exact_quantile

WORK_MIN_LOW = 0.0
WORK_MIN_HIGH = 10_000.0
TRIM_QUANTILE = 0.995

CATEGORY_COLUMNS = ["region_name", "incident_type", "primary_fault", "vehicle_type",
                    "vehicle_brand", "vehicle_model"]

CLEAN_COLUMNS = ["task_id", "source_file", "region_id", "region_name", "created_at",
                 "incident_type", "primary_fault", "vehicle_type", "vehicle_brand",
                 "vehicle_model", "travel_min", "work_min", "home_travel_min",
                 "is_holiday", "is_weekend", "season"]

# Raw text column -> (typed column, kind) for the parse step and the quarantine report.
PARSED_TEXT_COLUMNS = {
    "task_creation_time": ("created_at", "time"),
    "measured_start_work_time": ("work_start", "time"),
    "measured_end_work_time": ("work_end", "time"),
    "measured_travel_time": ("travel_min", "minutes"),
    "measured_work_time": ("work_min", "minutes"),
    "measured_home_travel_time": ("home_travel_min", "minutes"),
}

# Columns of a raw task export line that cleaning reads.
TASK_COLUMNS = ["task_id", "source_file", "region_id", *CATEGORY_COLUMNS, *PARSED_TEXT_COLUMNS,
                "forwarded_time"]


def _parser(kind: str):
    return parse_time if kind == "time" else parse_minutes


def parse_once(raw: DataFrame, *columns: Column) -> DataFrame:
    """``raw.select(*columns)``, with each parse evaluated once per row.

    The cleaning rules filter on parsed values; left alone, Catalyst pushes
    those filters below the projection and copies the regular expressions
    into every condition.  A one-element ``inline`` is a generator that
    filters on its output cannot pass, so each text is parsed once.
    """
    return raw.select(F.inline(F.array(F.struct(*columns))))


def parse_tasks(raw: DataFrame, *also: str) -> DataFrame:
    """Typed columns from the raw text; unparseable values become NULL.  Columns named in ``also`` stay as they are."""
    typed = [F.col(c) for c in ["task_id", "source_file", "region_id", *CATEGORY_COLUMNS, *also]]
    parsed = [_parser(kind)(src).alias(dst) for src, (dst, kind) in PARSED_TEXT_COLUMNS.items()]
    forwarded = (~is_blank("forwarded_time")).alias("is_forwarded")
    return parse_once(raw, *typed, *parsed, forwarded)


def drop_forwarded(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_forwarded"))


def drop_all_missing(df: DataFrame, cols=("work_min", "work_start", "work_end")) -> DataFrame:
    return df.dropna(how="all", subset=list(cols))


def impute_work_minutes(df: DataFrame) -> DataFrame:
    """Missing work minutes become end minus start; ``work_imputed`` marks those rows."""
    return (df.withColumn("work_imputed", F.col("work_min").isNull())
            .withColumn("work_min", F.coalesce(F.col("work_min"),
                                               minutes_between("work_start", "work_end"))))


def keep_range(df: DataFrame, column: str = "work_min", low: float = WORK_MIN_LOW,
               high: float = WORK_MIN_HIGH) -> DataFrame:
    """Keep ``low < x <= high``; NULL is dropped."""
    return df.where((F.col(column) > low) & (F.col(column) <= high))


def range_checked(raw: DataFrame) -> DataFrame:
    """Rows after rules 1-4, typed, with ``work_imputed``."""
    return keep_range(impute_work_minutes(drop_all_missing(drop_forwarded(parse_tasks(raw)))))


def range_checked_or_rejected(raw: DataFrame, rejected: str) -> DataFrame:
    """The rows of ``range_checked``, and those with a value in ``rejected``, in one pass over the raw lines."""
    typed = impute_work_minutes(parse_tasks(raw, rejected))
    # Rule 2 drops no other lines here: without work minutes, start and end there is nothing to impute.
    passed = ~F.col("is_forwarded") & (F.col("work_min") > WORK_MIN_LOW) & (F.col("work_min") <= WORK_MIN_HIGH)
    return typed.where(passed | F.col(rejected).isNotNull())


def work_threshold(raw: DataFrame, q: float = TRIM_QUANTILE) -> tuple[int, float | None]:
    """``(n, threshold)``: the exact ``q`` quantile of work minutes after rules 1-4."""
    rows = keep_range(impute_work_minutes(drop_all_missing(
        parse_once(raw.where(is_blank("forwarded_time")),
                   parse_minutes("measured_work_time").alias("work_min"),
                   parse_time("measured_start_work_time").alias("work_start"),
                   parse_time("measured_end_work_time").alias("work_end")))))
    return exact_quantile(rows, "work_min", q)


def approx_work_threshold(raw: DataFrame, q: float = TRIM_QUANTILE,
                          accuracy: int = 10_000) -> DataFrame:
    """Sketch-based version of ``work_threshold`` for inputs too large for a second pass."""
    return approx_quantile(range_checked(raw), "work_min", q, accuracy)


def finish_clean(checked: DataFrame, threshold: float | None, calendar: DataFrame) -> DataFrame:
    """Rules 5 and 6 and calendar flags on rows that passed rules 1-4."""
    kept = checked.where(F.col("work_min") <= F.lit(threshold)) if threshold is not None \
        else checked.limit(0)
    kept = kept.where(F.col("created_at").isNotNull())
    return with_calendar_flags(kept, calendar, ts="created_at").select(*CLEAN_COLUMNS)


def stage_counts(raw: DataFrame, threshold: float | None) -> DataFrame:
    """Lines left after each cleaning rule, and how many of them were imputed.

    One aggregation pass with conditional counts, so the report costs one
    scan whatever the number of stages.
    """
    p = impute_work_minutes(parse_tasks(raw))
    kept1 = ~F.col("is_forwarded")
    kept2 = kept1 & (F.col("work_min").isNotNull() | F.col("work_start").isNotNull()
                     | F.col("work_end").isNotNull())
    kept3 = kept2 & (F.col("work_min") > WORK_MIN_LOW) & (F.col("work_min") <= WORK_MIN_HIGH)
    thr = F.lit(threshold).cast("double")
    kept4 = kept3 & (F.col("work_min") <= thr)
    kept5 = kept4 & F.col("created_at").isNotNull()
    imp = F.col("work_imputed")
    stages = [("raw", F.lit(True), F.lit(False)), ("forwarded_dropped", kept1, F.lit(False)),
              ("all_missing_dropped", kept2, F.lit(False)), ("range_kept", kept3, imp),
              ("quantile_kept", kept4, imp), ("creation_time_kept", kept5, imp)]
    aggs = []
    for i, (name, cond, imputed) in enumerate(stages):
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"n{i}"))
        aggs.append(F.count_if(F.coalesce(cond & imputed, F.lit(False))).alias(f"m{i}"))
    totals = p.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                              F.col(f"n{i}").alias("n_rows"), F.col(f"m{i}").alias("n_imputed"))
                     for i, (name, _, _) in enumerate(stages)])
    return totals.select(F.inline(rows)).select(
        F.col("stage_order").cast("int"), "stage", F.col("n_rows").cast("long"),
        F.col("n_imputed").cast("long"))


def parse_quarantine(raw: DataFrame) -> DataFrame:
    """One row per raw line and column whose present text does not parse.

    A narrow transformation: each line emits its failing columns through
    ``explode``, so the report scales with the scan and needs no shuffle.
    """
    failures = []
    for src, (_, kind) in PARSED_TEXT_COLUMNS.items():
        failed = ~is_missing_text(src) & _parser(kind)(src).isNull()
        failures.append(F.when(failed, F.struct(F.lit(src).alias("column_name"),
                                                F.col(src).alias("raw_value"))))
    return (raw.select("task_id", "source_file", F.explode(F.array(*failures)).alias("f"))
            .where(F.col("f").isNotNull())
            .select("task_id", "source_file", "f.column_name", "f.raw_value"))
