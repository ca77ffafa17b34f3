"""Queries over the model registry: current records, best candidates, pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import registry as R
from loadcast.sources import tables as T
from loadcast.sources.registry import RegistryStore
from loadcast.workspace import run_dir

_TASKS = """
tasks AS (
  SELECT s.series_id, m.metric, o.model
  FROM (SELECT DISTINCT series_id FROM hourly_series) s,
       (VALUES ('work_min'), ('travel_min'), ('home_travel_min'), ('total_min')) m(metric),
       (VALUES {models}) o(model))"""

_ALL_MODELS = "('sarima'), ('sarimax'), ('manual_sarima'), ('manual_sarimax'), ('lstm')"

LATEST_MODEL_PER_KEY_SQL = """
SELECT model, series_id, metric, registry_id, status, p, d, q, sp, sd, sq, period, lstm_units,
       dense_units, dropout, batch_size, epochs, score, saved_at, n_saves
FROM (SELECT *, row_number() OVER (PARTITION BY model, series_id, metric
                                   ORDER BY saved_at DESC, registry_id DESC) AS rn,
             count(*) OVER (PARTITION BY model, series_id, metric) AS n_saves
      FROM model_registry)
WHERE rn = 1"""

SELECT_BEST_CANDIDATE_SQL = """
SELECT model, series_id, metric, registry_id, score, n_candidates
FROM (SELECT *, row_number() OVER (PARTITION BY model, series_id, metric ORDER BY score, registry_id) AS rn,
             count(*) OVER (PARTITION BY model, series_id, metric) AS n_candidates
      FROM model_registry
      WHERE status = 'ok' AND score IS NOT NULL AND isfinite(score))
WHERE rn = 1"""

PENDING_FITS_SQL = "WITH " + _TASKS.format(models=_ALL_MODELS) + """
SELECT series_id, metric, model FROM tasks t
WHERE NOT EXISTS (SELECT 1 FROM model_registry r WHERE r.status = 'ok' AND r.series_id = t.series_id
                  AND r.metric = t.metric AND r.model = t.model)"""

ATTACH_SAVED_ORDERS_SQL = "WITH " + _TASKS.format(models="('sarima'), ('sarimax')") + """,
latest_ok AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, series_id, metric
                                              ORDER BY saved_at DESC, registry_id DESC) AS rn
                 FROM model_registry WHERE status = 'ok') WHERE rn = 1)
SELECT t.series_id, t.metric, t.model,
       CASE WHEN l.registry_id IS NULL THEN 'skipped' ELSE 'ready' END AS status,
       l.registry_id, l.p, l.d, l.q, l.sp, l.sd, l.sq, l.period
FROM tasks t LEFT JOIN latest_ok l USING (series_id, metric, model)"""

RUN_REPORT_SQL = "WITH " + _TASKS.format(models=_ALL_MODELS) + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, series_id, metric
                                              ORDER BY saved_at DESC, registry_id DESC) AS rn
                 FROM model_registry) WHERE rn = 1)
SELECT t.model, coalesce(l.status, 'missing') AS outcome, count(*) AS n_tasks
FROM tasks t LEFT JOIN latest l USING (series_id, metric, model)
GROUP BY ALL"""


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return T.model_registry(spark, tables).select(*R.REGISTRY_COLUMNS)


def latest_model_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Current record per model, series and metric, served from an append-only store.

    The saved records are appended to a fresh store in two batches, older
    saves first, and the store answers with the latest record of each key.
    """
    records = _registry(spark, tables)
    store = RegistryStore(spark, run_dir(spark, "model_registry"))
    cut = records.agg(F.percentile_approx("saved_at", 0.5)).first()[0]
    store.append(records.where(F.col("saved_at") <= F.lit(cut)))
    store.append(records.where(F.col("saved_at") > F.lit(cut)))
    return store.latest()


def select_best_candidate(spark: SparkSession, tables: str) -> DataFrame:
    return R.best_candidate(_registry(spark, tables))


def _tasks(spark: SparkSession, tables: str, models) -> DataFrame:
    return R.task_grid(T.hourly_series(spark, tables), models=models)


def pending_fits(spark: SparkSession, tables: str) -> DataFrame:
    return R.pending(_tasks(spark, tables, R.MODELS), _registry(spark, tables)).select(
        "series_id", "metric", "model")


def attach_saved_orders(spark: SparkSession, tables: str) -> DataFrame:
    return R.attach_orders(_tasks(spark, tables, R.ARIMA_MODELS), _registry(spark, tables))


def run_report(spark: SparkSession, tables: str) -> DataFrame:
    return R.outcome_counts(_tasks(spark, tables, R.MODELS), _registry(spark, tables))
