"""Model registry operations: latest record, best candidate, pending and attached tasks.

The registry is append-only: every fit or rerun adds a row, and the current
record of a key is chosen at read time with ``max_by`` / ``min_by``, which
aggregate partially per partition and ship one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.joins import with_each


KEY = ["model", "series_id", "metric"]
MODELS = ["sarima", "sarimax", "manual_sarima", "manual_sarimax", "lstm"]
ARIMA_MODELS = ["sarima", "sarimax"]
METRICS = ["work_min", "travel_min", "home_travel_min", "total_min"]
ORDER_COLUMNS = ["p", "d", "q", "sp", "sd", "sq", "period"]
REGISTRY_COLUMNS = ["registry_id", "model", "series_id", "metric", "status", *ORDER_COLUMNS,
                    "lstm_units", "dense_units", "dropout", "batch_size", "epochs", "score",
                    "saved_at"]


def latest_per_key(registry: DataFrame, key=KEY) -> DataFrame:
    """The record with the latest ``saved_at`` per key (larger ``registry_id`` on ties)."""
    cols = [c for c in registry.columns if c not in key]
    rec = F.max_by(F.struct(*cols), F.struct("saved_at", "registry_id"))
    agg = registry.groupBy(*key).agg(rec.alias("r"), F.count("*").alias("n_saves"))
    return agg.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols], "n_saves")


def best_candidate(registry: DataFrame, key=KEY) -> DataFrame:
    """Lowest finite score among successful records; the smaller ``registry_id`` wins ties."""
    ok = registry.where((F.col("status") == "ok") & F.col("score").isNotNull()
                        & ~F.isnan("score") & (F.abs("score") < F.lit(float("inf"))))
    pick = F.min_by(F.struct("registry_id", "score"), F.struct("score", "registry_id"))
    agg = ok.groupBy(*key).agg(pick.alias("b"), F.count("*").alias("n_candidates"))
    return agg.select(*key, "b.registry_id", "b.score", "n_candidates")


def task_grid(series: DataFrame, models=MODELS, metrics=METRICS) -> DataFrame:
    """Every series times every metric and model.

    The model-metric grid has a fixed size, so each series row is expanded
    in place, one output row per task.
    """
    grid = [{"model": m, "metric": x} for m in models for x in metrics]
    return with_each(series.select("series_id").distinct(), grid,
                     {"model": "string", "metric": "string"})


def pending(tasks: DataFrame, registry: DataFrame, key=KEY) -> DataFrame:
    """Tasks without a successful record: what a restarted run still has to fit."""
    done = registry.where(F.col("status") == "ok").select(*key)
    return tasks.join(done, list(key), "left_anti")


def attach_orders(tasks: DataFrame, registry: DataFrame, key=KEY) -> DataFrame:
    """Each task's latest successful ARIMA orders, or ``skipped`` without one."""
    latest_ok = latest_per_key(registry.where(F.col("status") == "ok"), key)
    joined = tasks.join(latest_ok.select(*key, "registry_id", *ORDER_COLUMNS), list(key), "left")
    status = F.when(F.col("registry_id").isNotNull(), F.lit("ready")).otherwise(F.lit("skipped"))
    return joined.select("series_id", "metric", "model", status.alias("status"), "registry_id",
                         *ORDER_COLUMNS)


def outcome_counts(tasks: DataFrame, registry: DataFrame, key=KEY) -> DataFrame:
    """Tasks per model and outcome: the status of the latest record, or ``missing``."""
    latest = latest_per_key(registry, key).select(*key, "status")
    joined = tasks.join(latest, list(key), "left")
    outcome = F.coalesce(F.col("status"), F.lit("missing"))
    return joined.groupBy("model", outcome.alias("outcome")).agg(F.count("*").alias("n_tasks"))

