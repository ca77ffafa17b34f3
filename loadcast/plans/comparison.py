"""The model comparison job: saved result files to a leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import compare as C
from loadcast.sources import tables as T
from loadcast.workspace import run_dir

_MODELS = "('sarima'), ('sarimax'), ('fb_prophet'), ('algorithmic_approach'), ('lstm')"
_PATH = r"^plots/([^/]+)/params/(.*?)[.]csv_(.*)_params[.]json$"


def _num(key: str) -> str:
    tok = f"regexp_extract(body, '(?i)\"{key}\"\\s*:\\s*([^,}}\\]\\s]+)', 1)"
    v = f"(CASE WHEN {tok} <> '' THEN TRY_CAST({tok} AS DOUBLE) END)"
    return f"(CASE WHEN json_valid(body) AND abs({v}) < 'inf'::DOUBLE THEN {v} END)"


_METRICS = f"""
metrics AS (
  SELECT regexp_extract(path, '{_PATH}', 1) AS model,
         regexp_extract(path, '{_PATH}', 2) AS series_id,
         regexp_extract(path, '{_PATH}', 3) AS measure,
         {_num('mae')} AS mae, {_num('mape')} AS mape, json_valid(body) AS valid
  FROM result_files
  WHERE regexp_matches(path, '{_PATH}')
    AND regexp_extract(path, '{_PATH}', 1) IN ('sarima', 'sarimax', 'fb_prophet', 'algorithmic_approach', 'lstm')),
grid AS (
  SELECT m.model, k.series_id, k.measure, r.mae, r.mape, r.mae IS NOT NULL AS has_score
  FROM (SELECT DISTINCT series_id, measure FROM metrics) k
  CROSS JOIN (VALUES {_MODELS}) m(model)
  LEFT JOIN metrics r ON r.model = m.model AND r.series_id = k.series_id AND r.measure = k.measure),
ranked AS (
  SELECT model, mean_mae,
         CAST(row_number() OVER (ORDER BY mean_mae ASC NULLS LAST, model) AS INTEGER) AS mae_rank,
         mean_mape,
         CAST(row_number() OVER (ORDER BY mean_mape ASC NULLS LAST, model) AS INTEGER) AS mape_rank,
         n_scored
  FROM (SELECT model, avg(mae) AS mean_mae, avg(mape) AS mean_mape, count(mae) AS n_scored
        FROM grid GROUP BY model))"""

RESULT_METRICS_SQL = "WITH " + _METRICS + "\nSELECT * FROM metrics"
COMPLETE_SCORE_GRID_SQL = "WITH " + _METRICS + "\nSELECT * FROM grid"
SCORE_MATRIX_SQL = "WITH " + _METRICS + """
SELECT series_id, measure,
       max(mae) FILTER (WHERE model = 'sarima') AS sarima,
       max(mae) FILTER (WHERE model = 'sarimax') AS sarimax,
       max(mae) FILTER (WHERE model = 'fb_prophet') AS fb_prophet,
       max(mae) FILTER (WHERE model = 'algorithmic_approach') AS algorithmic_approach,
       max(mae) FILTER (WHERE model = 'lstm') AS lstm
FROM grid GROUP BY series_id, measure"""
RANK_MODELS_SQL = "WITH " + _METRICS + "\nSELECT * FROM ranked"
COMPARE_MODELS_JOB_SQL = RANK_MODELS_SQL
MODEL_PODIUM_SQL = "WITH " + _METRICS + """
SELECT * FROM (
  SELECT 'mae' AS criterion, CAST(row_number() OVER (ORDER BY mae_rank) AS INTEGER) AS place, model,
         mean_mae AS mean_error FROM ranked WHERE mean_mae IS NOT NULL
  UNION ALL
  SELECT 'mape', CAST(row_number() OVER (ORDER BY mape_rank) AS INTEGER), model, mean_mape
  FROM ranked WHERE mean_mape IS NOT NULL)
WHERE place <= 3"""
MODEL_STATS_SQL = "WITH " + _METRICS + """
SELECT model, avg(mae) AS mae_mean, median(mae) AS mae_median, stddev_samp(mae) AS mae_std,
       avg(mape) AS mape_mean, median(mape) AS mape_median, stddev_samp(mape) AS mape_std
FROM grid GROUP BY model"""


def _metrics(spark: SparkSession, tables: str) -> DataFrame:
    return C.result_metrics(T.result_files(spark, tables))


def _grid(spark: SparkSession, tables: str) -> DataFrame:
    return C.score_grid(_metrics(spark, tables))


def result_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return _metrics(spark, tables)


def complete_score_grid(spark: SparkSession, tables: str) -> DataFrame:
    return _grid(spark, tables)


def score_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return C.score_matrix(_grid(spark, tables))


def rank_models(spark: SparkSession, tables: str) -> DataFrame:
    return C.rank_models(_grid(spark, tables))


def model_podium(spark: SparkSession, tables: str) -> DataFrame:
    return C.podium(C.rank_models(_grid(spark, tables)))


def model_stats(spark: SparkSession, tables: str) -> DataFrame:
    return C.model_stats(_grid(spark, tables))


def compare_models_job(spark: SparkSession, tables: str) -> DataFrame:
    """Whole comparison job: metrics, grid, matrix, podium and statistics are written;
    unparseable files are listed in a report; the leaderboard is returned."""
    files = T.result_files(spark, tables)
    out = run_dir(spark, "compare_models")
    metrics = C.result_metrics(files)
    metrics.write.mode("overwrite").parquet(f"{out}/result_metrics")
    C.invalid_files(files).write.mode("overwrite").parquet(f"{out}/unparseable_files")
    metrics = spark.read.parquet(f"{out}/result_metrics")
    grid = C.score_grid(metrics)
    grid.write.mode("overwrite").parquet(f"{out}/score_grid")
    grid = spark.read.parquet(f"{out}/score_grid")
    C.score_matrix(grid).write.mode("overwrite").parquet(f"{out}/score_matrix")
    ranking = C.rank_models(grid)
    ranking.write.mode("overwrite").parquet(f"{out}/ranking")
    ranking = spark.read.parquet(f"{out}/ranking")
    C.podium(ranking).write.mode("overwrite").parquet(f"{out}/podium")
    C.model_stats(grid).write.mode("overwrite").parquet(f"{out}/model_stats")
    return ranking
