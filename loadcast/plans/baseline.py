"""The baseline forecasting job over the prepared series, and its holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import baseline as B
from loadcast.operators import evaluate as E
from loadcast.operators.series import holdout_split as split_holdout
from loadcast.plans import sql_parts as S
from loadcast.plans.series import long_series
from loadcast.workspace import materialize, read_partitioned, run_dir

BASELINE_MODEL = "algorithmic_approach"

HOLDOUT_CTE = S.PREPARED_CTE + """,
ends AS (SELECT series_id, metric, max(ts) AS last_ts FROM long GROUP BY ALL),
holdout AS (
  SELECT l.series_id, l.metric, l.ts,
         CASE WHEN l.ts > e.last_ts - INTERVAL 96 HOUR AND l.ts <= e.last_ts THEN 'test'
              WHEN l.ts <= e.last_ts - INTERVAL 96 HOUR AND l.ts >= TIMESTAMP '2023-01-01' THEN 'train' END AS segment,
         l.y
  FROM long l JOIN ends e USING (series_id, metric)),
base_ends AS (SELECT series_id, metric, date_trunc('day', max(ts)) AS last_ts FROM long GROUP BY ALL),
base_split AS (
  SELECT * FROM (
    SELECT l.series_id, l.metric, l.ts,
           CASE WHEN l.ts > e.last_ts - INTERVAL 96 HOUR AND l.ts <= e.last_ts THEN 'test'
                WHEN l.ts <= e.last_ts - INTERVAL 96 HOUR AND l.ts >= TIMESTAMP '2023-01-01' THEN 'train' END AS segment,
           l.y
    FROM long l JOIN base_ends e USING (series_id, metric))
  WHERE segment IS NOT NULL),
slots AS (
  SELECT * FROM (
    SELECT series_id, metric, CAST(hour(ts) AS INTEGER) AS hour_of_day,
           CAST(row_number() OVER (PARTITION BY series_id, metric, hour(ts) ORDER BY ts DESC) AS INTEGER) AS recency,
           ts, y
    FROM base_split WHERE segment = 'train')
  WHERE recency <= 72),
forecast AS (
  SELECT t.series_id, t.metric, t.ts,
         CAST(row_number() OVER (PARTITION BY t.series_id, t.metric ORDER BY t.ts) AS INTEGER) AS step,
         t.y, m.yhat
  FROM base_split t
  LEFT JOIN (SELECT series_id, metric, hour_of_day, avg(y) AS yhat FROM slots GROUP BY ALL) m
    ON t.series_id = m.series_id AND t.metric = m.metric AND hour(t.ts) = m.hour_of_day
  WHERE t.segment = 'test'),
scored AS (
  SELECT *, y - yhat AS e, CASE WHEN y = 0 THEN 0.1 ELSE y END AS z FROM forecast WHERE yhat IS NOT NULL)"""

HOLDOUT_SPLIT_SQL = "WITH " + HOLDOUT_CTE + "\nSELECT * FROM holdout WHERE segment IS NOT NULL"

LAST_N_PER_SLOT_SQL = "WITH " + HOLDOUT_CTE + "\nSELECT * FROM slots"

SEASONAL_BASELINE_FORECAST_SQL = "WITH " + HOLDOUT_CTE + "\nSELECT * FROM forecast"

SEASONAL_BASELINE_SCORES_SQL = "WITH " + HOLDOUT_CTE + """
SELECT 'algorithmic_approach' AS model, series_id, metric, avg(abs(y - yhat)) AS mae,
       avg(abs(z - yhat) / abs(z)) AS mape, count(*) AS n_test
FROM scored GROUP BY series_id, metric"""

BASELINE_ERROR_METRICS_SQL = "WITH " + HOLDOUT_CTE + """
SELECT series_id, metric, avg(abs(y - yhat)) AS mae, avg(abs(z - yhat) / abs(z)) AS mape,
       avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       CASE WHEN sum((y - ybar) * (y - ybar)) > 0
            THEN 1 - sum(e * e) / sum((y - ybar) * (y - ybar)) END AS r2,
       1.96 * stddev_pop(e) AS band
FROM (SELECT *, avg(y) OVER (PARTITION BY series_id, metric) AS ybar FROM scored)
GROUP BY series_id, metric"""

BASELINE_TIMELINE_SQL = "WITH " + HOLDOUT_CTE + """
SELECT series_id, metric, segment, ts, y AS value FROM base_split
UNION ALL
SELECT series_id, metric, 'forecast' AS segment, ts, yhat AS value FROM forecast"""


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Last 96 hours of each prepared series as test, training from 2023-01-01."""
    return split_holdout(long_series(spark, tables)).select(
        "series_id", "metric", "ts", "segment", "y")


def _baseline_split(spark: SparkSession, tables: str) -> DataFrame:
    return B.baseline_holdout(long_series(spark, tables))


def last_n_per_slot(spark: SparkSession, tables: str) -> DataFrame:
    return B.last_n_per_slot(_baseline_split(spark, tables))


def seasonal_baseline_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline forecasts with actuals, written per series and metric."""
    fc = B.seasonal_mean_forecast(_baseline_split(spark, tables))
    out = run_dir(spark, "baseline_forecasts")
    fc.write.mode("overwrite").partitionBy("series_id", "metric").parquet(out)
    return read_partitioned(spark, out, fc.schema)


def seasonal_baseline_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Whole baseline job: prepare, split, forecast, score; saves one record per key."""
    fc = B.seasonal_mean_forecast(_baseline_split(spark, tables))
    scores = E.scores(fc).select(F.lit(BASELINE_MODEL).alias("model"), "series_id", "metric",
                                 "mae", "mape", F.col("n_test").cast("long"))
    out = run_dir(spark, "baseline_scores")
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def baseline_error_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return E.error_metrics(B.seasonal_mean_forecast(_baseline_split(spark, tables)))


def baseline_timeline(spark: SparkSession, tables: str) -> DataFrame:
    split = _baseline_split(spark, tables)
    return B.timeline(split, B.seasonal_mean_forecast(split))


BASELINE_SHIFT_COMPARISON_SQL = "WITH " + HOLDOUT_CTE + """,
shifted AS (
  SELECT t.series_id, t.metric, t.ts, t.y, m.yhat
  FROM base_split t
  LEFT JOIN (SELECT series_id, metric, hour_of_day, avg(y) AS yhat FROM slots GROUP BY ALL) m
    ON t.series_id = m.series_id AND t.metric = m.metric AND (hour(t.ts) + 23) % 24 = m.hour_of_day
  WHERE t.segment = 'test'),
s0 AS (SELECT series_id, metric, avg(abs(y - yhat)) AS mae,
              avg(abs(CASE WHEN y = 0 THEN 0.1 ELSE y END - yhat) / abs(CASE WHEN y = 0 THEN 0.1 ELSE y END)) AS mape
       FROM forecast WHERE yhat IS NOT NULL GROUP BY ALL),
s1 AS (SELECT series_id, metric, avg(abs(y - yhat)) AS mae,
              avg(abs(CASE WHEN y = 0 THEN 0.1 ELSE y END - yhat) / abs(CASE WHEN y = 0 THEN 0.1 ELSE y END)) AS mape
       FROM shifted WHERE yhat IS NOT NULL GROUP BY ALL)
SELECT series_id, metric, s0.mae AS mae_aligned, s1.mae AS mae_shifted, s0.mape AS mape_aligned,
       s1.mape AS mape_shifted
FROM s0 JOIN s1 USING (series_id, metric)"""


def baseline_shift_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline errors with each test hour matched to its own hour of day, and
    shifted by one hour as some earlier saved results were, side by side."""
    split = _baseline_split(spark, tables)
    aligned = E.scores(B.seasonal_mean_forecast(split)).select(
        "series_id", "metric", F.col("mae").alias("mae_aligned"), F.col("mape").alias("mape_aligned"))
    shifted = E.scores(B.seasonal_mean_forecast(split, slot_offset=1)).select(
        "series_id", "metric", F.col("mae").alias("mae_shifted"), F.col("mape").alias("mape_shifted"))
    return aligned.join(shifted, ["series_id", "metric"]).select(
        "series_id", "metric", "mae_aligned", "mae_shifted", "mape_aligned", "mape_shifted")


BASELINE_BACKTEST_JOB_SQL = "WITH " + S.PREPARED_CTE + """,
bounds AS (SELECT series_id, metric, min(ts) AS first_ts, max(ts) AS last_ts FROM long GROUP BY ALL),
origins AS (
  SELECT l.series_id, l.metric, l.ts AS origin FROM long l JOIN bounds b USING (series_id, metric)
  WHERE hour(l.ts) = 0 AND l.ts >= b.first_ts + INTERVAL 23 HOUR AND l.ts <= b.last_ts - INTERVAL 96 HOUR),
latest AS (
  SELECT o.series_id, o.metric, o.origin, hour(l.ts) AS slot, l.y,
         row_number() OVER (PARTITION BY o.series_id, o.metric, o.origin, hour(l.ts) ORDER BY l.ts DESC) AS recency
  FROM origins o JOIN long l ON l.series_id = o.series_id AND l.metric = o.metric AND l.ts <= o.origin),
slots AS (SELECT series_id, metric, origin, slot, avg(y) AS yhat FROM latest WHERE recency <= 72 GROUP BY ALL),
pairs AS (
  SELECT s.*, l.y, CASE WHEN l.y = 0 THEN 0.1 ELSE l.y END AS z
  FROM slots s JOIN long l ON l.series_id = s.series_id AND l.metric = s.metric AND hour(l.ts) = s.slot
       AND l.ts > s.origin AND l.ts <= s.origin + INTERVAL 96 HOUR)
SELECT series_id, metric, origin, avg(abs(y - yhat)) AS mae, avg(abs(z - yhat) / abs(z)) AS mape FROM pairs GROUP BY ALL"""


def baseline_backtest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline errors from every possible midnight of each series, to see whether one holdout is typical."""
    return materialize(B.backtest(long_series(spark, tables)), "baseline_backtest")


WORKLOAD_OUTLOOK_JOB_SQL = "WITH " + HOLDOUT_CTE + """,
ahead AS (SELECT series_id, metric, unnest(generate_series(max(ts) + INTERVAL 1 HOUR, max(ts) + INTERVAL 96 HOUR, INTERVAL 1 HOUR)) AS ts FROM long GROUP BY series_id, metric),
recorded AS (
  SELECT series_id, metric, hour(ts) AS slot, y, row_number() OVER (PARTITION BY series_id, metric, hour(ts) ORDER BY ts DESC) AS recency FROM long),
means AS (SELECT series_id, metric, slot, avg(y) AS yhat FROM recorded WHERE recency <= 72 GROUP BY ALL),
bands AS (SELECT series_id, metric, 1.96 * stddev_pop(y - yhat) AS band FROM forecast WHERE yhat IS NOT NULL GROUP BY ALL),
both_segments AS (
  SELECT series_id, metric, ts, 'test' AS segment, y, yhat FROM forecast
  UNION ALL
  SELECT a.series_id, a.metric, a.ts, 'future', NULL, m.yhat
  FROM ahead a LEFT JOIN means m ON a.series_id = m.series_id AND a.metric = m.metric AND hour(a.ts) = m.slot)
SELECT s.*, yhat - band AS lower, yhat + band AS upper FROM both_segments s LEFT JOIN bands USING (series_id, metric)"""


def workload_outlook_job(spark: SparkSession, tables: str) -> DataFrame:
    """Expected workload of the 96 hours after each series' end, beside the holdout that its band was measured on."""
    long = materialize(long_series(spark, tables), "workload_series")
    return materialize(B.outlook(long), "workload_outlook")
