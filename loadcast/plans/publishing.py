"""Results as text and JSON for readers outside Spark.

Each publication is a new folder, so readers never meet half-written files.
The newest folder with a file named ``COMPLETE`` replaces all before it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import baseline as B
from loadcast.operators import evaluate as E
from loadcast.operators import profile as P
from loadcast.operators.clean import CATEGORY_COLUMNS
from loadcast.operators.series import series_to_long
from loadcast.plans.baseline import HOLDOUT_CTE
from loadcast.plans.cleaning import build_clean_incidents
from loadcast.plans.profiling import profile_of
from loadcast.plans.series import prepared_series
from loadcast.sources.exports import list_files, read_json, write_json, write_text
from loadcast.workspace import materialize, shared_dir

COMPLETE = "COMPLETE"

PUBLISH_RESULTS_JOB_SQL = "WITH " + HOLDOUT_CTE + """
SELECT series_id, metric, avg(abs(y - yhat)) AS mae,
       avg(CASE WHEN y = 0 THEN abs(0.1 - yhat) / 0.1 ELSE abs(y - yhat) / abs(y) END) AS mape,
       list(yhat ORDER BY ts) AS forecast, list(y ORDER BY ts) AS actual
FROM forecast GROUP BY series_id, metric"""


def forecast_documents(forecasts: DataFrame, keys=("series_id", "metric")) -> DataFrame:
    """One row per series and metric: errors, forecasts and actual values, both in the order of ts with nulls in their place."""
    hours = F.array_sort(F.collect_list(F.struct("ts", "yhat", "y")))
    return (forecasts.groupBy(*keys).agg(E.mae().alias("mae"), E.mape().alias("mape"), hours.alias("hours"))
            .select(*keys, "mae", "mape", F.col("hours.yhat").alias("forecast"), F.col("hours.y").alias("actual")))


def publish(spark: SparkSession, tables: str, folder: str) -> str:
    """Write a new publication into ``folder`` and return its path.

    ``clean_incidents`` is ``;``-separated text with a header; ``numeric_profile``,
    ``category_dictionary`` and ``forecasts`` are JSON lines.
    """
    out = f"{folder.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    clean = build_clean_incidents(spark, tables)
    write_text(clean, f"{out}/clean_incidents")
    prepared = materialize(prepared_series(spark, tables), "published_series")
    write_json(profile_of(clean, prepared), f"{out}/numeric_profile")
    write_json(P.category_dictionary(clean, CATEGORY_COLUMNS), f"{out}/category_dictionary")
    forecasts = B.seasonal_mean_forecast(B.baseline_holdout(series_to_long(prepared)))
    write_json(forecast_documents(forecasts), f"{out}/forecasts")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/{COMPLETE}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()
    return out


def newest_publication(spark: SparkSession, folder: str) -> str | None:
    """The folder that readers should use."""
    done = list_files(spark, f"{folder.rstrip('/')}/*/{COMPLETE}")
    return done[-1].rpartition("/")[0] if done else None


def publish_results_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish clean incidents, profiles and forecasts, and return the forecast documents as written."""
    folder = f"{shared_dir(spark)}/loadcast/published"
    publish(spark, tables, folder)
    return read_json(spark, f"{newest_publication(spark, folder)}/forecasts",
                     "series_id string, metric string, mae double, mape double, forecast array<double>, actual array<double>")
