"""An append-only store of forecast runs, which serves the latest forecast of each hour.

A run is what one model forecasts for a series and metric from one origin.
Each save adds a folder and touches no other, so saves can come in any order.
A run saved again counts with its last save alone.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = ["model", "series_id", "metric", "origin"]
_SCHEMA = ("model string, series_id string, metric string, origin timestamp_ntz, saved string, "
           "hours array<struct<ts: timestamp_ntz, yhat: double, lower: double, upper: double>>")


class ForecastStore:
    """Forecast runs in a folder on a file system that all executors see."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def save(self, forecasts: DataFrame) -> None:
        """Add runs: model, series_id, metric, origin, ts and yhat, and bounds (lower, upper) where a model has them.

        A run is one row of at most a few hundred hours.
        """
        bounds = [F.col(c) if c in forecasts.columns else F.lit(None).cast("double").alias(c) for c in ("lower", "upper")]
        runs = forecasts.groupBy(*RUN).agg(F.array_sort(F.collect_list(F.struct("ts", "yhat", *bounds))).alias("hours"))
        # Names of saves sort by time.
        saved = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        runs.select(*RUN, F.lit(saved).alias("saved"), "hours").write.parquet(f"{self._path}/{saved}")

    def runs(self) -> DataFrame:
        """Every run as last saved; a folder of an unfinished save is left out."""
        jvm, conf = self._spark._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        done = jvm.org.apache.hadoop.fs.Path(f"{self._path}/*/_SUCCESS")
        paths = [str(s.getPath().getParent()) for s in done.getFileSystem(conf).globStatus(done) or []]
        if not paths:
            return self._spark.createDataFrame([], _SCHEMA).drop("saved")
        # Partitioned by series once, while a run is still one row; that also serves the groups per hour in ``latest``.
        saves = self._spark.read.schema(_SCHEMA).parquet(*paths).repartition("model", "series_id", "metric")
        return saves.groupBy(*RUN).agg(F.max_by("hours", "saved").alias("hours"))

    def latest(self) -> DataFrame:
        """Each hour that some run forecasts, as the run with the latest origin does: model, series_id, metric, ts, origin, yhat, bounds and n_runs."""
        hours = self.runs().select(*RUN, F.inline("hours"))
        newest = hours.groupBy("model", "series_id", "metric", "ts").agg(
            F.max("origin").alias("_last"), *[F.max_by(c, "origin").alias(c) for c in ("yhat", "lower", "upper")], F.count("*").alias("n_runs"))
        return newest.select("model", "series_id", "metric", "ts", F.col("_last").alias("origin"), "yhat", "lower", "upper", "n_runs")
