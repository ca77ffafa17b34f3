"""Streaming hourly workload: export lines update per-region and total hours.

The stream applies the per-row cleaning rules (no global quantile cut),
sends every line to its region's series and to the total, and keeps one
running aggregate per ``(series_id, hour)`` in Spark's state store.  There
is deliberately no watermark: a line that arrives months late still lands
in its own hour, so state holds one row per series and hour ever seen.

Each micro-batch writes the hours it changed to ``updates/batch_id=<n>``,
replacing that folder if the batch is replayed after a restart, and the
current table is the newest update of each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcast.functions.calendar import floor_hour
from loadcast.operators import clean as C
from loadcast.operators.hourly import MINUTE_MEASURES, TOTAL_SERIES, series_name

OUTPUT_COLUMNS = ["series_id", "ts", "incidents", "work_min", "travel_min", "home_travel_min",
                  "total_min"]


def clean_lines(raw: DataFrame) -> DataFrame:
    """Per-row cleaning rules of the batch job, without the quantile cut."""
    return C.range_checked(raw).where(F.col("created_at").isNotNull())


def hourly_updates(raw_stream: DataFrame) -> DataFrame:
    """Running hourly workload per series from a stream of raw export lines."""
    rows = clean_lines(raw_stream)
    keys = F.array(F.lit(TOTAL_SERIES),
                   F.when(F.col("region_id").isNotNull(), series_name("region_id")))
    lines = rows.select(F.explode(keys).alias("series_id"), floor_hour("created_at").alias("ts"),
                        "incident_type", *MINUTE_MEASURES).where(F.col("series_id").isNotNull())
    agg = lines.groupBy("series_id", "ts").agg(
        F.count("incident_type").cast("double").alias("incidents"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MINUTE_MEASURES])
    return agg.withColumn("total_min", F.col("work_min") + F.col("travel_min")
                          + F.col("home_travel_min"))


def start(spark: SparkSession, landing: str, schema, state_dir: str,
          files_per_trigger: int = 4) -> StreamingQuery:
    """Drain the files now in ``landing`` and stop; a later call resumes from the checkpoint."""
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing))
    out = f"{state_dir.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (hourly_updates(raw).writeStream.outputMode("update")
            .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
            .foreachBatch(write_batch).trigger(availableNow=True).start())


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest value of every series and hour emitted so far."""
    updates = spark.read.parquet(f"{state_dir.rstrip('/')}/updates")
    measures = [c for c in OUTPUT_COLUMNS if c not in ("series_id", "ts")]
    latest = updates.groupBy("series_id", "ts").agg(
        F.max_by(F.struct(*measures), "batch_id").alias("r"))
    return latest.select("series_id", "ts", *[F.col(f"r.{m}").alias(m) for m in measures])
