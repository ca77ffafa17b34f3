"""Hourly workload series from clean incidents.

One grouping-sets aggregate builds every region's series and the overall
series in the same pass: each incident is counted once per grouping set,
partial aggregation combines rows map-side, and only one row per series and
hour crosses the shuffle, so a region holding a large share of the rows
does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.calendar import floor_hour, with_calendar_flags

TOTAL_SERIES = "all_regions"
MINUTE_MEASURES = ["work_min", "travel_min", "home_travel_min"]
MEASURES = ["incidents", *MINUTE_MEASURES]
SERIES_COLUMNS = ["series_id", "ts", *MEASURES, "total_min", "is_holiday", "is_weekend", "season"]


def series_name(region_id) -> F.Column:
    return F.concat(F.lit("region_"), F.col(region_id).cast("string"))


def hourly_workload(clean: DataFrame, by: str = "region_id", total: str = TOTAL_SERIES,
                    time_col: str = "created_at") -> DataFrame:
    """Sparse ``(series_id, ts)`` workload: per ``by`` value and over all rows.

    ``incidents`` counts non-null incident types; each minute measure sums its
    non-null values, 0 when all are missing.  Rows with a NULL key count only
    in the total.
    """
    hourly = clean.select(by, floor_hour(time_col).alias("ts"), "incident_type", *MINUTE_MEASURES)
    agg = hourly.groupingSets([[by, "ts"], ["ts"]], by, "ts").agg(
        F.grouping(by).alias("_is_total"),
        F.count("incident_type").cast("double").alias("incidents"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MINUTE_MEASURES])
    agg = agg.where((F.col("_is_total") == 1) | F.col(by).isNotNull())
    return agg.select(
        F.when(F.col("_is_total") == 1, F.lit(total)).otherwise(series_name(by)).alias("series_id"),
        "ts", *MEASURES)


def with_total(df: DataFrame) -> DataFrame:
    """``total_min`` as the sum of the three minute measures."""
    return df.withColumn("total_min", F.col("work_min") + F.col("travel_min")
                         + F.col("home_travel_min"))


def hourly_workload_by_region(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_calendar_flags(with_total(hourly_workload(clean)), calendar).select(*SERIES_COLUMNS)
