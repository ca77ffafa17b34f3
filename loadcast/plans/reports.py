"""Reports on deliveries and regions: what export files repeat, and the workload of each zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.operators.joins import broadcast_if_small
from loadcast.plans import sql_parts as S
from loadcast.plans.cleaning import clean_incidents
from loadcast.sources import tables as T

EXPORT_FILE_AUDIT_SQL = """
WITH tasks AS (
  SELECT source_file, task_id, count(*) AS n, min(content) AS content
  FROM (SELECT source_file, task_id, row(*COLUMNS(* EXCLUDE (source_file))) AS content FROM incident_tasks) GROUP BY ALL),
known AS (
  SELECT *, task_id IS NOT NULL AND lag(n) OVER w IS NOT NULL AS seen, lag(content) OVER w IS DISTINCT FROM content AS differs
  FROM tasks WINDOW w AS (PARTITION BY task_id ORDER BY source_file NULLS FIRST))
SELECT source_file, CAST(sum(n) AS BIGINT) AS n_lines, count(task_id) AS n_tasks, CAST(sum(n) AS BIGINT) - count(task_id) AS n_copies,
       count(*) FILTER (WHERE seen) AS n_seen_before, count(*) FILTER (WHERE seen AND differs) AS n_changed
FROM known GROUP BY source_file"""

ZONE_WORKLOAD_REPORT_SQL = "WITH " + S.CLEAN_CTE + """,
named AS (SELECT *, lower(regexp_replace(region_name, '^\\s+|\\s+$', '', 'g')) AS name FROM service_regions WHERE region_id IS NOT NULL),
by_id AS (SELECT region_id, min(zone) AS zone FROM named GROUP BY region_id),
by_name AS (SELECT name, zone FROM named WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY region_id, zone NULLS FIRST) = 1)
SELECT CASE WHEN i.region_id IS NOT NULL THEN i.zone ELSE m.zone END AS zone, CAST(date_trunc('month', c.created_at) AS DATE) AS month,
       count(*) AS n_incidents, count(*) FILTER (WHERE i.region_id IS NULL AND m.name IS NOT NULL) AS n_by_name,
       coalesce(sum(c.work_min), 0) AS work_min, coalesce(sum(c.travel_min), 0) AS travel_min, coalesce(sum(c.home_travel_min), 0) AS home_travel_min
FROM clean c LEFT JOIN by_id i ON c.region_id = i.region_id
LEFT JOIN by_name m ON lower(regexp_replace(c.region_name, '^\\s+|\\s+$', '', 'g')) = m.name
GROUP BY ALL"""


def _name_key(name: Column | str) -> Column:
    """A region name without letter case and surrounding white space."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def export_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per export file its lines, tasks and copies, and how many tasks earlier files had already, or had otherwise.

    Files are ordered by name.  A task counts as changed when any raw value but
    the file name differs from its line in the latest earlier file that has it.
    Lines without a task_id count as lines only.
    """
    raw = T.incident_tasks(spark, tables)
    values = F.struct(*[c for c in raw.columns if c != "source_file"])
    # Two independent 64-bit hashes stand for the line, so whole lines are not shuffled and numbers are aggregated without sorting.
    line = F.to_json(values, {"ignoreNullFields": "false"})
    hashed = raw.select("source_file", "task_id", line.alias("line")).select("source_file", "task_id", F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two"))
    tasks = hashed.groupBy("source_file", "task_id").agg(F.count("*").alias("n"), F.min("one").alias("one"), F.min("two").alias("two"))
    content = F.struct("one", "two")
    earlier = F.lag(content).over(Window.partitionBy("task_id").orderBy("source_file"))
    known = tasks.select("source_file", "task_id", "n", content.alias("content"), F.when(F.col("task_id").isNotNull(), earlier).alias("earlier"))
    return (known.groupBy("source_file")
            .agg(F.sum("n").alias("n_lines"), F.count("task_id").alias("n_tasks"), F.count("earlier").alias("n_seen_before"),
                 F.count_if(F.col("earlier") != F.col("content")).alias("n_changed"))
            .select("source_file", "n_lines", "n_tasks", (F.col("n_lines") - F.col("n_tasks")).alias("n_copies"), "n_seen_before", "n_changed"))


def zone_workload_report(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents and minutes per service zone and month of the clean incidents.

    Lines whose region_id is missing or unknown go to the region of the same
    name (the smallest region_id if several match); the rest have a null zone.
    """
    minutes = ["work_min", "travel_min", "home_travel_min"]
    # Combined per region and month first, so the joins see a few rows for each.
    monthly = (clean_incidents(spark, tables)
               .groupBy("region_id", _name_key("region_name").alias("name"), F.trunc("created_at", "month").alias("month"))
               .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in minutes]))
    regions = T.service_regions(spark, tables).where("region_id is not null")
    by_id = regions.groupBy("region_id").agg(F.min("zone").alias("id_zone"), F.lit(True).alias("has_id"))
    by_name = (regions.groupBy(_name_key("region_name").alias("name"))
               .agg(F.min_by("zone", F.struct("region_id", "zone")).alias("name_zone"), F.lit(True).alias("has_name")))
    placed = (monthly.join(broadcast_if_small(by_id, 100_000), "region_id", "left")
              .join(broadcast_if_small(by_name, 100_000), "name", "left"))
    named = F.col("has_id").isNull() & F.col("has_name").isNotNull()
    return (placed.groupBy(F.when(F.col("has_id"), F.col("id_zone")).otherwise(F.col("name_zone")).alias("zone"), "month")
            .agg(F.sum("n").alias("n_incidents"), F.sum(F.when(named, F.col("n")).otherwise(0)).alias("n_by_name"),
                 *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in minutes]))
