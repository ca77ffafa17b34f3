"""Named Parquet tables in a folder, as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table; callers select columns so the scan reads only those."""
    return spark.read.parquet(table_path(folder, name))


def incident_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_tasks")


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_series")


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday_calendar")


def model_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_registry")


def result_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_files")


def service_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_regions")
