"""An append-only model registry stored as Parquet.

Each save appends files to the registry folder and never rewrites earlier
ones, so concurrent or repeated runs cannot lose records; readers pick the
current record per key with ``latest_per_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators.registry import REGISTRY_COLUMNS, latest_per_key


class RegistryStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, records: DataFrame) -> None:
        """Add records; earlier files stay as they are."""
        records.select(*REGISTRY_COLUMNS).write.mode("append").parquet(self.path)

    def records(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*REGISTRY_COLUMNS)

    def latest(self) -> DataFrame:
        return latest_per_key(self.records())
