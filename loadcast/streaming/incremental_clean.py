"""Incremental cleaning of export files as they arrive, restartable at any point.

State lives in one folder:

* ``checked``   - rows after the per-row rules (1-4), by run and band of work minutes;
* ``incidents`` - the clean incident table, by run and band;
* ``runs``      - one row per finished run: its files, the trim threshold then in
  force, its rows per band, and the bands that it wrote anew for all runs.

A run takes the next few unfinished files in name order and finds the trim
threshold over everything checked so far: the rows per band tell which band
holds it, and only that band is read.  Where the threshold moved, the clean
table is rewritten: the bands from the old to the new threshold are judged
again for all files and replace what earlier runs wrote there.  Rows in other
bands stay on their side of the threshold, so theirs stand.

No file is overwritten.  The row in ``runs`` comes last and makes a run's
files count; a stop anywhere before it leaves the table as it was, and the
next run takes the same files again.
"""

from __future__ import annotations

import time
from bisect import bisect_left
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadcast.functions.calendar import national_holiday_dates, with_calendar_flags
from loadcast.operators import clean as C
from loadcast.operators.quantile import value_at
from loadcast.workspace import read_partitioned

#: Upper ends of the bands of work minutes, each twice the one before; the last band is open.
BAND_ENDS = [2.0 ** k for k in range(14)]

RUNS = ("run long, files array<string>, threshold double, holidays long, "
        "rows_per_band map<int, long>, rewritten array<int>")


def _band(minutes: str) -> Column:
    """Number of the band that holds a row, as ``bisect_left`` gives it for the threshold."""
    return sum(((F.col(minutes) > end).cast("int") for end in BAND_ENDS), F.lit(0))


class IncrementalCleaner:
    def __init__(self, spark: SparkSession, state_dir: str, calendar: DataFrame,
                 files_per_run: int = 12):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.calendar = calendar
        self.files_per_run = files_per_run

    def _runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUNS).parquet(f"{self.state}/runs")
        except AnalysisException as missing:  # the table does not exist before the first run
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUNS)

    def _finished(self) -> list[Row]:
        """The finished runs in order, without their files."""
        return sorted(self._runs().drop("files").collect(), key=lambda r: r["run"])

    def done_files(self) -> DataFrame:
        return self._runs().select(F.explode("files").alias("source_file"))

    def pending_files(self, raw: DataFrame) -> list[str]:
        files = raw.select("source_file").distinct().join(self.done_files(), "source_file", "left_anti")
        rows = files.orderBy("source_file").limit(self.files_per_run).collect()
        return [r["source_file"] for r in rows]

    def _read(self, name: str, columns: StructType, runs: list[int]) -> DataFrame:
        kinds = StructType(columns.fields).add("band", "integer").add("run", "long")
        return read_partitioned(self.spark, f"{self.state}/{name}", kinds).where(F.col("run").isin(runs))

    def _threshold(self, checked: DataFrame, rows_per_band: Counter) -> float | None:
        """The exact trim quantile of all checked rows, from the band or two that hold it."""
        n = rows_per_band.total()
        if not n:
            return None
        position = (n - 1) * C.TRIM_QUANTILE
        below, holding = 0, []
        for band in sorted(rows_per_band):
            if not holding and below + rows_per_band[band] <= int(position):
                below += rows_per_band[band]
            elif rows_per_band[band]:
                holding.append(band)
        # The next higher value may be the least one of the next band.
        return value_at(checked.where(F.col("band").isin(holding[:2])), "work_min", position - below)

    def _flagged(self, checked: DataFrame) -> DataFrame:
        return with_calendar_flags(checked, self.calendar, ts="created_at")

    def run_once(self, raw: DataFrame) -> list[str]:
        """Process the next files; returns the files finished by this run."""
        batch = self.pending_files(raw)
        if not batch:
            return []
        finished = self._finished()
        last = finished[-1] if finished else None
        run = max(time.time_ns(), last["run"] + 1 if last else 0)

        rows = self._checked(raw.where(F.col("source_file").isin(batch)))
        # Brought together by band, the rows fill a few large files instead of one per task and band.
        (rows.withColumn("band", _band("work_min")).hint("rebalance", "band")
         .write.partitionBy("band").parquet(f"{self.state}/checked/run={run}"))
        checked = self._read("checked", rows.schema, [r["run"] for r in finished] + [run])
        added = {r["band"]: r["count"] for r in checked.where(F.col("run") == run).groupBy("band").count().collect()}
        rows_per_band = sum((Counter(r["rows_per_band"]) for r in finished), Counter(added))
        threshold = self._threshold(checked, rows_per_band)
        holidays = national_holiday_dates(self.calendar).agg(F.bit_xor(F.xxhash64("_holiday_date"))).first()[0]

        rewritten = []
        if last and last["holidays"] != holidays:
            rewritten = list(range(len(BAND_ENDS) + 1))
        elif last and last["threshold"] not in (None, threshold):
            low, high = sorted(bisect_left(BAND_ENDS, t) for t in (last["threshold"], threshold))
            rewritten = list(range(low, high + 1))
        if threshold is not None:
            judged = checked.where((F.col("run") == run) | F.col("band").isin(rewritten))
            kept = judged.where((F.col("work_min") <= F.lit(threshold)) & F.col("created_at").isNotNull())
            (self._flagged(kept).select(*C.CLEAN_COLUMNS, "band")
             .write.partitionBy("band").parquet(f"{self.state}/incidents/run={run}"))
        self._finish(run, batch, threshold, holidays, added, rewritten)
        return batch

    def _checked(self, raw: DataFrame) -> DataFrame:
        """Rows after rules 1-4, with the columns that the clean table takes from them."""
        checked = C.range_checked(raw)
        return checked.select(*[c for c in C.CLEAN_COLUMNS if c in checked.columns])

    def _finish(self, *row) -> None:
        """Record a run in a single file, so that it is there as a whole or not at all."""
        self.spark.createDataFrame([row], RUNS).coalesce(1).write.mode("append").parquet(f"{self.state}/runs")

    def run_all(self, raw: DataFrame, max_runs: int | None = None) -> int:
        """Repeat runs until no file is pending (or ``max_runs`` runs); returns runs made."""
        runs = 0
        while max_runs is None or runs < max_runs:
            if not self.run_once(raw):
                break
            runs += 1
        return runs

    def clean_table(self, raw: DataFrame) -> DataFrame:
        """The clean incidents of all finished files; without rows while no line has passed the rules."""
        none = self._flagged(self._checked(raw.limit(0))).select(*C.CLEAN_COLUMNS)
        finished = self._finished()
        if all(r["threshold"] is None for r in finished):
            return none
        # Of each band, the rows count from the last run on that wrote it for all runs.
        since = [max((r["run"] for r in finished if band in r["rewritten"]), default=0) for band in range(len(BAND_ENDS) + 1)]
        clean = self._read("incidents", none.schema, [r["run"] for r in finished])
        return clean.where(F.col("run") >= F.array(*[F.lit(run).cast("long") for run in since])[F.col("band")]).select(*C.CLEAN_COLUMNS)
