"""Regular hourly series: bounds, densifying, gap filling, reshaping and cuts.

Every operator takes the key and time columns as arguments and works per
series with windows partitioned by the key.  A series is at most one row per
hour of its span, so a window partition stays bounded however much raw data
produced it, and the overall series is no larger than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import (add_hours, epoch_hours, epoch_micros, floor_day,
                                         with_calendar_flags)
from loadcast.operators.hourly import MEASURES, SERIES_COLUMNS, with_total

METRICS = ["work_min", "travel_min", "home_travel_min", "total_min"]
CALENDAR_COLUMNS = ["is_holiday", "is_weekend", "season"]

# Fixed-date splits of the recurrent model: half-open [start, end) ranges.
DEFAULT_SPLITS = (("train", "2023-01-01", "2023-12-31"),
                  ("validation", "2024-01-01", "2024-02-19"),
                  ("test", "2024-02-20", "2024-03-20"))
DEFAULT_LAGS = (1, 24, 48, 72, 96)


def collapse_repeats(df: DataFrame, measures=MEASURES, key: str = "series_id",
                     ts: str = "ts") -> DataFrame:
    """One row per ``(key, ts)``; each measure keeps its largest non-null value.

    The input is hash-partitioned by ``key`` first, so this aggregate and the
    per-series windows that follow share a single shuffle.
    """
    return (df.repartition(key)
            .groupBy(key, ts).agg(*[F.max(m).alias(m) for m in measures]))


def series_bounds(df: DataFrame, key: str = "series_id", ts: str = "ts") -> DataFrame:
    """First and last hour, row and hour counts, missing and repeated hours per series."""
    per_hour = df.groupBy(key, ts).agg(F.count("*").alias("_n"))
    b = per_hour.groupBy(key).agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                                  F.sum("_n").alias("n_rows"), F.count("*").alias("n_hours"))
    span = F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1
    return b.select(key, "first_ts", "last_ts", F.col("n_rows").cast("long"),
                    F.col("n_hours").cast("long"),
                    (span - F.col("n_hours")).cast("long").alias("n_missing_hours"),
                    (F.col("n_rows") - F.col("n_hours")).cast("long").alias("n_repeated"))


def fill_coverage(sparse: DataFrame, key: str = "series_id", ts: str = "ts") -> DataFrame:
    """Span, present hours and interpolated share of the gap-free series built from ``sparse``.

    The gap-free series has one row per hour from a series' first to its
    last present hour, so its filler is read from the sparse rows with one
    aggregate per series, without generating the added hours.
    """
    b = sparse.groupBy(key).agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                                F.count_distinct(ts).alias("n_present_hours"))
    span = (F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1).cast("long")
    filled = span - F.col("n_present_hours")
    return b.select(key, "first_ts", "last_ts", span.alias("n_hours"),
                    F.col("n_present_hours").cast("long"), filled.cast("long").alias("n_filled_hours"),
                    (filled / span).cast("double").alias("filled_share"))


def densify(df: DataFrame, measures=MEASURES, key: str = "series_id", ts: str = "ts",
            step_hours: int = 1) -> DataFrame:
    """Add every missing step between each series' own first and last time.

    Each present row emits itself and the missing steps up to the next present
    row (``lead`` over the key window, then ``explode(sequence)``), so no grid
    table or join is needed.  ``present`` is 1 for input rows; measures are
    NULL in added rows.
    """
    step = F.expr(f"INTERVAL {step_hours} HOURS")
    w = Window.partitionBy(key).orderBy(ts)
    with_next = df.withColumn("_next", F.lead(ts).over(w))
    stop = F.coalesce(F.col("_next") - step, F.col(ts))
    grid = with_next.select("*", F.explode(F.sequence(F.col(ts), stop, step)).alias("_t"))
    present = F.col("_t") == F.col(ts)
    return grid.select(key, F.col("_t").alias(ts), present.cast("int").alias("present"),
                       *[F.when(present, F.col(m)).alias(m) for m in measures])


def _running(key: str, ts: str, descending: bool = False):
    order = F.col(ts).desc() if descending else F.col(ts)
    return Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def interpolate_linear(df: DataFrame, measures, key: str = "series_id", ts: str = "ts") -> DataFrame:
    """Fill NULLs by straight lines in time between the nearest known values.

    NULLs after the last known value take that value; NULLs before the first
    one, and measures with no value at all, become 0.  The next known value
    comes from a running window in descending time, which is far cheaper than
    a frame reaching to the end of the partition.
    """
    fwd, bwd = _running(key, ts), _running(key, ts, descending=True)
    h = epoch_hours(ts).cast("double")

    def known(window, value: str, hour: str) -> list[F.Column]:
        return [F.last(v, True).over(window).alias(f"{name}_{m}") for m in measures
                for v, name in ((F.col(m), value), (F.when(F.col(m).isNotNull(), h), hour))]

    # All measures in one direction and then in the other, so the rows are sorted once for each.
    out = df.select("*", *known(fwd, "_pv", "_ph")).select("*", *known(bwd, "_nv", "_nh"))
    cols = []
    for m in measures:
        pv, ph, nv, nh = (F.col(f"_{x}_{m}") for x in ("pv", "ph", "nv", "nh"))
        line = pv + (nv - pv) * (h - ph) / (nh - ph)
        cols.append(F.when(F.col(m).isNotNull(), F.col(m)).when(pv.isNull(), F.lit(0.0))
                    .when(nv.isNull(), pv).otherwise(line).alias(m))
    keep = [c for c in df.columns if c not in measures]
    return out.select(*keep, *cols)


def fill_forward_backward(df: DataFrame, measures, key: str = "series_id",
                          ts: str = "ts") -> DataFrame:
    """Carry the last known value forward, then the first known value backward."""
    fwd, bwd = _running(key, ts), _running(key, ts, descending=True)
    cols = [F.coalesce(F.col(m), F.last(m, True).over(fwd), F.last(m, True).over(bwd)).alias(m)
            for m in measures]
    return df.select(*[c for c in df.columns if c not in measures], *cols)


def densify_hours(exported: DataFrame) -> DataFrame:
    """Exported series completed to every hour, repeats collapsed, nothing filled."""
    return densify(collapse_repeats(exported)).select(
        "series_id", "ts", "present", *MEASURES)


def prepare_hourly_series(exported: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gap-free hourly series with totals and calendar flags: the input of every model."""
    dense = densify(collapse_repeats(exported)).drop("present")
    filled = with_total(interpolate_linear(dense, MEASURES))
    return with_calendar_flags(filled, calendar).select(*SERIES_COLUMNS)


def fill_gaps_linear(sparse: DataFrame, measures, key: str = "series_id",
                     ts: str = "ts", chunk_hours: int = 8760, between: tuple[str, str] | None = None) -> DataFrame:
    """Add the missing hours of series whose present rows have every measure.

    One ``lead`` over the sparse rows pairs each hour with the next present
    one; the hours in between get values on the straight line joining the
    two.  A gap can be decades long, so each row's run of hours is first cut
    into chunks of at most ``chunk_hours`` and the chunks are spread over
    tasks by series and calendar bucket; every task then expands at most
    ``chunk_hours`` per chunk in a narrow, code-generated step.  A series
    holding most of the hours is therefore split over many tasks instead of
    landing in one.

    With ``between`` (first hour, hour after the last) only the hours of that
    period are made, with the values they have in the whole series.
    """
    w = Window.partitionBy(key).orderBy(ts)
    parts = int(sparse.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Explicit counts keep AQE from folding the small sparse input into one
    # task, which would then generate every added hour on its own.
    paired = sparse.repartition(parts, key).select(key, ts, *measures, F.lead(ts).over(w).alias("_next"),
                           *[F.lead(m).over(w).alias(f"_n_{m}") for m in measures])
    width = F.timestamp_diff("HOUR", F.col(ts), F.col("_next"))
    run = F.coalesce(width, F.lit(1).cast("long"))
    step = F.lit(chunk_hours).cast("long")
    first = F.lit(0).cast("long")
    if between:
        low, high = (F.timestamp_diff("HOUR", F.col(ts), F.lit(edge).cast("timestamp_ntz")) for edge in between)
        first, run = F.greatest(first, low), F.least(run, high)
    paired = paired.select("*", first.alias("_first"), run.alias("_end")).where("_first < _end")
    chunked = paired.select("*", F.explode(F.sequence("_first", F.col("_end") - 1, step)).alias("_c"))
    bucket = F.floor((F.unix_micros(F.col(ts).cast("timestamp")) / 3_600_000_000 + F.col("_c"))
                     / chunk_hours)
    spread = chunked.repartition(parts, F.col(key), bucket)
    offsets = F.sequence(F.col("_c"), F.least(F.col("_c") + step, F.col("_end")) - 1)
    grid = spread.select("*", F.explode(offsets).alias("_k"))
    k, span = F.col("_k").cast("double"), width.cast("double")
    cols = [F.when(F.col("_k") == 0, F.col(m))
            .otherwise(F.col(m) + (F.col(f"_n_{m}") - F.col(m)) * k / span).alias(m)
            for m in measures]
    return grid.select(key, add_hours(ts, F.col("_k")).alias(ts), *cols)


def fill_hourly_gaps(sparse: DataFrame, calendar: DataFrame, between: tuple[str, str] | None = None) -> DataFrame:
    """Gap-free series from sparse hourly workload, interpolating added hours; ``between`` as in ``fill_gaps_linear``."""
    filled = with_total(fill_gaps_linear(sparse, MEASURES, between=between))
    return with_calendar_flags(filled, calendar).select(*SERIES_COLUMNS)


def resample_mean(df: DataFrame, measures=MEASURES, step_hours: int = 1,
                  key: str = "series_id", ts: str = "ts") -> DataFrame:
    """Mean of each measure per series over buckets of ``step_hours`` aligned to midnight.

    Buckets between a series' first and last bucket that hold no rows appear
    with NULL means.
    """
    step_us = step_hours * 3_600_000_000
    bucket = F.timestamp_add("MICROSECOND", F.floor(epoch_micros(ts) / step_us) * step_us,
                             F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    means = (df.repartition(key).groupBy(key, bucket.alias("bucket_start"))
             .agg(*[F.avg(m).alias(m) for m in measures]))
    return densify(means, measures, key=key, ts="bucket_start",
                   step_hours=step_hours).drop("present")


def series_to_long(prepared: DataFrame, metrics=METRICS, carry=CALENDAR_COLUMNS) -> DataFrame:
    """One univariate series per ``(series_id, metric)``: rows ``(…, metric, ts, y)``."""
    long = prepared.unpivot(["series_id", "ts", *carry], list(metrics), "metric", "y")
    return long.select("series_id", "metric", "ts", F.col("y").cast("double"), *carry)


def floor_nonpositive(long: DataFrame, eps: float = 0.01,
                      keys=("series_id", "metric")) -> DataFrame:
    """``y <= 0`` becomes ``eps``; ``n_negative`` counts ``y < 0`` per series and metric."""
    w = Window.partitionBy(*keys)
    return long.select(*keys, "ts",
                       F.when(F.col("y") <= 0, F.lit(eps)).otherwise(F.col("y")).alias("y"),
                       F.count_if(F.col("y") < 0).over(w).cast("long").alias("n_negative"))


def holdout_split(long: DataFrame, horizon: int = 96, train_from: str | None = "2023-01-01",
                  floor_to_midnight: bool = False, keys=("series_id", "metric")) -> DataFrame:
    """Label the last ``horizon`` hours ``test`` and earlier hours ``train``.

    ``T`` is each series' last time, floored to midnight when asked; test is
    ``(T - horizon, T]`` and train is ``[train_from, T - horizon]``.
    """
    last = F.max("ts").over(Window.partitionBy(*keys))
    end = floor_day(last) if floor_to_midnight else last
    cut = add_hours(end, -horizon)
    seg = (F.when((F.col("ts") > cut) & (F.col("ts") <= end), F.lit("test"))
           .when(F.col("ts") <= cut, F.lit("train")))
    if train_from is not None:
        seg = (F.when((F.col("ts") > cut) & (F.col("ts") <= end), F.lit("test"))
               .when((F.col("ts") <= cut) & (F.col("ts") >= F.lit(train_from).cast("timestamp_ntz")),
                     F.lit("train")))
    extra = [c for c in long.columns if c not in (*keys, "ts", "y")]
    return (long.select(*keys, "ts", seg.alias("segment"), "y", *extra)
            .where(F.col("segment").isNotNull()))


def split_by_dates(df: DataFrame, splits=DEFAULT_SPLITS, ts: str = "ts") -> DataFrame:
    """``split`` from half-open date ranges; rows in no range are dropped."""
    label = None
    for name, start, end in splits:
        cond = (F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & \
               (F.col(ts) < F.lit(end).cast("timestamp_ntz"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return df.withColumn("split", label).where(F.col("split").isNotNull())


def lag_features(long: DataFrame, lags=DEFAULT_LAGS, splits=DEFAULT_SPLITS,
                 keys=("series_id", "metric")) -> DataFrame:
    """Lagged values by row position, computed on whole series, then labelled by split."""
    w = Window.partitionBy(*keys).orderBy("ts")
    names = [f"lag_{k}" for k in lags]
    lagged = long.select(*keys, "ts", "y", *[F.lag("y", k).over(w).alias(n)
                                            for k, n in zip(lags, names)])
    lagged = lagged.dropna(subset=names)
    out = split_by_dates(lagged, splits)
    return out.select(*keys, "ts", "split", "y", *names,
                      F.array(*[F.col(n) for n in names]).alias("features"))


def future_frame(prepared: DataFrame, calendar: DataFrame, horizon: int = 96,
                 key: str = "series_id") -> DataFrame:
    """The ``horizon`` hours after each series' last hour, with calendar flags."""
    last = prepared.groupBy(key).agg(F.max("ts").alias("_last"))
    steps = last.select(key, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    frame = steps.select(key, F.col("step").cast("int"), add_hours("_last", F.col("step")).alias("ts"))
    return with_calendar_flags(frame, calendar).select(key, "step", "ts", *CALENDAR_COLUMNS)


def calendar_features(prepared: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per distinct hour of the prepared series with its calendar flags."""
    hours = prepared.select("ts").distinct()
    return with_calendar_flags(hours, calendar).select("ts", *CALENDAR_COLUMNS)
