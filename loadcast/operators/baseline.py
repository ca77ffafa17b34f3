"""The seasonal-mean baseline: each test hour is forecast as the mean of the
latest training values at the same hour of day.

Everything is windows and aggregates on ``(series_id, metric)``: the slot
window is keyed by a superset of those keys, so it reuses the holdout's
partitioning and only sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import add_hours, floor_day
from loadcast.operators.evaluate import absolute_percentage_error, residual_band
from loadcast.operators.series import holdout_split

KEYS = ("series_id", "metric")
SLOT_HISTORY = 72
BASELINE_HOLDOUT = {"horizon": 96, "train_from": "2023-01-01", "floor_to_midnight": True}


def baseline_holdout(long: DataFrame) -> DataFrame:
    return holdout_split(long, **BASELINE_HOLDOUT)


def last_n_per_slot(split: DataFrame, n: int = SLOT_HISTORY, keys=KEYS) -> DataFrame:
    """The ``n`` latest training rows per key and hour of day; recency 1 is the latest."""
    train = split.where(F.col("segment") == "train").withColumn("hour_of_day", F.hour("ts"))
    w = Window.partitionBy(*keys, "hour_of_day").orderBy(F.col("ts").desc())
    ranked = train.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
    return ranked.select(*keys, F.col("hour_of_day").cast("int"),
                         F.col("recency").cast("int"), "ts", "y")


def seasonal_mean_forecast(split: DataFrame, n: int = SLOT_HISTORY, slot_offset: int = 0,
                           keys=KEYS) -> DataFrame:
    """One row per test hour: ``step`` from 1, actual ``y`` and forecast ``yhat``.

    ``yhat`` averages the non-null values of the slot; ``slot_offset=1`` uses
    the preceding hour's slot, reproducing a one-hour shift some earlier
    results carry.
    """
    slots = (last_n_per_slot(split, n, keys).groupBy(*keys, "hour_of_day")
             .agg(F.avg("y").alias("yhat")))
    test = split.where(F.col("segment") == "test")
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))
    test = test.select(*keys, "ts", step.cast("int").alias("step"), "y",
                       F.pmod(F.hour("ts") - F.lit(slot_offset), F.lit(24)).alias("hour_of_day"))
    return (test.join(slots, [*keys, "hour_of_day"], "left")
            .select(*keys, "ts", "step", "y", "yhat"))


def history_residuals(long: DataFrame, n: int = SLOT_HISTORY, keys=KEYS) -> DataFrame:
    """What the baseline misses (e) in every hour that has an earlier one at its hour of day, forecast a day ahead."""
    earlier = Window.partitionBy(*keys, F.hour("ts")).orderBy("ts").rowsBetween(-n, -1)
    return long.select(*keys, "ts", (F.col("y") - F.avg("y").over(earlier)).alias("e")).where("e is not null")


def run_forecasts(long: DataFrame, n: int = SLOT_HISTORY, days: int = 4, keys=KEYS) -> DataFrame:
    """model, origin, ts and yhat of two models' runs at every origin of ``backtest``.

    ``algorithmic_approach`` is the baseline, ``last_week`` repeats the value of 168 hours earlier.
    """
    slot = Window.partitionBy(*keys, F.hour("ts")).orderBy("ts")
    midnight = floor_day("ts")
    origin = F.when(F.col("ts") == midnight, midnight).otherwise(add_hours(midnight, 24))
    slots = long.repartition(*keys).select(*keys, "ts", origin.alias("origin"), F.avg("y").over(slot.rowsBetween(1 - n, 0)).alias("_mean"),
                                           F.lead("ts", days).over(slot).isNotNull().alias("_whole"),
                                           *[F.lag("y", 7 - k).over(slot).alias(f"_y{k}") for k in range(1, days + 1)])
    whole = F.count_if("_whole").over(Window.partitionBy(*keys, "origin")) == 24
    ahead = [F.struct(F.lit(model).alias("model"), add_hours("ts", 24 * k).alias("ts"), yhat.alias("yhat"))
             for k in range(1, days + 1) for model, yhat in (("algorithmic_approach", F.col("_mean")), ("last_week", F.col(f"_y{k}")))]
    return slots.withColumn("_valid", whole).where("_valid").select(*keys, "origin", F.inline(F.array(*ahead))).select("model", *keys, "origin", "ts", "yhat")


def backtest(long: DataFrame, n: int = SLOT_HISTORY, days: int = 4, keys=KEYS) -> DataFrame:
    """MAE and MAPE of the baseline from every midnight with a day of history and ``days`` days ahead.

    ``long`` has a row for every hour between a series' first and last.  An hour
    with the latest value of its hour of day before a midnight carries that slot's forecast,
    and the actual values are the next ones at the same hour of day.  So each
    hour meets its ``days`` errors in one window and no row is repeated per origin.
    """
    slot = Window.partitionBy(*keys, F.hour("ts")).orderBy("ts")
    midnight = floor_day("ts")
    origin = F.when(F.col("ts") == midnight, midnight).otherwise(add_hours(midnight, 24))
    # Partitioned by series once: that also serves the windows per hour of day and the groups per origin.
    slots = long.repartition(*keys).select(
        *keys, origin.alias("origin"), F.avg("y").over(slot.rowsBetween(1 - n, 0)).alias("yhat"),
        F.lead("ts", days).over(slot).isNotNull().alias("_whole"), *[F.lead("y", k).over(slot).alias(f"_y{k}") for k in range(1, days + 1)])
    ahead = [F.col(f"_y{k}") for k in range(1, days + 1)]

    def mean(errors: list[F.Column]) -> F.Column:
        total = sum(F.coalesce(F.sum(e), F.lit(0.0)) for e in errors)
        return F.try_divide(total, sum(F.count(e) for e in errors))

    scores = slots.groupBy(*keys, "origin").agg(
        F.count_if("_whole").alias("_slots"), mean([F.abs(y - F.col("yhat")) for y in ahead]).alias("mae"),
        mean([absolute_percentage_error(y, F.col("yhat")) for y in ahead]).alias("mape"))
    return scores.where("_slots = 24").select(*keys, "origin", "mae", "mape")


def outlook(long: DataFrame, horizon: int = 96, n: int = SLOT_HISTORY, keys=KEYS) -> DataFrame:
    """Baseline forecasts of the holdout (``test``) and of the ``horizon`` hours after each series' end (``future``).

    The band around both is measured on the holdout's residuals; it is NULL
    for series whose holdout has no forecast.
    """
    test = seasonal_mean_forecast(baseline_holdout(long), n, keys=keys)
    ends = long.groupBy(*keys).agg(F.max("ts").alias("_last"))
    hours = ends.select(*keys, F.explode(F.sequence(add_hours("_last", 1), add_hours("_last", horizon), F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    recorded = long.select(*keys, "ts", "y", F.lit("train").alias("segment"))
    future = seasonal_mean_forecast(recorded.unionByName(hours.withColumn("segment", F.lit("test")), allowMissingColumns=True), n, keys=keys)
    both = (test.withColumn("segment", F.lit("test")).unionByName(future.withColumn("segment", F.lit("future")))
            .select(*keys, "ts", "segment", "y", "yhat"))
    return residual_band(both, calibration=test, keys=keys)


def timeline(split: DataFrame, forecast: DataFrame, keys=KEYS) -> DataFrame:
    """Training values, test actuals and forecasts stitched into one labelled series."""
    observed = split.select(*keys, "segment", "ts", F.col("y").alias("value"))
    predicted = forecast.select(*keys, F.lit("forecast").alias("segment"), "ts",
                                F.col("yhat").alias("value"))
    return observed.unionByName(predicted)
