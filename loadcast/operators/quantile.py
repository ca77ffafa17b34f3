"""Exact and approximate quantiles over columns and groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.joins import broadcast_if_small
from loadcast.workspace import cut_lineage


def exact_quantile(df: DataFrame, column: str, q: float) -> tuple[int, float | None]:
    """``(n, value)``: count of non-null values and their exact ``q`` quantile."""
    values = df.select(F.lit(0).alias("g"), F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull())
    found = group_quantiles(values, ["g"], [q], with_count=True).first()
    return (0, None) if found is None else (found["n"], found["quantile"])


def value_at(df: DataFrame, column: str, position: float) -> float | None:
    """The value at ``position`` (from 0) among the sorted non-null values, interpolated between its two neighbours.

    With the position less the number of values known to be lower, a slice of
    a column gives the quantile of the whole.
    """
    values = df.select(F.lit(0).alias("g"), F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull())
    last = values.count() - 1
    if last < 0:
        return None
    return group_quantiles(values, ["g"], [min(1.0, position / last) if last else 0.0], position=position).first()["quantile"]


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One row ``(n_values, threshold)`` from a mergeable sketch.

    The rank of the returned value differs from ``q * n`` by at most
    ``n / accuracy``; the default keeps it within 0.0001 n.
    """
    return df.agg(F.count(column).alias("n_values"),
                  F.percentile_approx(F.col(column).cast("double"), q, accuracy)
                  .cast("double").alias("threshold"))


def group_quantiles(values: DataFrame, keys: list[str], probs: list[float], value: str = "value",
                    accuracy: int = 100_000, with_count: bool = False, position: float | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` for every group of ``keys``.

    Returns ``(*keys, q, quantile)``, and n if asked for, with the value at
    position ``(n - 1) * q`` of each group's sorted non-null values, as Spark's
    ``percentile`` does, but without holding any group in one task.  A given
    ``position`` is taken as it is, and ``probs`` only says roughly where it lies:

    1. one sketch per group gives, for each ``q``, a range of values that holds
       the lower of the two wanted ranks;
    2. one pass counts the values below each range and the occurrences of each
       distinct value inside it, and finds the least value above it; a running
       sum over those few rows gives the values at both ranks.

    Every range is checked; those that miss their rank are widened and counted
    again, so the answer is exact whatever the sketch returns.
    """
    # The group is one struct column: joins on it match NULL key fields too.
    v = values.select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    group = ["_g", "_qi"]
    margin, todo, done = 2.0 / accuracy, None, None
    while True:
        edges = [max(0.0, q - margin) for q in probs] + [min(1.0, q + margin) for q in probs]
        sketch = v.groupBy("_g").agg(F.count("*").alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_edges"))
        wanted = F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])
        brackets = sketch.select("_g", "_n", "_edges", F.inline(wanted))
        if todo is not None:
            brackets = brackets.join(todo, group, "left_semi")
        place = (F.col("_n") - 1) * F.col("q") if position is None else F.lit(float(position))
        ranges = broadcast_if_small(cut_lineage(brackets.select(
            *group, "q", "_n", F.floor(place).cast("long").alias("_k"), (place - F.floor(place)).alias("_frac"),
            F.when(F.col("q") > margin, F.element_at("_edges", F.col("_qi") + 1)).otherwise(float("-inf")).alias("_lo"),
            F.when(F.col("q") + margin < 1, F.element_at("_edges", F.col("_qi") + len(probs) + 1)).otherwise(float("inf")).alias("_hi"))), 200_000)
        side = F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)
        counted = (v.join(ranges, "_g").select("*", side.alias("_side"))
                   .groupBy(*group, "q", "_n", "_k", "_frac", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_in"))
                   .agg(F.count("*").alias("_c"), F.min("_v").alias("_least")))
        ordered = Window.partitionBy(*group).orderBy("_side", "_in").rowsBetween(Window.unboundedPreceding, 0)
        summed = counted.withColumn("_upto", F.sum("_c").over(ordered))
        at = lambda rank: F.min(F.when((F.col("_side") >= 0) & (F.col("_upto") > rank), F.struct("_side", "_least")))
        found = cut_lineage(summed.groupBy(*group, "q", "_n", "_frac").agg(
            at(F.col("_k")).alias("_x0"), at(F.col("_k") + 1).alias("_x1"),
            F.max(F.when(F.col("_side") < 0, F.col("_upto") > F.col("_k"))).alias("_missed")))
        # The rank itself must lie in the range; the next one may be the least value above it.
        right = (F.col("_x0._side") == 0) & ~F.coalesce("_missed", F.lit(False))
        low, high = F.col("_x0._least"), F.coalesce("_x1._least", "_x0._least")
        good = found.where(right).select(*[F.col("_g")[k].alias(k) for k in keys], "q",
                                         F.when(F.col("_frac") > 0, low + F.col("_frac") * (high - low)).otherwise(low).alias("quantile"),
                                         *(["_n"] if with_count else []))
        good = good.withColumnRenamed("_n", "n")
        done = good if done is None else done.unionByName(good)
        missed = found.where(~right).select(*group)
        if missed.isEmpty():
            return done
        todo, margin = missed, margin * 8
