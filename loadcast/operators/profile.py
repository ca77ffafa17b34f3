"""Profiles of incidents and series: counts, means, statistics, correlations, categories.

Statistics for many columns are computed in one aggregation over a long
``(dataset, column_name, value)`` layout, so adding columns adds rows, not
passes.  Quartiles are exact by default, found by a sketch-guided range
count that never gathers a column in one task; ``exact=False`` reads them
from the sketch alone.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.quantile import group_quantiles

PROFILED_FROM = "2020-01-01 00:00:00"
PROFILED_TO = "2024-04-30 00:00:00"


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns of ``df`` (booleans are not numeric)."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def in_profiled_period(df: DataFrame, ts: str = "created_at", start: str = PROFILED_FROM,
                       end: str = PROFILED_TO) -> DataFrame:
    """Closed range ``[start, end]`` on ``ts``."""
    return df.where(F.col(ts).between(F.lit(start).cast("timestamp_ntz"),
                                      F.lit(end).cast("timestamp_ntz")))


def count_by(df: DataFrame, key: str = "region_id", count_name: str = "n_incidents") -> DataFrame:
    """Rows per non-null key with a rank, largest first (ties by key)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(count_name))
    # One row per key of a small dimension (regions); the rank window is global.
    w = Window.orderBy(F.col(count_name).desc(), F.col(key))
    return counts.select(key, count_name, F.row_number().over(w).cast("int").alias("rank"))


def hourly_means(df: DataFrame, cols, key: str = "region_id", ts: str = "created_at") -> DataFrame:
    """Mean of each column per key and calendar hour (not hour of day)."""
    from loadcast.functions.calendar import floor_hour
    return (df.where(F.col(key).isNotNull())
            .groupBy(key, floor_hour(ts).alias("ts"))
            .agg(*[F.avg(c).alias(f"mean_{c}") for c in cols]))


def _dataset(dataset: str | None, dataset_col: str | None) -> F.Column:
    return F.col(dataset_col) if dataset_col else F.lit(dataset)


def to_values(df: DataFrame, cols, dataset: str | None = None,
              dataset_col: str | None = None) -> DataFrame:
    """Long ``(dataset, column_name, value)`` rows of the numeric columns, NULLs dropped.

    ``dataset`` names the whole input; ``dataset_col`` takes the name from a column.
    """
    ds = _dataset(dataset, dataset_col)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return (df.select(ds.alias("dataset"), F.explode(pairs).alias("p"))
            .select("dataset", "p.column_name", "p.value").where(F.col("value").isNotNull()))


def numeric_profile(values: DataFrame, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and sum per dataset and column.

    Exact quartiles come from ``group_quantiles``, which never holds a whole
    column in one task; ``exact=False`` reads them off one sketch instead.
    """
    keys = ["dataset", "column_name"]
    quartiles = ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
    total = F.sum("value")
    stats = [F.count("value").alias("n"), (total / F.count("value")).alias("mean"),
             F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
             F.max("value").alias("max"), total.alias("sum")]
    if not exact:
        sketch = [F.percentile_approx("value", q, 10_000).cast("double").alias(n) for q, n in quartiles]
        return values.groupBy(*keys).agg(*stats, *sketch).select(*keys, *PROFILE_COLUMNS)
    found = group_quantiles(values, keys, [q for q, _ in quartiles])
    wide = found.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n)
                                      for q, n in quartiles])
    # One row per dataset and column on both sides.
    return (values.groupBy(*keys).agg(*stats).join(wide, keys, "left")
            .select(*keys, *PROFILE_COLUMNS))


PROFILE_COLUMNS = ["n", "mean", "std", "min", "q25", "q50", "q75", "max", "sum"]


def correlation_pairs(df: DataFrame, cols, dataset: str | None = None,
                      dataset_col: str | None = None) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over pairwise-complete rows.

    Each row emits one ``(col_a, col_b, x, y)`` entry per unordered pair and
    one aggregate per pair computes ``regr_sxy / sqrt(regr_sxx * regr_syy)``.
    The entries are combined map-side, so only one row per dataset and pair
    is shuffled; ``regr_*`` skips incomplete pairs and gives NULL rather than
    failing on a constant column.
    """
    ds = _dataset(dataset, dataset_col)
    pairs = [(a, b) for a, b in product(cols, cols) if a <= b]
    entries = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                        for a, b in pairs])
    long = df.select(ds.alias("dataset"), F.inline(entries))
    sums = long.groupBy("dataset", "col_a", "col_b").agg(
        F.regr_sxy("x", "y").alias("sxy"), F.regr_sxx("x", "y").alias("sxx"),
        F.regr_syy("x", "y").alias("syy"), F.regr_count("x", "y").alias("n"))
    den = F.col("sxx") * F.col("syy")
    r = F.when((F.col("n") >= 2) & (den > 0), F.col("sxy") / F.sqrt(den))
    both = sums.select("dataset", "col_a", "col_b", r.alias("r"))
    mirror = both.where(F.col("col_a") != F.col("col_b")).select(
        "dataset", F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return both.unionByName(mirror)


def category_dictionary(df: DataFrame, cols) -> DataFrame:
    """Distinct values of each column with an index: NULL first, then by code point."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    distinct = (df.select(F.explode(pairs).alias("p"))
                .select("p.column_name", "p.value").distinct())
    # Per-column windows; a column has as many rows as distinct values, not as input rows.
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_first())
    return distinct.select("column_name", "value",
                           (F.row_number().over(w) - 1).cast("int").alias("value_index"))


def one_hot_long(df: DataFrame, cols, id_cols) -> DataFrame:
    """Indicator rows ``<column>_<value>`` per input row; NULL values give no row."""
    feats = F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}_"), F.col(c).cast("string")))
                      for c in cols])
    return (df.select(*id_cols, F.explode(feats).alias("feature"))
            .where(F.col("feature").isNotNull())
            .select(*id_cols, "feature", F.lit(1).alias("indicator")))
