"""Model comparison: metrics from saved result files, score grid, ranking.

Result files are read as ``(path, body)`` text rows.  Model, series and
measure come from the path; MAE and MAPE come from the first key with that
name, in any case, in document order, which is what a depth-first walk of
the JSON visits first.  All parsing is native string and JSON expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.joins import with_each

RESULT_MODELS = ["sarima", "sarimax", "fb_prophet", "algorithmic_approach", "lstm"]
# plots/<model>/params/<series>.csv_<measure>_params.json; the series ends at the first ".csv_".
PATH_PATTERN = r"^plots/([^/]+)/params/(.*?)[.]csv_(.*)_params[.]json$"
GRID_KEY = ["series_id", "measure"]


def json_number(body, key: str) -> F.Column:
    """The value of the first ``key`` (any case) in the text, if it is a finite number."""
    token = F.regexp_extract(body, rf'(?i)"{key}"\s*:\s*([^,}}\]\s]+)', 1)
    value = F.when(token != "", token.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def json_valid(body) -> F.Column:
    """True when the whole text is one JSON object or array (NaN literals allowed).

    Between brackets it must be an array of one element, which rules out text
    after the closing bracket.
    """
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(body.rlike(r"^\s*[{\[]") & (F.size(whole) == 1) & whole[0].isNotNull(), F.lit(False))


def result_metrics(files: DataFrame, models=RESULT_MODELS) -> DataFrame:
    """One row per model result file: model, series, measure, MAE, MAPE, validity."""
    model = F.regexp_extract("path", PATH_PATTERN, 1)
    picked = files.where(F.col("path").rlike(PATH_PATTERN) & model.isin(*models))
    valid = json_valid(F.col("body"))
    return picked.select(
        model.alias("model"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("series_id"),
        F.regexp_extract("path", PATH_PATTERN, 3).alias("measure"),
        F.when(valid, json_number(F.col("body"), "mae")).alias("mae"),
        F.when(valid, json_number(F.col("body"), "mape")).alias("mape"),
        valid.alias("valid"))


def score_grid(metrics: DataFrame, models=RESULT_MODELS, fill_zero: bool = False) -> DataFrame:
    """A cell for every model and every (series, measure) seen; missing scores stay NULL.

    ``fill_zero=True`` turns missing scores into 0, as an older leaderboard did.
    """
    cells = with_each(metrics.select(*GRID_KEY).distinct(), [{"model": m} for m in models],
                      {"model": "string"})
    joined = cells.join(metrics.select("model", *GRID_KEY, "mae", "mape"),
                        ["model", *GRID_KEY], "left")
    mae, mape = F.col("mae"), F.col("mape")
    has = mae.isNotNull()
    if fill_zero:
        mae, mape = F.coalesce(mae, F.lit(0.0)), F.coalesce(mape, F.lit(0.0))
    return joined.select("model", *GRID_KEY, mae.alias("mae"), mape.alias("mape"),
                         has.alias("has_score"))


def score_matrix(grid: DataFrame, models=RESULT_MODELS) -> DataFrame:
    """MAE with one row per (series, measure) and one column per model."""
    return grid.groupBy(*GRID_KEY).pivot("model", list(models)).agg(F.first("mae"))


def rank_models(grid: DataFrame) -> DataFrame:
    """Unweighted mean MAE and MAPE per model with their ranks, lowest first."""
    means = grid.groupBy("model").agg(F.avg("mae").alias("mean_mae"),
                                      F.avg("mape").alias("mean_mape"),
                                      F.count("mae").alias("n_scored"))
    # One row per model: a global window over a handful of rows.
    by_mae = Window.orderBy(F.col("mean_mae").asc_nulls_last(), "model")
    by_mape = Window.orderBy(F.col("mean_mape").asc_nulls_last(), "model")
    return means.select("model", "mean_mae", F.row_number().over(by_mae).cast("int").alias("mae_rank"),
                        "mean_mape", F.row_number().over(by_mape).cast("int").alias("mape_rank"),
                        F.col("n_scored").cast("long"))


def podium(ranking: DataFrame, k: int = 3) -> DataFrame:
    """The best ``k`` models by mean MAE and by mean MAPE, with place and mean."""
    parts = []
    for crit in ("mae", "mape"):
        have = ranking.where(F.col(f"mean_{crit}").isNotNull())
        w = Window.orderBy(F.col(f"{crit}_rank"))
        parts.append(have.select(F.lit(crit).alias("criterion"),
                                 F.row_number().over(w).cast("int").alias("place"), "model",
                                 F.col(f"mean_{crit}").alias("mean_error")))
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("place") <= k)


def model_stats(grid: DataFrame) -> DataFrame:
    """Mean, exact median and sample standard deviation of MAE and MAPE per model."""
    aggs = []
    for m in ("mae", "mape"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.median(m).alias(f"{m}_median"),
                 F.stddev_samp(m).alias(f"{m}_std")]
    return grid.groupBy("model").agg(*aggs)


def invalid_files(files: DataFrame) -> DataFrame:
    """Result files whose body does not parse, for the job's report."""
    return files.where(~json_valid(F.col("body"))).select("path")
