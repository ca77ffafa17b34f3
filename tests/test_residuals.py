"""Residual plots and tests against plain Python and NumPy, on invented samples and on exported series."""

import math
import random
from datetime import datetime, timedelta
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.functions.normal import erfc, normal_quantile
from loadcast.operators.residuals import residual_plots, residual_tests
from loadcast.plans import diagnostics, model_jobs, series
from tests.oracle import tables_dir


def test_normal_functions(spark):
    p = [1e-20, 1e-9, 0.003, 0.07, 0.3, 0.5, 0.56, 0.93, 0.9999]
    x = [0.0, 1e-8, 1e-4, 0.2, 1.0, 3.0, 4.6, 6.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in p], "p double").select(normal_quantile(F.col("p"))).collect()]
    assert got == pytest.approx([NormalDist().inv_cdf(v) for v in p], abs=1e-13)
    got = [r[0] for r in spark.createDataFrame([(v,) for v in x], "x double").select(erfc(F.col("x"))).collect()]
    assert got == pytest.approx([math.erfc(v) for v in x], rel=1e-7)


def correlation(e, lag):
    d = e - e.mean()
    return float((d[lag:] * d[:len(d) - lag]).sum() / (d * d).sum())


def expected_plots(e):
    n, z = len(e), (e - e.mean()) / e.std()
    width = (z.max() - z.min()) / 10
    h = n ** -0.2 * math.sqrt(n / (n - 1))
    place = np.linspace(-3.92, 3.92, 50)
    counts = np.bincount(np.minimum(((z - z.min()) / width).astype(int), 9), minlength=10)
    return {"quantile": [(NormalDist().inv_cdf((k + 1) / (n + 1)), v) for k, v in enumerate(np.sort(z))],
            "histogram": [(z.min() + k * width, c / n / width) for k, c in enumerate(counts)],
            "density": [(x, np.exp(-((x - z) / h) ** 2 / 2).mean() / h / math.sqrt(2 * math.pi)) for x in place],
            "correlogram": [(k, correlation(e, k)) for k in range(min(10, n - 1) + 1)]}


def expected_tests(e):
    n, d, third = len(e), e - e.mean(), round(len(e) / 3)
    m2, m3, m4 = ((d ** k).mean() for k in (2, 3, 4))
    skew, kurtosis = m3 / m2 ** 1.5, m4 / m2 ** 2
    jb, lb = n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4), n * (n + 2) * correlation(e, 1) ** 2 / (n - 1)
    tail = lambda p: p if p >= 1e-10 else 0.0
    return (n, skew, kurtosis, jb, tail(math.exp(-jb / 2)), lb, tail(math.erfc(math.sqrt(lb / 2))), (e[n - third:] ** 2).sum() / (e[:third] ** 2).sum())


@pytest.fixture(scope="module")
def samples():
    # Random samples made up for the test.
    rnd = random.Random(11)
    return {"normal": [rnd.gauss(2, 3) for _ in range(2000)], "skewed": [rnd.expovariate(1) for _ in range(700)],
            "tied": [rnd.choice([0.0, 0.0, 0.0, 5.0]) for _ in range(300)], "two": [1.0, 4.0]}


def test_samples_with_known_shape(spark, samples):
    start = datetime(2024, 1, 1)
    rows = [(s, "m", start + timedelta(hours=k), e) for s, found in {**samples, "constant": [7.0] * 50, "one": [1.0]}.items() for k, e in enumerate(found)]
    residuals = spark.createDataFrame(rows, "series_id string, metric string, ts timestamp_ntz, e double").repartition(4)
    plots = {}
    for r in residual_plots(residuals).collect():
        plots.setdefault((r.series_id, r.plot), []).append((r.point, r.x, r.y))
    assert {s for s, _ in plots} == set(samples)
    for s, e in samples.items():
        for plot, want in expected_plots(np.array(e)).items():
            got = sorted(plots[s, plot])
            assert [p for p, *_ in got] == list(range(1, len(want) + 1))
            assert [v for _, x, y in got for v in (x, y)] == pytest.approx([v for point in want for v in point], abs=1e-9)
    tests = {r.series_id: r[2:] for r in residual_tests(residuals).collect()}
    for s, e in samples.items():
        assert tests[s] == pytest.approx(expected_tests(np.array(e)), rel=1e-7, abs=1e-12)
    assert tests["constant"] == (50, *[None] * 7) and tests["one"] == (1, *[None] * 7)
    assert tests["normal"][4] > 0.01 and tests["skewed"][4] == 0.0


def test_baseline_residuals_over_the_whole_history(spark):
    folder = tables_dir("sf0.001")
    long = {}
    for r in series.series_to_long(spark, folder).collect():
        long.setdefault((r.series_id, r.metric), []).append((r.ts, r.y))
    got = {(r.series_id, r.metric): r[2:] for r in diagnostics.baseline_residual_tests(spark, folder).collect()}
    assert got.keys() == long.keys()
    for key, values in long.items():
        slots, e = {}, []
        for ts, y in sorted(values):
            earlier = slots.setdefault(ts.hour, [])
            if earlier:
                e.append(y - sum(earlier[-72:]) / len(earlier[-72:]))
            earlier.append(y)
        assert got[key] == pytest.approx(expected_tests(np.array(e)), rel=1e-6, abs=1e-10)
    points = diagnostics.baseline_residual_diagnostics(spark, folder).groupBy("plot").count().collect()
    assert {r["plot"]: r["count"] for r in points} == {"quantile": sum(v[0] for v in got.values()), "histogram": 10 * len(got), "density": 50 * len(got), "correlogram": 11 * len(got)}


def test_every_fitted_additive_model_is_judged(spark):
    folder = tables_dir("sf0.001")
    fitted = model_jobs.additive_forecast_job(spark, folder).where("status = 'ok'").count()
    judged = model_jobs.additive_residual_diagnostics(spark, folder)
    rows = judged.groupBy("series_id", "metric").agg(F.countDistinct("plot").alias("plots"), F.first("jb_p").alias("jb_p")).collect()
    assert len(rows) == fitted and all(r.plots == 4 and r.jb_p is not None for r in rows)
