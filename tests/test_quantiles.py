import random

import pytest
from pyspark.sql import functions as F

from loadcast.operators.quantile import exact_quantile, group_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.995, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = []
    # Groups of one, two and seven values, a large group heavy with ties, a
    # group of three repeated values, a group holding only NULL and a group
    # whose key is NULL.
    for g, n in [("one", 1), ("two", 2), ("seven", 7), ("ties", 4000)]:
        rows += [(g, float(rnd.choice([0, 0, 0, 1, 2.5, rnd.random() * 100]))) for _ in range(n)]
    rows += [("cycle", float(i % 3)) for i in range(3000)]
    rows += [("empty", None), ("seven", None), (None, 3.0), (None, 1.0), (None, 2.0)]
    return spark.createDataFrame(rows, "g string, value double")


def _expected(df):
    want = {}
    for q in PROBS:
        for r in df.groupBy("g").agg(F.percentile("value", q).alias("x")).collect():
            if r["x"] is not None:
                want[(r["g"], q)] = r["x"]
    return want


@pytest.mark.parametrize("accuracy", [100_000, 40])
def test_group_quantiles_equal_spark_percentile(values, accuracy):
    got = {(r["g"], r["q"]): r["quantile"]
           for r in group_quantiles(values, ["g"], PROBS, accuracy=accuracy).collect()}
    want = _expected(values)
    assert set(got) == set(want)
    for key, x in want.items():
        assert got[key] == pytest.approx(x, abs=1e-12), key


def test_one_value_may_dominate(spark):
    rows = [(180.0,)] * 4999 + [(180.25,)]
    df = spark.createDataFrame(rows, "m double")
    assert exact_quantile(df, "m", 0.995) == (5000, 180.0)
    assert exact_quantile(df, "m", 1.0) == (5000, 180.25)
    assert exact_quantile(df.limit(0), "m", 0.5) == (0, None)
