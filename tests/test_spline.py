"""The cubic refill against a dense solve of the same spline equations."""

import datetime as dt

import numpy as np
import pytest

from loadcast.operators import spline


def dense_not_a_knot(x, y):
    n = x.size
    h = np.diff(x)
    a = np.zeros((n, n))
    r = np.zeros(n)
    for i in range(1, n - 1):
        a[i, i - 1], a[i, i], a[i, i + 1] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        r[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    a[0, :3] = [h[1], -(h[0] + h[1]), h[0]]
    a[-1, -3:] = [h[-1], -(h[-2] + h[-1]), h[-2]]
    return np.linalg.solve(a, r)


@pytest.mark.parametrize("n", [4, 5, 9, 40])
def test_second_derivatives_match_dense_solve(n):
    rng = np.random.default_rng(n)
    x = np.cumsum(rng.integers(1, 5, n)).astype(float)
    y = rng.normal(size=n)
    assert np.allclose(spline.second_derivatives(x, y), dense_not_a_knot(x, y))


def test_spline_reproduces_a_cubic():
    x = np.arange(5.0)
    v = np.array([1.0, 8.0, 0.0, 64.0, 125.0])
    out = spline.refill(x, v, v == 0)
    assert out == pytest.approx([1, 8, 27, 64, 125])


def test_too_few_knots_and_edges_become_zero():
    x = np.arange(6.0)
    v = np.array([0.0, 2.0, 0.0, 3.0, 5.0, 0.0])
    assert spline.refill(x, v, v == 0).tolist() == [0.0, 2.0, 0.0, 3.0, 5.0, 0.0]
    v = np.array([0.0, 1.0, 8.0, 0.0, 64.0, 125.0, 0.0])
    out = spline.refill(np.arange(7.0), v, v == 0)
    assert out[0] == 0.0 and out[-1] == 0.0


def test_grouped_refill(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("a", t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate([1, 8, 0, 64, 125])]
    rows += [("b", t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate([0, 3, 0])]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, work_min double")
    got = {(r["series_id"], r["ts"]): r["work_min"] for r in spline.interpolate_cubic(df).collect()}
    assert got[("a", t0 + dt.timedelta(hours=2))] == pytest.approx(27.0)
    assert got[("b", t0)] == 0.0 and got[("b", t0 + dt.timedelta(hours=1))] == 3.0
    assert len(got) == 8
