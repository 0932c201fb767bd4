"""Histograms, regression summaries, correlations and the smoother against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.functions.distributions import f_upper_p, incomplete_beta, t_two_sided_p
from ratecraft.operators.histogram import equal_width_histogram, log10_histogram
from ratecraft.operators.smoothing import loess_trend
from ratecraft.operators.splines import difference_penalty
from ratecraft.operators.stats import correlation_matrix, ols_summary


def test_histogram_bins_and_counts(spark):
    values = [0.0, 0.1, 0.45, 0.5, 0.9, 1.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    rows = equal_width_histogram(df, "x", 3).orderBy("bin").collect()
    w = 0.5
    expected = {}
    for v in values:
        if v is not None:
            k = math.ceil(v / w - 0.5)
            expected[k] = expected.get(k, 0) + 1
    assert [r.bin for r in rows] == [0, 1, 2]
    assert {r.bin: r["count"] for r in rows} == {k: expected.get(k, 0) for k in range(3)}
    assert sum(r["count"] for r in rows) == 6
    assert rows[1].center == pytest.approx(0.5) and rows[1].lower == pytest.approx(0.25)


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x DOUBLE")
    rows = equal_width_histogram(df, "x", 10).collect()
    assert [(r.bin, r.center, r["count"]) for r in rows] == [(0, 2.0, 2)]
    empty = spark.createDataFrame([(None,)], "x DOUBLE")
    assert equal_width_histogram(empty, "x", 10).count() == 0


def test_log_histogram_includes_empty_bins(spark):
    df = spark.createDataFrame([(1,), (10,), (1000,)], "n BIGINT")
    rows = log10_histogram(df, "n", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 1]


def test_ols_summary_small_case(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 5.0), (4, 4.0), (5, 5.0)], "x INT, y DOUBLE")
    r = ols_summary(df, "x", "y").first()
    assert r.slope == pytest.approx(0.6) and r.intercept == pytest.approx(2.2)
    assert r.r_squared == pytest.approx(0.6)
    resid = np.array([2, 4, 5, 4, 5]) - (2.2 + 0.6 * np.arange(1, 6))
    sigma = math.sqrt((resid**2).sum() / 3)
    assert r.sigma == pytest.approx(sigma)
    assert r.slope_se == pytest.approx(sigma / math.sqrt(10))
    assert r.resid_median == pytest.approx(float(np.percentile(resid, 50)))
    assert r.f_stat == pytest.approx(r.slope_t**2)
    assert r.f_p == pytest.approx(r.slope_p)
    assert r.slope_p == pytest.approx(t_two_sided_p(r.slope_t, 3.0))


def test_ols_undefined_values_are_null(spark):
    constant_x = spark.createDataFrame([(3, 1.0), (3, 2.0), (3, 4.0)], "x INT, y DOUBLE")
    r = ols_summary(constant_x, "x", "y").first()
    assert r.slope is None and r.n_points == 3
    two = spark.createDataFrame([(1, 1.0), (2, 2.0)], "x INT, y DOUBLE")
    r2 = ols_summary(two, "x", "y").first()
    assert r2.slope == pytest.approx(1.0) and r2.sigma is None and r2.slope_p is None


def test_t_and_f_tails_against_numeric_integration():
    for df in (1.0, 3.0, 10.0):
        for t in (0.5, 1.7, 3.0):
            xs = np.linspace(t, 200, 800001)
            dens = np.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi) * (1 + xs**2 / df) ** (-(df + 1) / 2)
            if df == 1.0:
                tail = 1 - 2 / math.pi * math.atan(t)
            elif df == 3.0:
                tail = 1 - 2 / math.pi * (t / (math.sqrt(3) * (1 + t * t / 3)) + math.atan(t / math.sqrt(3)))
            else:
                tail = np.trapezoid(dens, xs) * 2
            assert t_two_sided_p(t, df) == pytest.approx(tail, abs=1e-5)
    assert f_upper_p(4.0, 1.0, 7.0) == pytest.approx(t_two_sided_p(2.0, 7.0))
    assert incomplete_beta(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1, 2.0, 7.0), (2, 4.0, 7.0), (3, 5.0, 7.0), (4, 4.0, 7.0), (5, 5.0, 7.0)], "a INT, b DOUBLE, c DOUBLE")
    r = {(x.var_a, x.var_b): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.774597, abs=1e-6) and r[("b", "a")] == r[("a", "b")]
    assert r[("a", "a")] == pytest.approx(1.0)
    assert r[("a", "c")] is None and r[("c", "c")] is None


def direct_loess(x, y, x0s, span=0.75):
    n = len(x)
    q = int(math.floor(span * n))
    out = []
    for x0 in x0s:
        dist = np.abs(x - x0)
        d = np.sort(dist)[q - 1]
        w = np.where(dist < d, (1 - (dist / d) ** 3) ** 3, 0.0)
        if len(set(x[w > 0])) < 3:
            out.append(None)
            continue
        u = (x - x0) / d
        X = np.vstack([np.ones(n), u, u * u]).T
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))
        out.append(beta[0])
    return out


def test_loess_matches_direct_fit(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(np.arange(1.0, 41.0), 2)
    y = np.sin(x / 6) + rng.normal(0, 0.1, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x DOUBLE, y DOUBLE")
    got = sorted((r.x, r.fit) for r in loess_trend(df, "x", "y").collect())
    assert len(got) == 80
    expected = direct_loess(x, y, np.array([g[0] for g in got]))
    for (_, f), e in zip(got, expected):
        assert f == pytest.approx(e, abs=1e-9)


@pytest.mark.parametrize("far", [10**6, 10**9])
def test_loess_binned_keeps_detail_beside_a_gap(spark, far):
    """Dense x with one far value: all grid points get a fit, and the dense end keeps its trend."""
    df = spark.range(1, 5001).selectExpr("double(id) x", "sin(id / 900) y").union(spark.sql(f"select double({far}), 0d"))
    binned = {r.x: r.fit for r in loess_trend(df, "x", "y", bins=1024).collect()}
    exact = {r.x: r.fit for r in loess_trend(df, "x", "y").collect()}
    assert len(binned) == 80 and None not in binned.values()
    assert binned[1.0] == pytest.approx(exact[1.0], abs=0.01)


def test_loess_binned_is_close(spark):
    rng = np.random.default_rng(9)
    x = rng.uniform(0, 1000, 3000)
    y = np.cos(x / 150) + rng.normal(0, 0.2, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x DOUBLE, y DOUBLE")
    got = sorted((r.x, r.fit) for r in loess_trend(df, "x", "y", bins=512).collect())
    expected = direct_loess(x, y, np.array([g[0] for g in got]))
    tol = 0.005 * (y.max() - y.min())
    assert max(abs(f - e) for (_, f), e in zip(got, expected)) < tol


def penalised_spline_numpy(x: np.ndarray, y: np.ndarray, lam: float, n_basis: int = 10) -> np.ndarray:
    """Coefficients of the same fit for a fixed penalty, computed directly (for checks)."""
    lo, hi = float(x.min()), float(x.max())
    h = (hi - lo) / (n_basis - 3)

    def card(u):
        return np.select(
            [(u >= 0) & (u < 1), (u >= 1) & (u < 2), (u >= 2) & (u < 3), (u >= 3) & (u <= 4)],
            [u**3 / 6, (-3 * u**3 + 12 * u**2 - 12 * u + 4) / 6, (3 * u**3 - 24 * u**2 + 60 * u - 44) / 6, (4 - u) ** 3 / 6],
            0.0,
        )

    design = np.stack([card((x - (lo + (j - 3) * h)) / h) for j in range(n_basis)], axis=1)
    return np.linalg.solve(design.T @ design + lam * difference_penalty(n_basis), design.T @ y)


def test_penalised_spline_matches_direct_solve(spark):
    from ratecraft.operators.splines import bspline_basis, penalised_spline_trend

    rng = np.random.default_rng(2)
    x = rng.uniform(0, 100, 500)
    y = np.sin(x / 15) + rng.normal(0, 0.3, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x DOUBLE, y DOUBLE")
    lam = 5.0
    got = sorted((r.x, r.fit) for r in penalised_spline_trend(df, "x", "y", penalties=np.array([lam])).collect())
    beta = penalised_spline_numpy(x, y, lam)
    grid = spark.createDataFrame([(g,) for g, _ in got], "x DOUBLE")
    basis = grid.select("x", *[c.alias(f"b{j}") for j, c in enumerate(bspline_basis(grid["x"], float(x.min()), float(x.max()), 10))]).collect()
    for (gx, fit), row in zip(got, sorted(basis, key=lambda r: r.x)):
        expected = sum(beta[j] * row[f"b{j}"] for j in range(10))
        assert fit == pytest.approx(expected, abs=1e-8)
    auto = penalised_spline_trend(df, "x", "y").collect()
    assert len(auto) == 80 and all(r.se is not None and r.se >= 0 for r in auto)


@pytest.mark.parametrize("n", [2, 3, 5, 10])
def test_penalised_spline_fits_few_points(spark, n):
    from ratecraft.operators.splines import penalised_spline_trend

    df = spark.range(n).selectExpr("double(id) x", "2.0d * id + 1 y")
    got = penalised_spline_trend(df, "x", "y").collect()
    assert len(got) == 80
    assert all(r.fit == pytest.approx(2 * r.x + 1, abs=1e-3) for r in got)
    assert all((r.se is None) == (n == 2) for r in got)


def test_correlation_counts_weighted_rows_as_points(spark):
    rows = [(1, 2.0, 3), (2, 4.0, 1), (3, 5.0, 2), (9, None, 4)]
    df = spark.createDataFrame(rows, "a INT, b DOUBLE, n BIGINT")
    r = {(x.var_a, x.var_b): x.r for x in correlation_matrix(df, ["a", "b"], "n").collect()}
    points = np.array([(a, b) for a, b, n in rows[:3] for _ in range(n)])
    assert r[("a", "b")] == pytest.approx(np.corrcoef(points.T)[0, 1], abs=1e-12)


def test_tail_probability_udfs_match_scalars(spark):
    from ratecraft.functions.distributions import f_p_value, t_p_value

    df = spark.createDataFrame([(1.5, 4.0), (-2.0, 10.0), (None, 3.0), (0.3, 0.0)], "t DOUBLE, d DOUBLE")
    rows = df.select("t", "d", t_p_value("t", "d").alias("p"), f_p_value(df.t * df.t, F.lit(1.0), "d").alias("fp")).collect()
    for r in rows:
        expected = t_two_sided_p(r.t, r.d)
        if expected is None:
            assert r.p is None
        else:
            assert r.p == pytest.approx(expected) and r.fp == pytest.approx(expected)
