"""Trend and regression jobs on real tables against direct NumPy computations."""

from __future__ import annotations

import numpy as np
import pytest

from ratecraft.plans import queries
from test_histogram_and_stats import direct_loess


def points(df, x, y):
    rows = [(r[x], r[y]) for r in df.collect() if r[x] is not None and r[y] is not None]
    return np.array([float(a) for a, _ in rows]), np.array([float(b) for _, b in rows])


@pytest.mark.parametrize(
    "job, source, x",
    [
        ("smooth_trend_age_means", "mean_rating_by_age", "age"),
        ("smooth_trend_year_means", "mean_rating_by_year_rated", "year_rated"),
    ],
)
def test_exact_trends(spark, sf_medium, job, source, x):
    xs, ys = points(getattr(queries, source)(spark, sf_medium), x, "mean_rating")
    got = sorted((r.x, r.fit) for r in getattr(queries, job)(spark, sf_medium).collect())
    expected = direct_loess(xs, ys, np.array([g[0] for g in got]))
    for (_, f), e in zip(got, expected):
        if e is None:
            assert f is None
        else:
            assert f == pytest.approx(e, abs=1e-9)


def test_user_effect_trend_within_stated_error(spark, sf_medium):
    xs, ys = points(queries.user_effects(spark, sf_medium), "user_id", "effect")
    got = sorted((r.x, r.fit) for r in queries.smooth_trend_user_effects(spark, sf_medium).collect())
    expected = direct_loess(xs, ys, np.array([g[0] for g in got]))
    tol = 0.005 * (ys.max() - ys.min())
    assert max(abs(f - e) for (_, f), e in zip(got, expected)) <= tol


def test_age_regression_matches_polyfit(spark, sf_medium):
    df = queries.mean_rating_by_age(spark, sf_medium)
    xs, ys = points(df.where("age > 25 AND age < 75"), "age", "mean_rating")
    slope, intercept = np.polyfit(xs, ys, 1)
    r = queries.age_trend_regression(spark, sf_medium).first()
    assert r.n_points == len(xs)
    assert r.slope == pytest.approx(slope, rel=1e-9) and r.intercept == pytest.approx(intercept, rel=1e-9)
    resid = ys - (intercept + slope * xs)
    assert r.resid_q1 == pytest.approx(float(np.percentile(resid, 25)), abs=1e-9)
    assert r.r_squared == pytest.approx(1 - (resid**2).sum() / ((ys - ys.mean()) ** 2).sum(), rel=1e-9)
