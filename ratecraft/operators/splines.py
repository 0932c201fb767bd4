"""Penalised regression spline trend (P-spline: Eilers and Marx, 1996).

The default smoother of common plotting libraries for large series is a
penalised cubic regression spline with about ten basis functions and the
smoothing parameter chosen by generalised cross-validation. This module
fits that kind of curve at any size:

* the basis is ``n_basis`` cubic B-splines on equally spaced knots over
  [min x, max x], each a column expression;
* one Spark aggregate gathers the sufficient statistics X'X, X'y, y'y and
  n, whose size depends only on ``n_basis``;
* the smoothing parameter is chosen by GCV over a log grid, and the
  coefficients solved, on those small matrices;
* the curve, its standard error and a 95% band are evaluated on a grid of
  x values as column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREND_SCHEMA = "x DOUBLE, fit DOUBLE, se DOUBLE, lower DOUBLE, upper DOUBLE"
NORMAL_975 = 1.959963984540054


def _cardinal_cubic(u: Column) -> Column:
    """The cubic B-spline on [0, 4) with unit knot spacing."""
    return (
        F.when((u >= 0) & (u < 1), F.pow(u, 3) / 6)
        .when((u >= 1) & (u < 2), (-3 * F.pow(u, 3) + 12 * F.pow(u, 2) - 12 * u + 4) / 6)
        .when((u >= 2) & (u < 3), (3 * F.pow(u, 3) - 24 * F.pow(u, 2) + 60 * u - 44) / 6)
        .when((u >= 3) & (u <= 4), F.pow(4 - u, 3) / 6)
        .otherwise(F.lit(0.0))
    )


def bspline_basis(x: Column, lo: float, hi: float, n_basis: int) -> list[Column]:
    """``n_basis`` cubic B-splines on equal knots; they sum to one on [lo, hi]."""
    intervals = n_basis - 3
    h = (hi - lo) / intervals
    return [_cardinal_cubic((x - F.lit(lo + (j - 3) * h)) / F.lit(h)) for j in range(n_basis)]


def difference_penalty(n_basis: int, order: int = 2) -> np.ndarray:
    d = np.diff(np.eye(n_basis), n=order, axis=0)
    return d.T @ d


def penalised_spline_trend(
    points: DataFrame,
    x: str,
    y: str,
    n_basis: int = 10,
    grid_size: int = 80,
    penalties: np.ndarray | None = None,
) -> DataFrame:
    """x, fit, se, lower, upper on ``grid_size`` points from min to max x.

    The penalty makes a fit possible from two different x on, where it is a straight line; se, lower and
    upper are NULL where the points leave nothing to judge the error by. With fewer there are no rows.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    )
    st = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n")).first()
    lo, hi, n = st["lo"], st["hi"], st["n"]
    if not n or hi <= lo:
        return spark.createDataFrame([], TREND_SCHEMA)
    basis = bspline_basis(F.col("x"), lo, hi, n_basis)
    b = pts.select(*[c.alias(f"b{j}") for j, c in enumerate(basis)], "y")
    aggs = [F.sum(F.col(f"b{i}") * F.col(f"b{j}")).alias(f"g_{i}_{j}") for i in range(n_basis) for j in range(i, n_basis)]
    aggs += [F.sum(F.col(f"b{i}") * F.col("y")).alias(f"r_{i}") for i in range(n_basis)]
    aggs += [F.sum(F.col("y") * F.col("y")).alias("yy")]
    row = b.agg(*aggs).first()
    gram = np.zeros((n_basis, n_basis))
    for i in range(n_basis):
        for j in range(i, n_basis):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"]
    xty = np.array([row[f"r_{i}"] for i in range(n_basis)])
    yy = row["yy"]
    penalty = difference_penalty(n_basis)
    scale = np.trace(gram) / max(np.trace(penalty), 1e-300)
    grid = penalties if penalties is not None else scale * np.logspace(-8, 4, 61)
    best = stiffest = None
    for lam in grid:
        a = gram + lam * penalty
        try:
            beta = np.linalg.solve(a, xty)
            edf = float(np.trace(np.linalg.solve(a, gram)))
        except np.linalg.LinAlgError:
            continue
        rss = max(yy - 2 * beta @ xty + beta @ gram @ beta, 0.0)
        if n - edf < 0.5:  # the curve runs through the points, so they don't tell how good it is
            stiffest = (None, lam, beta, edf, rss)
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, lam, beta, edf, rss)
    judged = best is not None
    _, lam, beta, edf, rss = best or stiffest
    a_inv = np.linalg.inv(gram + lam * penalty)
    sigma2 = rss / (n - edf) if judged else 0.0
    cov = sigma2 * a_inv

    step = (hi - lo) / (grid_size - 1)
    x0 = F.when(F.col("id") == grid_size - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(step))
    gb = spark.range(grid_size).select(x0.alias("x"))
    basis0 = bspline_basis(F.col("x"), lo, hi, n_basis)
    fit = sum((F.lit(float(beta[j])) * basis0[j] for j in range(n_basis)), F.lit(0.0))
    var = sum(
        (F.lit(float(cov[i, j])) * basis0[i] * basis0[j] for i in range(n_basis) for j in range(n_basis)),
        F.lit(0.0),
    )
    out = gb.select("x", fit.alias("fit"), F.when(F.lit(judged), F.sqrt(F.greatest(var, F.lit(0.0)))).alias("se"))
    return out.select(
        "x",
        "fit",
        "se",
        (F.col("fit") - F.lit(NORMAL_975) * F.col("se")).alias("lower"),
        (F.col("fit") + F.lit(NORMAL_975) * F.col("se")).alias("upper"),
    )
