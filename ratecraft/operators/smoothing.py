"""Local quadratic regression (Cleveland's LOESS) evaluated on a grid.

At each of ``grid_size`` equally spaced x0 from min to max x, the points
within the distance d of the q-th nearest point (q = floor(span * n)) get
tricube weights (1 - (|x - x0| / d)^3)^3 and a weighted quadratic in
u = (x - x0) / d is fitted; its value at u = 0 is the trend.

The weights depend only on x, so points are first collapsed by x into
moment sums (count, sum y, sum y^2). With ``bins`` set, x is instead
collapsed into at most twice that many bins placed at their mean x, each
narrow and with a small share of the points, which bounds the work for
series with one point per user; the error is a small fraction of the
spread of y, also where x has large gaps. The collapsed table has a bounded number of
rows, and only it is paired with the grid points.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREND_SCHEMA = "x DOUBLE, fit DOUBLE, se DOUBLE, lower DOUBLE, upper DOUBLE"
NORMAL_975 = 1.959963984540054


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def loess_trend(
    points: DataFrame,
    x: str,
    y: str,
    grid_size: int = 80,
    span: float = 0.75,
    bins: int | None = None,
) -> DataFrame:
    """x, fit, se, lower, upper at each grid point; fit NULL with fewer than 3 weighted x."""
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    )
    st = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n")).first()
    lo, hi, n = st["lo"], st["hi"], st["n"]
    if not n:
        return spark.createDataFrame([], TREND_SCHEMA)
    q = int(math.floor(span * n))
    size = grid_size if hi > lo else 1
    step = (hi - lo) / (size - 1) if size > 1 else 0.0

    if bins:
        # Bins of equal width, cut again where many points share one: gaps in x then cost no detail.
        cuts = pts.agg(F.percentile_approx("x", [i / bins for i in range(1, bins)], 4 * bins)).first()[0]
        pts = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="x", outputCol="bin").transform(pts)
        key = F.struct("bin", F.floor((F.col("x") - F.lit(lo)) / F.lit((hi - lo) / bins if hi > lo else 1.0)))
    else:
        key = F.col("x")
    groups = pts.groupBy(key.alias("_g")).agg(
        F.count("*").alias("c"),
        F.avg("x").alias("gx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )

    # Pair each collapsed group with every grid point (bounded: groups x grid).
    grid = F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("j")
    pairs = groups.select("*", grid).withColumn(
        "x0", F.when(F.col("j") == size - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("j") * F.lit(step))
    ).withColumn("dist", F.abs(F.col("gx") - F.col("x0")))
    covered = F.sum("c").over(Window.partitionBy("j").orderBy("dist"))
    radius = (
        pairs.withColumn("covered", covered)
        .where(F.col("covered") >= F.lit(max(q, 1)))
        .groupBy("j")
        .agg(F.min("dist").alias("d"))
    )
    weighted = pairs.join(F.broadcast(radius), "j").withColumn(
        "u", F.try_divide(F.col("gx") - F.col("x0"), F.col("d"))
    ).withColumn(
        "w",
        F.when(
            (F.col("d") > 0) & (F.col("dist") < F.col("d")) & F.lit(q >= 1),
            F.pow(F.lit(1.0) - F.pow(F.abs(F.col("u")), 3), 3),
        ).otherwise(F.lit(0.0)),
    )
    u, w, c = F.col("u"), F.col("w"), F.col("c")
    sums = weighted.groupBy("j", "x0").agg(
        *[F.sum(c * w * F.pow(u, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(w * F.pow(u, k) * F.col("sy")).alias(f"t{k}") for k in range(3)],
        *[F.sum(c * w * w * F.pow(u, k)).alias(f"w{k}") for k in range(5)],
        F.sum(w * F.col("syy")).alias("tyy"),
        F.sum(F.when(w > 0, 1).otherwise(0)).alias("n_support"),
    )
    s = [F.col(f"s{k}") for k in range(5)]
    t = [F.col(f"t{k}") for k in range(3)]
    det = _det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    # First row of the adjugate of the symmetric moment matrix.
    a0 = s[2] * s[4] - s[3] * s[3]
    a1 = -(s[1] * s[4] - s[2] * s[3])
    a2 = s[1] * s[3] - s[2] * s[2]
    # Remaining rows, for the full coefficient vector used by the residual scale.
    b1 = s[0] * s[4] - s[2] * s[2]
    b2 = -(s[0] * s[3] - s[1] * s[2])
    c2 = s[0] * s[2] - s[1] * s[1]
    ok = (F.col("n_support") >= 3) & (det != 0)
    fit = F.when(ok, F.try_divide(a0 * t[0] + a1 * t[1] + a2 * t[2], det))
    beta1 = F.try_divide(a1 * t[0] + b1 * t[1] + b2 * t[2], det)
    beta2 = F.try_divide(a2 * t[0] + b2 * t[1] + c2 * t[2], det)
    l0, l1, l2 = F.try_divide(a0, det), F.try_divide(a1, det), F.try_divide(a2, det)
    wk = [F.col(f"w{k}") for k in range(5)]
    leverage = l0 * l0 * wk[0] + 2 * l0 * l1 * wk[1] + (l1 * l1 + 2 * l0 * l2) * wk[2] + 2 * l1 * l2 * wk[3] + l2 * l2 * wk[4]
    rss = F.greatest(F.col("tyy") - (F.col("fit") * t[0] + beta1 * t[1] + beta2 * t[2]), F.lit(0.0))
    n_eff = F.try_divide(s[0] * s[0], wk[0])
    sigma2 = F.try_divide(rss, s[0]) * F.try_divide(n_eff, n_eff - F.lit(3.0))
    out = sums.withColumn("fit", fit).withColumn(
        "se", F.when(ok & (n_eff > 3), F.sqrt(F.greatest(sigma2 * leverage, F.lit(0.0))))
    )
    return out.select(
        F.col("x0").alias("x"),
        "fit",
        "se",
        (F.col("fit") - F.lit(NORMAL_975) * F.col("se")).alias("lower"),
        (F.col("fit") + F.lit(NORMAL_975) * F.col("se")).alias("upper"),
    )
