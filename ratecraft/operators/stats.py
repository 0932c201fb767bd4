"""Regression summaries and correlation matrices from Spark aggregates.

Both work from sufficient statistics (counts, sums of squares and cross
products) gathered in one aggregate, so their cost is one scan whatever
the number of points. Divisions that can be 0/0 use ``try_divide`` and give
NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.distributions import f_upper_p, t_two_sided_p

OLS_COLUMNS = [
    "n_points", "intercept", "slope", "intercept_se", "slope_se", "intercept_t", "slope_t",
    "intercept_p", "slope_p", "sigma", "r_squared", "adj_r_squared", "f_stat", "f_p",
    "resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max",
]


def _div(a, b):
    return F.try_divide(a, b)


def ols_summary(points: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of y on x with the usual summary statistics; one row.

    Coefficients come from centred sums (``regr_sxx``, ``regr_sxy``,
    ``regr_syy``) in one aggregate; residual quartiles use a second pass with
    the fitted line and the exact linearly interpolated ``percentile``.
    """
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    moments = pts.agg(
        F.count("*").alias("n_points"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"),
    )
    n = F.col("n_points").cast("double")
    dfree = n - F.lit(2.0)
    defined = (F.col("n_points") >= 2) & (F.col("sxx") > 0)
    coef = moments.select(
        "*",
        F.when(defined, _div(F.col("sxy"), F.col("sxx"))).alias("slope"),
    ).withColumns(
        {
            "intercept": F.col("my") - F.col("slope") * F.col("mx"),
            "rss": F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)),
        }
    )
    enough = F.col("n_points") >= 3
    summary = coef.withColumns(
        {"sigma": F.when(enough, F.sqrt(_div(F.col("rss"), dfree)))}
    ).withColumns(
        {
            "slope_se": _div(F.col("sigma"), F.sqrt(F.col("sxx"))),
            "intercept_se": F.col("sigma") * F.sqrt(_div(F.lit(1.0), n) + _div(F.col("mx") * F.col("mx"), F.col("sxx"))),
            "r_squared": F.when(F.col("slope").isNotNull(), F.lit(1.0) - _div(F.col("rss"), F.col("syy"))),
        }
    ).withColumns(
        {
            "slope_t": _div(F.col("slope"), F.col("slope_se")),
            "intercept_t": _div(F.col("intercept"), F.col("intercept_se")),
            "adj_r_squared": F.when(
                enough, F.lit(1.0) - (F.lit(1.0) - F.col("r_squared")) * _div(n - F.lit(1.0), dfree)
            ),
            "f_stat": F.when(enough, _div(F.col("syy") - F.col("rss"), _div(F.col("rss"), dfree))),
        }
    )
    # The summary is one row: its values come back as scalars, the three tail probabilities are
    # evaluated on them, and all become literals of the residual pass (no join of one-row tables).
    values = summary.select(*[c for c in OLS_COLUMNS[:14] if not c.endswith("_p")]).first().asDict()
    df_resid = values["n_points"] - 2.0 if values["n_points"] >= 3 else None
    values["slope_p"] = t_two_sided_p(values["slope_t"], df_resid)
    values["intercept_p"] = t_two_sided_p(values["intercept_t"], df_resid)
    values["f_p"] = f_upper_p(values["f_stat"], 1.0, df_resid)
    head = values
    literals = [F.lit(head["n_points"]).cast("bigint").alias("n_points")]
    literals += [F.lit(head[c]).cast("double").alias(c) for c in OLS_COLUMNS[1:14]]
    names = ["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"]
    if head["slope"] is None:
        return pts.agg(*literals, *[F.lit(None).cast("double").alias(c) for c in names])
    r = F.col("y") - (F.lit(head["intercept"]) + F.lit(head["slope"]) * F.col("x"))
    q = F.percentile(r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return pts.agg(*literals, F.min(r).alias("resid_min"), q.alias("_q"), F.max(r).alias("resid_max")).select(
        *OLS_COLUMNS[:14],
        "resid_min",
        F.col("_q")[0].alias("resid_q1"),
        F.col("_q")[1].alias("resid_median"),
        F.col("_q")[2].alias("resid_q3"),
        "resid_max",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Pearson correlations of every pair of columns in long form: var_a, var_b, r.

    ``weight`` names a column that says how many equal points a row stands for. r is NULL, without
    error, when a variable is constant or fewer than two points exist. Rows with a NULL in one of the
    columns are left out.
    """
    cols = list(columns)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    points = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)], w.alias("w")).dropna()
    x = [F.col(f"x{i}") for i in range(len(cols))]
    first = points.agg(*[F.try_divide(F.sum(v * F.col("w")), F.sum("w")) for v in x]).first()
    off = [v - F.lit(mean).cast("double") for v, mean in zip(x, first)]  # sums of small numbers lose no digits
    pairs = [(i, j) for i, j in product(range(len(cols)), repeat=2) if i <= j]
    stats = points.agg(
        *[F.sum(F.col("w") * off[i] * off[j]).alias(f"s_{i}_{j}") for i, j in pairs],
        *[(F.min(v) < F.max(v)).alias(f"varies_{i}") for i, v in enumerate(x)],
    )
    entries = []
    for i, j in product(range(len(cols)), repeat=2):
        r = F.try_divide(F.col(f"s_{min(i, j)}_{max(i, j)}"), F.sqrt(F.col(f"s_{i}_{i}")) * F.sqrt(F.col(f"s_{j}_{j}")))
        r = F.when(F.col(f"varies_{i}") & F.col(f"varies_{j}"), F.lit(1.0) if i == j else r)
        entries.append(F.struct(F.lit(cols[i]).alias("var_a"), F.lit(cols[j]).alias("var_b"), r.alias("r")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
