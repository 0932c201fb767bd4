"""Join helpers.

Keys may be NULL, and a NULL key is an ordinary value in this analysis: it
forms its own group when aggregating, so it must also match NULL when an
aggregate is joined back. ``<=>`` equi-joins keep the hash/sort-merge/
broadcast strategies available to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the right side's key columns are dropped."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
