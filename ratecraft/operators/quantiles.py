"""Exact quantiles of any column in bounded memory, by repeated narrowing.

Each pass estimates values near the wanted places of the sorted column, then counts the rows below and
at them. That leaves a small share of the rows between two of the values, and the next pass looks only
there. A pass keeps nothing but counts and a sketch of fixed size, however many different values there are.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 2000  # of the sketch: its values lie within one ACCURACY-th of the rows from their places

FEW_VALUES = 10_000  # that many different values, about, are counted one by one


def _near(share: float) -> list[float]:
    return [min(1.0, max(0.0, share + shift / ACCURACY)) for shift in (-2, 0, 2)]


def _neighbours(values: DataFrame, places: dict[int, tuple]) -> dict[int, list[float]]:
    """For each place, values near it from within its range (low, high, rows before it, rows in it)."""
    sketches = []
    for place, (low, high, before, inside) in places.items():
        value = F.when(F.col("value").between(F.lit(low), F.lit(high)), F.col("value"))
        sketches.append(F.percentile_approx(value, _near((place - before + 0.5) / inside), ACCURACY))
    return dict(zip(places, map(sorted, map(set, values.agg(*sketches).first()))))


def _narrowed(values: DataFrame, places: dict[int, tuple], near: dict[int, list[float]]) -> tuple[dict[int, tuple], dict[int, tuple]]:
    """The (value, next value) found for some places, and smaller ranges for the others."""
    points = sorted({p for found in near.values() for p in found})
    v = F.col("value")
    row = values.agg(F.array(*[
        F.struct(
            F.count_if(v < p).alias("below"), F.count_if(v <= p).alias("upto"),
            F.max(F.when(v < p, v)).alias("previous"), F.min(F.when(v > p, v)).alias("next"),
        )
        for p in points
    ])).first()[0]
    counted = dict(zip(points, row))
    found, left = {}, {}
    for place, (low, high, before, inside) in places.items():
        after = before + inside
        for point in near[place]:
            at = counted[point]
            if at["below"] <= place < at["upto"]:
                found[place] = (point, point if place + 1 < at["upto"] else at["next"])
                break
            if at["upto"] <= place:
                low, before = at["next"], at["upto"]
            else:
                high, after = at["previous"], at["below"]
                break
        if place not in found:
            left[place] = (low, high, before, after - before)
    return found, left


def _between(at: float, value: float, following: float) -> float:
    part = at - math.floor(at)
    return value if part == 0 or value == following else (1 - part) * value + part * following


def _from_counts(values: DataFrame, shares: Sequence[float]) -> tuple[float, list[float], int]:
    """The result of ``exact_quantiles`` for a column with few different values, from how often each occurs."""
    counts = sorted(map(tuple, values.groupBy("value").agg(F.count("*")).collect()))
    points, upto = [value for value, _ in counts], list(accumulate(count for _, count in counts))

    def value_at(place: int) -> float:
        return points[min(bisect_right(upto, place), len(points) - 1)]

    at = [(upto[-1] - 1) * share for share in shares]
    return points[0], [_between(x, value_at(math.floor(x)), value_at(math.floor(x) + 1)) for x in at], upto[-1]


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float]) -> tuple[float | None, list[float | None], int]:
    """The smallest value, the linearly interpolated quantiles at ``shares``, and how many values there are.

    NULL is left out. Equals ``percentile``, which holds every different value at once. Without values
    all results are None and the count is 0. Columns with few different values, such as stars, are
    counted value by value. For others ``df`` is read twice for each pass, with about four passes for a
    trillion different values.
    """
    values = df.select(F.col(column).cast("double").alias("value")).where("value is not null")
    if 0 < values.agg(F.approx_count_distinct("value")).first()[0] <= FEW_VALUES:
        return _from_counts(values, shares)
    sketch = F.percentile_approx("value", [x for share in shares for x in _near(share)], ACCURACY)
    low, high, n, close = values.agg(F.min("value"), F.max("value"), F.count("*"), sketch).first()
    if not n:
        return None, [None] * len(shares), 0
    at = [(n - 1) * share for share in shares]
    left, found = {math.floor(x): (low, high, 0, n) for x in at}, {}
    near = {math.floor(x): sorted(set(close[3 * i : 3 * i + 3])) for i, x in enumerate(at)}
    while left:
        done, left = _narrowed(values, left, near)
        found |= done
        near = _neighbours(values, left) if left else {}
    quantiles = []
    for x in at:
        quantiles.append(_between(x, *found[math.floor(x)]))
    return low, quantiles, n
