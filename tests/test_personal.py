"""Joint effects, current ratings, recommendations, similar movies and taste, on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from ratecraft.operators.store import TableStore
from ratecraft.sources.current import CurrentRatings


@pytest.fixture
def keep(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    return lambda name, df: store.table(name, lambda: df)


def least_squares(rows: list[tuple], lam: float) -> dict[tuple, float]:
    """The same effects from one system of equations over all keys."""
    keys = sorted({(f, r[i]) for r in rows for i, f in enumerate(("user", "movie", "age"))}, key=str)
    mu = np.mean([r[3] for r in rows])
    design = np.zeros((len(rows) + len(keys), len(keys)))
    for j, row in enumerate(rows):
        for i, f in enumerate(("user", "movie", "age")):
            design[j, keys.index((f, row[i]))] = 1
    design[len(rows) :] = np.sqrt(lam) * np.eye(len(keys))
    target = np.append([r[3] - mu for r in rows], np.zeros(len(keys)))
    return {("mean", None): mu, **dict(zip(keys, np.linalg.lstsq(design, target, rcond=None)[0]))}


def test_merging_deliveries_again_changes_nothing(spark, tmp_path):
    rating = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
    log = spark.createDataFrame(
        [(1, 1, 3.0, 50), (1, 1, 4.0, 50), (1, 2, 2.0, None), (2, 1, float("nan"), 9), (2, None, 3.0, 9), (2, 1, None, 9), (3, 3, 1.0, 5)], rating
    )
    day1 = [("drops/a/1.dat", 1, 1, 1, 1.0, 60_000_000_000_0), ("drops/a/1.dat", 2, 1, 2, 5.0, -3), ("odd", 1, 4, 4, 0.0, 7)]
    day2 = [("drops/b/1.dat", 1, 3, 3, 2.0, 5), ("drops/a/2.dat", 1, 3, 3, 4.0, 4)]
    lines = "source string, line_no bigint, " + rating

    def merged(order: list[list[tuple]], name: str) -> tuple[CurrentRatings, list[tuple]]:
        current = CurrentRatings(spark, f"{tmp_path}/{name}")
        current.start(log)
        for rows in order:
            assert current.merge(spark.createDataFrame(rows, lines))
        return current, sorted(tuple(r) for r in current.read().collect())

    current, once = merged([day1, day2], "one")
    assert once == [(1, 1, 1.0, 600_000_000, 3), (1, 2, 5.0, -3, 2), (3, 3, 2.0, 5, 3), (4, 4, 0.0, 7, 1)]
    versions = current.versions()
    assert not current.merge(spark.createDataFrame(day1 + day2, lines))
    current.start(log)
    assert current.versions() == versions
    assert merged([day2, day1], "two")[1] == once and merged([day1 + day2], "three")[1] == once
