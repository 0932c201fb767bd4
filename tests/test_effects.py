"""Effect fitting and scoring on a model small enough to check by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.effects import effects_long, fit_effects, placed_by_user, single_effect_table

ROWS = "split STRING, user_id BIGINT, movie_id BIGINT, age INT, rating DOUBLE"
DATA = [
    ("train", 1, 10, 30, 5.0),
    ("train", 1, 20, 40, 3.0),
    ("train", 2, 10, 30, 4.0),
    ("train", 2, 30, 30, 1.0),
    ("train", 3, 20, 40, 2.0),
    ("test", 3, 10, 30, 4.0),
    ("test", 2, 20, 40, 2.0),
    ("test", 1, 99, 30, 5.0),
]


@pytest.fixture(scope="module")
def frames(spark):
    df = spark.createDataFrame(DATA, ROWS)
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")


def effects(model, factor, k):
    return {r[0]: r.effect for r in single_effect_table(model, factor, k).collect()}


def test_hand_computed_effects(frames):
    train, _ = frames
    model = fit_effects(train, [0.0, 1.0])
    assert model.mu == 3.0
    m0, m1 = effects(model, "movie", 0), effects(model, "movie", 1)
    assert m0 == pytest.approx({10: 1.5, 20: -0.5, 30: -2.0})
    assert m1 == pytest.approx({10: 1.0, 20: -1 / 3, 30: -1.0})
    assert effects(model, "user", 0) == pytest.approx({1: 0.5, 2: -0.25, 3: -0.5})
    assert effects(model, "user", 1) == pytest.approx({1: 4 / 9, 2: -1 / 3, 3: -1 / 3})
    assert effects(model, "age", 0) == pytest.approx({30: 0.0, 40: 0.0}, abs=1e-12)
    assert effects(model, "age", 1) == pytest.approx({30: 1 / 18, 40: -4 / 27})


def test_zero_penalty_gives_plain_means_and_shrinkage_grows(frames):
    train, _ = frames
    model = fit_effects(train, [0.0, 2.0, 8.0])
    means = {r.movie_id: r.m - 3.0 for r in train.groupBy("movie_id").agg(F.avg("rating").alias("m")).collect()}
    assert effects(model, "movie", 0) == pytest.approx(means)
    for m in means:
        sizes = [abs(effects(model, "movie", k)[m]) for k in range(3)]
        assert sizes[0] >= sizes[1] >= sizes[2]


def test_null_keys_form_their_own_group(spark):
    train = spark.createDataFrame(
        [(1, None, 30, 4.0), (2, None, 30, 2.0), (1, 5, None, 3.0), (2, 5, None, 5.0)],
        "user_id BIGINT, movie_id BIGINT, age INT, rating DOUBLE",
    )
    model = fit_effects(train, [0.0])
    movies = effects(model, "movie", 0)
    assert movies[None] == pytest.approx(-0.5) and movies[5] == pytest.approx(0.5)
    ages = effects(model, "age", 0)
    assert set(ages) == {30, None}


def test_long_form_has_mean_row_per_penalty(frames):
    train, _ = frames
    model = fit_effects(train, [0.0, 1.0])
    rows = effects_long(model).collect()
    means = [r for r in rows if r.factor == "mean"]
    assert [(r["lambda"], r.effect, r.n) for r in sorted(means, key=lambda r: r["lambda"])] == [(0.0, 3.0, 5), (1.0, 3.0, 5)]
    assert len(rows) == 2 * (1 + 3 + 3 + 2)


def test_skewed_keys_match_direct_computation(spark):
    import pandas as pd

    rows = []
    rows += [(1, 100, 30, 4.0)] * 300  # one group of copies holds a third of the rows
    rows += [(2, m, 20 + m % 5, float(1 + m % 5)) for m in range(300)]  # one user rates many movies
    rows += [(u, 7, 25, float(1 + u % 5)) for u in range(3, 303)]  # one movie rated by many users
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, age INT, rating DOUBLE").repartition(5)
    lam = 2.0
    model = fit_effects(df, [0.0, lam])
    pdf = pd.DataFrame(rows, columns=["user_id", "movie_id", "age", "rating"])
    mu = pdf.rating.mean()
    g = pdf.assign(r=pdf.rating - mu).groupby("movie_id").r
    bm = (g.sum() / (g.count() + lam)).rename("bm")
    pdf = pdf.join(bm, on="movie_id")
    g = pdf.assign(r=pdf.rating - mu - pdf.bm).groupby("user_id").r
    bu = (g.sum() / (g.count() + lam)).rename("bu")
    pdf = pdf.join(bu, on="user_id")
    g = pdf.assign(r=pdf.rating - mu - pdf.bm - pdf.bu).groupby("age").r
    ba = g.sum() / (g.count() + lam)
    assert model.mu == pytest.approx(mu)
    for factor, expected in (("movie", bm), ("user", bu), ("age", ba)):
        got = effects(model, factor, 1)
        assert got == pytest.approx(expected.to_dict(), abs=1e-12)


def test_tasks_by_user_grow_in_number_not_in_size(spark):
    rows = spark.range(10).withColumnRenamed("id", "user_id")
    few, many = (placed_by_user(rows, "user_id", n).rdd.getNumPartitions() for n in (10, 1_000_000_000))
    assert few == spark.sparkContext.defaultParallelism and many == 2000
