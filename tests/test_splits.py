"""Stratified holdouts: exact sizes, independence from partitioning, hot groups of copies."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from frames import below_exchange
from pyspark.sql import functions as F

from ratecraft.operators.quantiles import exact_quantiles
from ratecraft.operators.splits import cold_start_repair, strata_cuts, stratified_holdout
from ratecraft.plans.analysis import unknown_validation_keys

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, year_rated INT"


def brute_force(rows, seed, p):
    """Direct definition: quartile strata, order by md5 text then keys, first ceil(n*p) held."""
    ratings = [r[2] for r in rows]
    q0 = min(ratings)
    q = list(np.percentile(ratings, [25, 50, 75]))
    cuts = [q0, *q]

    def stratum(x):
        return sum(1 for k in range(1, 4) if x > cuts[k] and cuts[k] > cuts[k - 1])

    def key(r):
        parts = [str(seed)] + [str(v) for v in (r[0], r[1]) if v is not None]
        return (hashlib.md5(":".join(parts).encode()).hexdigest(), *[(v is not None, v or 0) for v in (r[0], r[1], r[2], r[3])])

    by = {}
    for r in rows:
        by.setdefault(stratum(r[2]), []).append(r)
    out = []
    frac = Fraction(str(p))
    for s, members in by.items():
        members.sort(key=key)
        take = math.ceil(len(members) * frac)
        out += [(*r, s, i < take) for i, r in enumerate(members)]
    return sorted(out, key=lambda t: tuple((v is not None, v or 0) for v in t))


def run(spark, rows, seed, p, partitions=None, bits=None):
    df = spark.createDataFrame(rows, SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    got = stratified_holdout(df, seed, p, bucket_bits=bits).collect()
    return sorted((tuple(r) for r in got), key=lambda t: tuple((v is not None, v or 0) for v in t))


def sample_rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((rnd.randint(1, 60), rnd.choice([None] + list(range(1, 40))), rnd.choice([0.5 * k for k in range(1, 11)]), 2000))
    rows += [rows[3]] * 5
    return rows


def test_matches_direct_definition(spark):
    rows = sample_rows(600)
    assert run(spark, rows, 1, 0.1) == brute_force(rows, 1, 0.1)
    assert run(spark, rows, 2, "0.2", bits=4) == brute_force(rows, 2, 0.2)


def test_same_rows_under_any_partitioning(spark):
    rows = sample_rows(400, seed=3)
    a = run(spark, rows, 1, 0.1, partitions=1)
    b = run(spark, rows, 1, 0.1, partitions=7)
    assert a == b


def test_exact_quota_per_stratum(spark):
    rows = sample_rows(777, seed=11)
    got = run(spark, rows, 5, 0.07)
    by = {}
    for r in got:
        by.setdefault(r[4], []).append(r[5])
    for flags in by.values():
        assert sum(flags) == math.ceil(len(flags) * Fraction("0.07"))


def test_boundary_inside_a_hot_group_of_copies(spark):
    # One (user, movie) pair repeated many times lands in one hash bucket; the quota ends inside it.
    hot = [(1, 1, 3.0, 2001)] * 300
    rows = hot + [(u, 2, 3.0, 2001) for u in range(2, 30)]
    got = run(spark, rows, 1, 0.5, bits=4)
    assert got == brute_force(rows, 1, 0.5)
    held_hot = sum(1 for r in got if r[:4] == (1, 1, 3.0, 2001) and r[5])
    assert 0 < held_hot <= 300


def test_rows_are_labelled_in_one_pass(spark):
    rows = [(user, 1, 0.5 * (user % 10 + 1), 2000) for user in range(300)]
    held = stratified_holdout(spark.createDataFrame(rows, SCHEMA), 1, 0.1)
    assert "Union" not in held._jdf.queryExecution().optimizedPlan().toString()
    assert run(spark, rows, 1, 0.1) == brute_force(rows, 1, 0.1)


def test_quota_ends_between_ratings_of_one_user_and_movie(spark):
    rows = [(1, 1, 3.0, year) for year in range(1990, 2010)] + [(1, 1, 3.0, 1995)] * 3
    assert run(spark, rows, 1, 0.3) == brute_force(rows, 1, 0.3)


def test_cold_start_repair_one_pass_with_null_keys(spark):
    df = spark.createDataFrame(
        [
            (1, 10, True), (1, 20, False), (2, 10, False),
            (3, 10, True),  # user 3 unseen among kept rows
            (2, 30, True),  # movie 30 unseen
            (2, None, True), (1, None, False),  # NULL movie matches NULL
        ],
        "user_id BIGINT, movie_id BIGINT, held_out BOOLEAN",
    )
    out = {(r.user_id, r.movie_id): (r.held_out, r.repaired) for r in cold_start_repair(df).collect()}
    assert out[(1, 10)] == (True, False)
    assert out[(3, 10)] == (False, True)
    assert out[(2, 30)] == (False, True)
    assert out[(2, None)] == (True, False)
    assert out[(1, 20)] == (False, False)


def test_cuts_are_linear_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8]], "rating DOUBLE")
    cuts = strata_cuts(df)
    assert (cuts.q0, cuts.q1, cuts.q2, cuts.q3, cuts.n) == (1.0, 2.75, 4.5, 6.25, 8)
    strata = [r.s for r in df.select(cuts.stratum(F.col("rating")).alias("s")).orderBy("rating").collect()]
    assert strata == [0, 0, 1, 1, 2, 2, 3, 3]


def test_property_random_frames(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.integers(1, 8),
        st.one_of(st.none(), st.integers(1, 6)),
        st.sampled_from([0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 5.0]),
        st.one_of(st.none(), st.integers(1999, 2001)),
    )

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=60), st.integers(1, 5), st.sampled_from(["0.1", "0.25", "0.5", "1"]), st.integers(1, 5))
    def check(rows, seed, p, partitions):
        assert run(spark, rows, seed, p, partitions=partitions, bits=4) == brute_force(rows, seed, p)

    check()


@pytest.mark.parametrize("values", [
    [7.0], [1.0, 2.0], [3.0] * 50, [0.5 * (k % 10) for k in range(997)],
    [((k * 7919) % 20011) ** 1.5 for k in range(20011)],  # a different value on every row
    [2.0] * 3000 + [float(k) for k in range(4000)] + [-1e12, 1e12],
], ids=["one", "two", "equal", "stars", "continuous", "common value"])
def test_quantiles_by_narrowing_are_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x DOUBLE")
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    lowest, got, n = exact_quantiles(df, "x", shares)
    assert (lowest, n) == (min(values), len(values))
    assert got == pytest.approx(np.percentile(values, [100 * s for s in shares]).tolist(), rel=1e-12)


def test_quantiles_without_values(spark):
    df = spark.createDataFrame([(None,)], "x DOUBLE")
    assert exact_quantiles(df, "x", [0.5]) == (None, [None], 0)


def test_holdout_of_a_continuous_target(spark):
    rows = [(k, 1, ((k * 7919) % 3001) / 7, 2000) for k in range(3001)]
    assert run(spark, rows, 1, "0.1") == brute_force(rows, 1, "0.1")


def test_tasks_that_read_rows_hold_no_users(spark):
    columns = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, held_out BOOLEAN, split STRING"
    rows = spark.createDataFrame([(1, 1, 3.0, False, "train"), (1, 2, 4.0, True, "validation"), (2, 1, 5.0, True, "validation")], columns)
    for df in (cold_start_repair(rows), unknown_validation_keys(rows)):
        assert "Aggregate(keys=[user_id#" not in below_exchange(df, "user_id")
    assert [(r.user_id, r.movie_id) for r in unknown_validation_keys(rows).orderBy("movie_id").collect()] == [(2, 1), (1, 2)]
