"""Small cases for profiles, gates and the penalty choice."""

from __future__ import annotations

from ratecraft.operators.profile import (
    distinct_count,
    gated_group_means,
    group_means_min_rows,
    incomplete_rows,
    repeated_pairs,
)
from ratecraft.plans.queries import pick_best_lambda


def test_distinct_count_treats_null_as_a_value(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "movie_id BIGINT")
    assert df.agg(distinct_count("movie_id").alias("n")).first().n == 2


def test_gate_counts_result_rows_not_ratings(spark):
    rows = [(u, 3.0 + u) for u in (1, 2, 3) for _ in range(200)]
    df = spark.createDataFrame(rows, "user_id BIGINT, rating DOUBLE")
    assert gated_group_means(df, "user_id", 100).count() == 0
    kept = {r.user_id: (r.mean_rating, r.n) for r in group_means_min_rows(df, "user_id", 100).collect()}
    assert kept == {1: (4.0, 200), 2: (5.0, 200), 3: (6.0, 200)}


def test_best_penalty_ignores_null_and_breaks_ties_low(spark):
    sweep = spark.createDataFrame([(0.0, None), (1.0, 1.0), (2.0, 1.0)], "lambda DOUBLE, rmse DOUBLE")
    best = pick_best_lambda(sweep).collect()
    assert len(best) == 1 and best[0]["lambda"] == 1.0 and "1.0" in best[0].message


def test_incomplete_rows_include_nan(spark):
    df = spark.createDataFrame([(1, 2.0), (2, float("nan")), (None, 1.0), (3, None)], "user_id BIGINT, rating DOUBLE")
    assert sorted(str(r.user_id) for r in incomplete_rows(df).collect()) == ["2", "3", "None"]


def test_repeated_pairs_count_rows_copies_and_values(spark):
    df = spark.createDataFrame(
        [(1, 5, 4.0, 10), (1, 5, 4.0, 10), (1, 5, 3.0, 20), (2, None, None, None), (2, None, None, 7), (3, 1, 1.0, 1)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    )
    got = {(r.user_id, r.movie_id): tuple(r)[2:] for r in repeated_pairs(df).collect()}
    assert got == {(1, 5): (3, 2, 2, 10, 20), (2, None): (2, 2, 0, 7, 7)}


def test_key_concentration_top_shares(spark):
    from ratecraft.operators.profile import key_concentration

    rows = [(1, 10)] * 6 + [(2, 10)] * 3 + [(3, None)]
    df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT")
    got = {(r.dimension, r.top_k): (r.n_rows, r.share, r.n_keys) for r in key_concentration(df, {"user": "user_id", "movie": "movie_id"}, (1, 2, 5)).collect()}
    assert got[("user", 1)] == (6, 0.6, 3) and got[("user", 2)] == (9, 0.9, 3) and got[("user", 5)] == (10, 1.0, 3)
    assert got[("movie", 1)] == (9, 0.9, 2) and got[("movie", 5)] == (10, 1.0, 2)
