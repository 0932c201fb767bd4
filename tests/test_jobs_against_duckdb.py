"""Every job that has a DuckDB statement returns the same rows as that statement.

The statements recompute each answer from the raw tables with plain SQL
(full window sorts, long-form joins per penalty). Doubles are compared with
a relative tolerance because the engines sum in different orders.
"""

from __future__ import annotations

import pytest

from frames import diff, duckdb_views
from ratecraft.plans import queries
from ratecraft.plans.duckdb_sql import ORACLES


def test_approximate_distinct_counts_within_five_percent(spark, sf_medium):
    con = duckdb_views(sf_medium)
    exact = con.execute("SELECT count(DISTINCT user_id), count(DISTINCT movie_id) FROM ratings").fetchall()[0]
    got = queries.approx_distinct_users_movies(spark, sf_medium).first()
    assert abs(got.n_users - exact[0]) <= 0.05 * exact[0]
    assert abs(got.n_movies - exact[1]) <= 0.05 * exact[1]


def test_approximate_quartiles_within_rank_error(spark, sf_medium):
    from ratecraft.plans.duckdb_sql import PREPARED_RATINGS_SQL

    con = duckdb_views(sf_medium)
    ratings = sorted(
        r[0] for r in con.execute("WITH " + PREPARED_RATINGS_SQL + " SELECT rating FROM prepared WHERE rating IS NOT NULL").fetchall()
    )
    n = len(ratings)
    got = queries.approx_rating_quartiles(spark, sf_medium).first()
    assert got.n == n
    for q, value in ((0.25, got.q1), (0.5, got.q2), (0.75, got.q3)):
        lo = next(i for i, r in enumerate(ratings) if r == value)
        hi = max(i for i, r in enumerate(ratings) if r == value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
