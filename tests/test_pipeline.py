"""The written-table pipeline: reruns reuse committed tables, stopped attempts are ignored, nothing is deleted."""

from __future__ import annotations

import os
import tempfile

from ratecraft.operators.effects import fit_effects
from ratecraft.operators.store import TableStore
from ratecraft.plans.analysis import RatingAnalysis


def attempts(root: str, name: str) -> list[str]:
    folder = os.path.join(root, name)
    return sorted(d for d in os.listdir(folder) if d.startswith("attempt-")) if os.path.isdir(folder) else []


def test_rerun_reuses_committed_tables(spark, sf_small):
    root = tempfile.mkdtemp(prefix="pipeline-")
    # A stopped run left an unfinished attempt of the split table behind.
    os.makedirs(os.path.join(root, "rating_split", "attempt-0-stopped"))
    first = RatingAnalysis(spark, sf_small, store_root=root)
    counts = {r.split: r["count"] for r in first.split().groupBy("split").count().collect()}
    model = first.model()
    assert set(counts) == {"train", "test", "validation"}
    written = {name: attempts(root, name) for name in ("prepared_ratings", "first_holdout", "rating_split", "movie_catalog")}
    assert "attempt-0-stopped" in written["rating_split"] and len(written["rating_split"]) == 2

    again = RatingAnalysis(spark, sf_small, store_root=root)
    assert {r.split: r["count"] for r in again.split().groupBy("split").count().collect()} == counts
    assert again.model().mu == model.mu
    for name, before in written.items():
        assert attempts(root, name) == before


def test_shared_tables_hold_no_more_than_the_jobs_need(spark, sf_small):
    analysis = RatingAnalysis(spark, sf_small, store_root=tempfile.mkdtemp(prefix="pipeline-"))
    analysis.split()
    for name in ("prepared_ratings", "first_holdout", "rating_split"):
        assert not {"title", "genres", "age"} & set(analysis.store.read(name).columns)
    assert [len(r.effect) for r in analysis.model_at(4.5)[0].user.limit(3).collect()] == [1, 1, 1]
    kept = []
    fit_effects(analysis.train(), [0.0, 4.5], materialize=lambda name, df: kept.append(name) or df)
    assert kept == ["movie_sums", "third"]  # no table with an effect per user and penalty


def test_store_builds_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert store.table("t", build).count() == 5
    assert store.table("t", build).count() == 5
    assert len(calls) == 1
