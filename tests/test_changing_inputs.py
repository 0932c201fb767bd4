"""Jobs over folders whose files change, that live on other filesystems, or with unusual parameters."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.years import suffix_year
from ratecraft.operators.effects import effects_long, fit_effects
from ratecraft.plans import queries

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture
def folder(sf_small, tmp_path):
    copy = tmp_path / "tables"
    copy.mkdir()
    for name in ("movie_lines", "year_fixes"):
        shutil.copy(f"{sf_small}/{name}.parquet", copy)
    return str(copy)


def test_added_ratings_are_seen_in_the_same_session(spark, sf_small, folder):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet").where("user_id is not null")
    ratings.limit(300).write.parquet(f"{folder}/ratings.parquet")
    assert queries.prepare_ratings(spark, folder).count() == 300
    ratings.limit(50).write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert queries.prepare_ratings(spark, folder).count() == 350


def test_later_deliveries_join_the_same_log(spark, tmp_path):
    # Two made-up deliveries; the second repeats the first one's file.
    def deliver(rows):
        spark.createDataFrame(rows, "source string, line_no bigint, line string").write.mode("overwrite").parquet(f"{tmp_path}/rating_lines.parquet")
        return sorted(r.source for r in queries.ingest_rating_lines(spark, str(tmp_path)).collect())

    first = [("drops/2008-07-01/ratings-a-1.dat", 1, "1::2::3::1221004800")]
    second = [("drops/2008-07-02/ratings-a-1.dat", 1, "1::3::4::1221004801")]
    assert deliver(first) == [first[0][0]]
    assert deliver(first + second) == [first[0][0], second[0][0]]
    assert deliver(second) == [first[0][0], second[0][0]]


def test_long_penalty_grids_equal_separate_fits(spark):
    rows = [(u, m, float((u * m) % 5 + 1), (u + m) % 7) for u in range(1, 12) for m in range(1, 9)] + [(None, 3, 2.0, None)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, age bigint")
    grid = [i / 10 for i in range(101)]
    model = fit_effects(train, grid)
    for k in (0, 47, 48, 100):
        alone = fit_effects(train, [grid[k]])
        one, other = ({(r.factor, r.key): r.effect for r in effects_long(m, i).collect()} for m, i in ((model, k), (alone, 0)))
        assert one.keys() == other.keys() and all(abs(one[x] - other[x]) < 1e-9 for x in one)


def test_release_year_must_end_the_title(spark):
    titles = ["A (1990)", "A (1990) \t", "A (1990)\n", "A (1990) ", "A (1990) b"]
    got = spark.createDataFrame([(t,) for t in titles], "t string").select(suffix_year(F.col("t")).alias("y")).collect()
    assert [r.y for r in got] == [1990, 1990, None, None, None]


def test_jobs_on_another_default_filesystem(sf_small, tmp_path):
    code = f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from ratecraft.plans import queries
        conf = {{
            "spark.hadoop.fs.defaultFS": "viewfs://t/",
            "spark.hadoop.fs.viewfs.mounttable.t.link./shared": "file://{tmp_path}",
            "spark.hadoop.fs.viewfs.mounttable.t.link./in": "file://{sf_small}",
            "spark.checkpoint.dir": "/shared/work", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4",
        }}
        spark = SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()
        for folder in ("/in", "viewfs://t/in"):
            n = [queries.ingest_rating_lines(spark, folder).count() for _ in range(2)]
            assert n[0] == n[1] > 0, n
        assert queries.ingest_movie_lines(spark, "/in").count() > 0
    """
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(code)], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
