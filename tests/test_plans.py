"""Physical plans of the main jobs: JVM-only expressions, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from ratecraft.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_reads_prune_partitions_and_columns(spark, sf_small):
    from ratecraft.plans.analysis import analysis_for

    a = analysis_for(spark, sf_small)
    df = a.train().select("user_id", "rating")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*split", text)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "title" not in read_schema and "genres" not in read_schema


def test_prepare_broadcasts_the_catalog_lookup(spark, sf_small):
    from ratecraft.operators.prepare import prepare_with_title_year
    from ratecraft.plans.analysis import analysis_for

    a = analysis_for(spark, sf_small)
    text = plan(prepare_with_title_year(a.table("ratings"), a.years()))
    assert "BroadcastHashJoin" in text
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*ratings\.parquet", text)
    assert scan and set(scan.group(1).split(",")) and "rated_epoch" in scan.group(1)


def test_movie_statistics_leave_ratings_in_place(spark, sf_small):
    text = plan(queries.movie_stats_per_rating(spark, sf_small))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_correlation_reads_no_rating_rows(spark, sf_small):
    files = queries.age_movie_mean_correlation(spark, sf_small).inputFiles()
    assert files and all("/movie_" in f for f in files)
