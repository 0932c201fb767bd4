"""Profiling aggregates over rating rows: counts, distinct keys, group means, gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def distinct_count(col: str) -> Column:
    """Exact number of distinct values, NULL counted as one value."""
    return F.count_distinct(F.struct(F.col(col)))


def missing_any(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any of the columns is NULL (or NaN for floating columns)."""
    columns = list(columns or df.columns)
    cond = F.lit(False)
    for c in columns:
        t = df.schema[c].dataType
        miss = F.col(c).isNull()
        if isinstance(t, (DoubleType, FloatType)):
            miss = miss | F.isnan(F.col(c))
        cond = cond | miss
    return cond


def incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a missing value in any of the columns."""
    return df.where(missing_any(df, columns))


def mean_by_key(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """key, mean_rating, n; a NULL key is its own group."""
    return df.groupBy(key).agg(F.avg(value).alias("mean_rating"), F.count("*").alias("n"))


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n"))


def movie_cells(rows: DataFrame) -> DataFrame:
    """movie_id, age, n and total: how many ratings each movie got at each age, and their sum."""
    return rows.groupBy("movie_id", "age").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))


def movie_stats(cells: DataFrame) -> DataFrame:
    """movie_id, n and movie_mean: row count and mean rating of each movie, from ``movie_cells``."""
    return cells.groupBy("movie_id").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("n")).alias("movie_mean")
    )


def gated_group_means(df: DataFrame, key: str, min_groups: int, value: str = "rating") -> DataFrame:
    """Group means, returned only when the result holds at least ``min_groups`` groups.

    The threshold tests the size of the result, not each group. The group
    count is a scalar computed first; the result itself stays distributed.
    """
    means = df.groupBy(key).agg(F.avg(value).alias("mean_rating"), F.count("*").alias("n"))
    n_groups = means.count()
    return means if n_groups >= min_groups else means.where(F.lit(False))


def group_means_min_rows(df: DataFrame, key: str, min_rows: int, value: str = "rating") -> DataFrame:
    """Group means of the groups holding at least ``min_rows`` rows."""
    means = df.groupBy(key).agg(F.avg(value).alias("mean_rating"), F.count("*").alias("n"))
    return means.where(F.col("n") >= min_rows)


def repeated_pairs(ratings: DataFrame, keys: Sequence[str] = ("user_id", "movie_id")) -> DataFrame:
    """Key pairs found on two or more rows, with distinct rows, values and the time span.

    Rows are first collapsed to distinct whole rows with their copy count,
    so a pair repeated a million times aggregates as one entry.
    """
    keys = list(keys)
    rows = ratings.groupBy(*ratings.columns).agg(F.count("*").alias("_copies"))
    return (
        rows.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rated_epoch").alias("first_epoch"),
            F.max("rated_epoch").alias("last_epoch"),
        )
        .where(F.col("n_rows") >= 2)
    )


def orphan_keys(rows: DataFrame, catalog: DataFrame, key: str = "movie_id") -> DataFrame:
    """Keys of ``rows`` that are NULL or absent from ``catalog``, with their row counts."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n_rows"))
    known = catalog.select(key)
    return counts.join(known, key, "left_anti")


def rating_scale_audit(rows: DataFrame, rating: str = "rating", year: str = "year_rated", half_star_from: int = 2003) -> DataFrame:
    """Per rating year: rows, missing, zero, half-star and off-scale ratings.

    The rating scale is 0.5 to 5 stars, in whole stars before ``half_star_from``
    and in half stars from then on; ``n_early_half_star`` counts half stars
    dated before that year, which point at bad times or bad values.
    """
    r = F.col(rating)
    on_scale = (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))
    half = on_scale & ((r * 2) % 2 == 1)
    return rows.groupBy(year).agg(
        F.count("*").alias("n_rows"),
        F.count_if(r.isNull()).alias("n_missing"),
        F.count_if(r == 0).alias("n_zero"),
        F.count_if(half).alias("n_half_star"),
        F.count_if(r.isNotNull() & ~on_scale).alias("n_off_scale"),
        F.count_if(half & (F.col(year) < half_star_from)).alias("n_early_half_star"),
    )


def key_concentration(rows: DataFrame, keys: dict[str, str], tops: tuple[int, ...] = (1, 10, 100)) -> DataFrame:
    """Share of rows held by the k most frequent keys, per key column.

    Per dimension and k: n_rows held by the top k keys (ties broken by key
    value), their share of all rows and the number of distinct keys (NULL is
    a key). Keys are counted once per dimension (a map-side combined
    aggregate, checkpointed); the largest k is one distributed take-ordered
    that moves at most k rows per partition, and the smaller k reuse it.
    This is the measurement behind choosing broadcast thresholds and salting.
    """
    out = None
    k_max = max(tops)
    for dimension, col in keys.items():
        counts = rows.groupBy(col).agg(F.count("*").alias("n")).checkpoint()
        stats = counts.agg(F.count("*").alias("n_keys"), F.sum("n").alias("total")).first()
        order = [F.desc("n"), F.col(col).asc_nulls_first()]
        top = counts.orderBy(*order).limit(k_max)
        ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
        for k in tops:
            part = ranked.where(F.col("_rank") <= k).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")).select(
                F.lit(dimension).alias("dimension"),
                F.lit(k).alias("top_k"),
                "n_rows",
                F.try_divide(F.col("n_rows").cast("double"), F.lit(float(stats["total"] or 0))).alias("share"),
                F.lit(stats["n_keys"]).cast("bigint").alias("n_keys"),
            )
            out = part if out is None else out.unionByName(part)
    return out
