"""From the rating log and the catalog to prepared rating rows.

Prepared rows carry user_id, movie_id, rating, title, genres, year_rated,
release_year, age (years from release to the as-of year 2020) and rating_lag (years
from release to rating). Per-movie work (title years, corrections) happens
on the catalog before a single join, not on every rating row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.text import nan_to_null
from ratecraft.functions.years import epoch_year, implausible_year

AGE_REFERENCE_YEAR = 2020

PREPARED_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "title",
    "genres",
    "year_rated",
    "release_year",
    "age",
    "rating_lag",
]


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """The rating log with NaN ratings as NULL."""
    return ratings.withColumn("rating", nan_to_null(F.col("rating")))


def enrich_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating row with its movie's title and genres (NULL for unknown movies)."""
    movies = catalog.select("movie_id", "title", "genres")
    return clean_ratings(ratings).join(movies, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_epoch", "title", "genres"
    )


def rating_year(ratings: DataFrame) -> DataFrame:
    """The UTC calendar year of each rating."""
    return ratings.select("user_id", "movie_id", "rated_epoch", epoch_year(F.col("rated_epoch")).alias("year_rated"))


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """The columns of prepared rows that don't follow from the movie."""
    return clean_ratings(ratings).select("user_id", "movie_id", "rating", epoch_year(F.col("rated_epoch")).alias("year_rated"))


def with_movie_columns(rows: DataFrame, years: DataFrame, also: Sequence[str] = (), as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Prepared rows from dated ratings, and the columns ``also`` of either side.

    ``years`` has one row for each catalog movie, however many ratings there are, so it is sent to all tasks.
    """
    return rows.join(F.broadcast(years), "movie_id", "left").select(
        "user_id",
        "movie_id",
        "rating",
        "title",
        "genres",
        "year_rated",
        "release_year",
        (F.lit(as_of_year) - F.col("release_year")).alias("age"),
        (F.col("year_rated") - F.col("release_year")).alias("rating_lag"),
        *also,
    )


def prepare_with_title_year(ratings: DataFrame, years: DataFrame, as_of_year: int = AGE_REFERENCE_YEAR) -> DataFrame:
    """Prepared rows plus ``title_year``, the uncorrected year (kept for the audit)."""
    return with_movie_columns(dated_ratings(ratings), years, ["title_year"], as_of_year)


def release_year_audit(ratings: DataFrame, years: DataFrame) -> DataFrame:
    """Rated movies with an implausible year, before ('title_year') and after the fixes.

    Ratings are counted per movie first, so the audit joins one row per
    movie instead of grouping every rating row by title.
    """
    per_movie = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count("*").alias("n"))
    movies = per_movie.join(years, "movie_id", "left")
    before = movies.select(
        F.lit("before").alias("stage"), "movie_id", "title", F.col("title_year").alias("release_year"), "n"
    )
    after = movies.select(F.lit("after").alias("stage"), "movie_id", "title", "release_year", "n")
    return before.unionByName(after).where(implausible_year(F.col("release_year")))
