"""Release years of catalog movies: read from titles, then corrected.

All of this works on the catalog (one row per movie), never on the rating
rows; the ratings receive the finished years through one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.years import first_year, implausible_year, suffix_year


def extract_release_year(catalog: DataFrame) -> DataFrame:
    """Per movie: the first 4-digit run, the final '(yyyy)' and an implausibility flag."""
    year = first_year(F.col("title"))
    return catalog.select(
        "movie_id",
        "title",
        year.alias("year_first"),
        suffix_year(F.col("title")).alias("year_suffix"),
        implausible_year(year).alias("flagged"),
    )


def apply_year_fixes(catalog: DataFrame, fixes: DataFrame) -> DataFrame:
    """Catalog movies with the curated year where one exists.

    ``fixes`` is a small curated table keyed by movie_id; fixes naming ids
    outside the catalog add no rows. The planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    fix = fixes.select("movie_id", F.col("release_year").alias("fix_year"), F.lit(True).alias("fixed"))
    return (
        catalog.select("movie_id", first_year(F.col("title")).alias("title_year"))
        .join(fix, "movie_id", "left")
        .select(
            "movie_id",
            "title_year",
            F.coalesce("fix_year", "title_year").alias("release_year"),
            F.coalesce("fixed", F.lit(False)).alias("fixed"),
        )
    )


def movie_years(catalog: DataFrame, fixes: DataFrame) -> DataFrame:
    """Lookup of title, genres, title year and corrected release year by movie id.

    The full outer join keeps fixes for movies rated but missing from the
    catalog, so their ratings still receive the curated year.
    """
    movies = catalog.select("movie_id", "title", "genres", first_year(F.col("title")).alias("title_year"))
    fix = fixes.select("movie_id", F.col("release_year").alias("fix_year"))
    return movies.join(fix, "movie_id", "full").select(
        "movie_id",
        "title",
        "genres",
        "title_year",
        F.coalesce("fix_year", "title_year").alias("release_year"),
    )
