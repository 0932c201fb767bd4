"""Declared schemas of the input tables and a reader that applies them.

Inputs are always read with a declared schema: no inference, and a missing
or retyped column fails fast instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Typed rating log: epoch seconds, 0.5 to 5 stars.
RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT"
# Raw lines of delivered rating drop files.
RATING_LINES_SCHEMA = "source STRING, line_no BIGINT, line STRING"
# Raw lines of the movie catalog.
MOVIE_LINES_SCHEMA = "line_no BIGINT, line STRING"
# Curated release-year corrections.
YEAR_FIXES_SCHEMA = "movie_id BIGINT, release_year INT"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
    "year_fixes": YEAR_FIXES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
