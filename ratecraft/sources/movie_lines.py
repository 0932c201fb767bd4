"""The raw movie catalog: ``movie_id::title (year)::Genre|Genre`` lines.

Titles hold quotes, colons and commas, so the lines are split with string
functions rather than a CSV reader: only the first two '::' separate fields
and the genres keep whatever follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.text import parse_long, split_fixed, strip_one_cr, trim_blanks


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per catalog line: line_no, movie_id (NULL if unreadable), title, genres."""
    id_text, title, genres = split_fixed(strip_one_cr(F.col("line")), 3)
    return lines.select(
        "line_no",
        parse_long(trim_blanks(id_text)).alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    )


def movie_catalog(parsed: DataFrame) -> DataFrame:
    """One row per readable movie id; the earliest line wins.

    ``min(struct(line_no, ...))`` keeps the earliest line with a partial
    aggregation, so an id repeated many times never gathers in one task.
    """
    first = F.min(F.struct("line_no", "title", "genres")).alias("first")
    return (
        parsed.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(first)
        .select("movie_id", "first.title", "first.genres", "first.line_no")
    )


def movie_line_quarantine(lines: DataFrame) -> DataFrame:
    """Catalog lines without a readable movie id, with the raw text as stored."""
    parsed = parse_movie_lines(lines).select("line_no", "movie_id")
    return lines.join(parsed.where(F.col("movie_id").isNull()), "line_no", "left_semi").select("line_no", "line")


def duplicate_movie_ids(parsed: DataFrame) -> DataFrame:
    """Movie ids found on two or more lines, with how many distinct titles they carry."""
    return (
        parsed.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("title").alias("n_titles"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(F.col("n_lines") >= 2)
    )
