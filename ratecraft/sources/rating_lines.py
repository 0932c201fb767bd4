"""Raw rating drop lines: ``user_id::movie_id::rating::epoch``.

Lines are judged field by field: surrounding blanks are ignored, integers
must be base-10 and fit 64 bits, ratings use '.' for the fraction. A line is
valid only with exactly four readable fields. Values are not range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.text import FIELD_SEPARATOR, parse_decimal, parse_long, strip_one_cr, trim_blanks

TYPED_COLUMNS = ["user_id", "movie_id", "rating", "rated_epoch"]
KEY = ["source", "line_no"]


def _fields(line: Column) -> Column:
    return F.split(strip_one_cr(line), FIELD_SEPARATOR, -1)


def parse_rating_fields(lines: DataFrame) -> DataFrame:
    """Add the four typed fields and the field count to each line.

    A line with more than four fields gives NULL in all four.
    """
    parts = _fields(F.col("line"))
    n_fields = F.size(parts)

    def field(i: int) -> Column:
        return F.when(n_fields <= 4, trim_blanks(F.get(parts, i)))

    return lines.withColumns(
        {
            "n_fields": n_fields,
            "user_id": parse_long(field(0)),
            "movie_id": parse_long(field(1)),
            "rating": parse_decimal(field(2)),
            "rated_epoch": parse_long(field(3)),
        }
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """One typed row per input line, repeats included; unreadable fields are NULL."""
    return parse_rating_fields(lines).select("source", "line_no", *TYPED_COLUMNS)


def _reason() -> Column:
    """Short label for why a line does not load; NULL for a valid line."""
    line = strip_one_cr(F.col("line"))
    return (
        F.when(F.trim(line) == "", F.lit("empty line"))
        .when(F.col("n_fields") < 4, F.lit("fewer than four fields"))
        .when(F.col("n_fields") > 4, F.lit("more than four fields"))
        .when(F.col("user_id").isNull(), F.lit("unreadable user_id"))
        .when(F.col("movie_id").isNull(), F.lit("unreadable movie_id"))
        .when(F.col("rating").isNull(), F.lit("unreadable rating"))
        .when(F.col("rated_epoch").isNull(), F.lit("unreadable rated_epoch"))
    )


def judge_rating_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (source, line_no) once, typed, with ``reason`` NULL when valid.

    Rows equal in (source, line_no) are copies of one line, so a drop delivered
    twice is judged once. The dedup is a hash aggregate with a map-side
    combine, so a file delivered many times does not gather in one task.
    """
    distinct_lines = lines.dropDuplicates(KEY)
    return parse_rating_fields(distinct_lines).withColumn("reason", _reason())


def valid_rating_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(*KEY, *TYPED_COLUMNS)


def quarantined_lines(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")


def delivery_date(source: Column) -> Column:
    """The delivery date folder of a drop file path ``drops/<date>/<file>``, NULL if absent."""
    text = F.regexp_extract(source, r"(^|/)drops/([^/]+)/", 2)
    return F.when(text != "", text)
