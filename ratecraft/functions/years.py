"""Year expressions: rating year from epoch seconds, release year from a title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# First run of four ASCII digits anywhere in a title.
FIRST_YEAR_PATTERN = "[0-9]{4}"
# A closing '(yyyy)' at the end of a title, trailing blanks allowed.
SUFFIX_YEAR_PATTERN = r"\(([0-9]{4})\)[ \t]*\z"


def epoch_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of epoch seconds, independent of the session time zone."""
    days = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.year(F.date_from_unix_date(days))


def first_year(title: Column) -> Column:
    """The first four consecutive digits of the title as an integer, NULL if none."""
    return F.regexp_substr(title, F.lit(FIRST_YEAR_PATTERN)).try_cast("int")


def suffix_year(title: Column) -> Column:
    """The year of a final '(yyyy)', NULL if the title does not end that way."""
    text = F.regexp_extract(title, SUFFIX_YEAR_PATTERN, 1)
    return F.when(text != "", text.try_cast("int"))


def implausible_year(year: Column, low: int = 1900, high: int = 2018) -> Column:
    """True above ``high`` or below ``low``; NULL for a NULL year."""
    return (year > high) | (year < low)
