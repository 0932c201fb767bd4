"""Text field handling for '::'-separated raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"
# A base-10 integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number whose fraction, if any, follows a '.'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_one_cr(line: Column) -> Column:
    """Drop a single carriage return at the very end of the text."""
    return F.regexp_replace(line, r"\r\z", "")


def trim_blanks(text: Column) -> Column:
    """Remove spaces and tabs around a field."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def split_fixed(line: Column, n: int) -> list[Column]:
    """Split at the first n-1 separators; the last part keeps the rest, missing parts are ''."""
    parts = F.split(line, FIELD_SEPARATOR, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def parse_long(text: Column) -> Column:
    """Base-10 integer that fits 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Decimal number with an optional '.' fraction, else NULL ('3,5' is unreadable)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(x: Column) -> Column:
    """NaN is treated as a missing value."""
    return F.when(~F.isnan(x), x)
