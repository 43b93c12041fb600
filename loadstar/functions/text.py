"""Integer text parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, matched against the whole text.
# \A and \z are used instead of ^ and $ because $ also matches before a final
# carriage return or line feed.
SIGNED_INT_PATTERN = r"\A[+-]?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def strip_space(col: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"\A\s+|\s+\z", "")


def parse_int_text(col: Column, dtype: str = "bigint", trim: bool = True) -> Column:
    """Parse ``[+-]digits`` text into an integer; NULL when malformed or out of range."""
    text = strip_space(col) if trim else col
    return F.when(text.rlike(SIGNED_INT_PATTERN), text.try_cast(dtype))


def int_text(col: Column) -> Column:
    """Render an integer as canonical decimal text: no '+', no leading zeros."""
    return col.cast("string")
