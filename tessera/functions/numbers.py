"""Number-text recognition and conversion.

Casts are ANSI (they fail on bad text), so rows are tested with these
patterns first and bad ones are quarantined before any cast runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal price text: optional sign, ASCII digits, optional '.' with digits.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer text, outer white space allowed.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# Number text, outer white space allowed: sign, digits, optional fraction
# and exponent.
NUMBER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"


def is_integer_text(c: Column) -> Column:
    """Integer text that fits a 32-bit integer; false for NULL."""
    fits = c.try_cast("int").isNotNull()
    return F.coalesce(c.rlike(INTEGER_TEXT_PATTERN) & fits, F.lit(False))


def is_number_text(c: Column) -> Column:
    """Number text; false for NULL."""
    return F.coalesce(c.rlike(NUMBER_TEXT_PATTERN), F.lit(False))


def is_blank_or_number(c: Column) -> Column:
    """NULL, '' or number text: the values a nullable float column accepts."""
    return c.isNull() | (c == F.lit("")) | is_number_text(c)


def to_int(c: Column) -> Column:
    """Integer text to int; outer white space is ignored by the cast."""
    return c.cast("int")


def blank_to_null_float(c: Column) -> Column:
    """'' becomes NULL; number text becomes a 4-byte float."""
    return F.nullif(c, F.lit("")).cast("float")
