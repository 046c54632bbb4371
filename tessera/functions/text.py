"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space,
# written as a Java regex character class (ASCII controls \t..\r, the
# separators \x1c-\x1f, space, NEL, NBSP and the Unicode space separators).
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lstrip_ws(c: Column | str) -> Column:
    """Remove leading white space, tabs and carriage returns included."""
    return F.regexp_replace(_col(c), "^" + WS_CLASS + "+", "")


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing white space."""
    return F.regexp_replace(_col(c), WS_CLASS + r"+\z", "")


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space on both sides (``trim`` would leave tabs)."""
    return F.regexp_replace(_col(c), "^" + WS_CLASS + "+|" + WS_CLASS + r"+\z", "")


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of white space by a single space."""
    return F.regexp_replace(_col(c), WS_CLASS + "+", " ")


def non_blank(c: Column | str) -> Column:
    """Neither NULL nor the empty string; white space counts as a value."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def split_list(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited list, keeping empty items (``'a;;b'`` has three)."""
    return F.split(_col(c), sep, -1)


def first_word(c: Column | str) -> Column:
    """Text before the first space."""
    return F.substring_index(_col(c), " ", 1)


def after_first_word(c: Column | str) -> Column:
    """Text after the first space (may itself contain spaces)."""
    c = _col(c)
    return F.substring(c, F.instr(c, " ") + 1, F.length(c))
