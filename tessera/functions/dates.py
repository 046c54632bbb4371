"""Date and timestamp column expressions.

Timestamps are zone-less (``timestamp_ntz``).  Everything here reads fields
(year, month, day, time of day) or differences in microseconds, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def is_compact_date(c: Column) -> Column:
    """Eight ASCII digits that form a real calendar date ``YYYYMMDD`` (year 1 or later)."""
    return F.coalesce(
        c.rlike(COMPACT_DATE_PATTERN)
        & F.try_to_date(c, "yyyyMMdd").isNotNull()
        & (F.substring(c, 1, 4) != F.lit("0000")),
        F.lit(False),
    )


def compact_to_date(c: Column) -> Column:
    """``YYYYMMDD`` text to a date; ANSI mode fails on an invalid date."""
    return F.to_date(c, "yyyyMMdd")


def quarter_label(d: Column) -> Column:
    """'Q1'..'Q4' of a date."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_name(month: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def days_between_ts(start: Column, end: Column) -> Column:
    """Fractional days from start to end, as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def hours_between_ts(start: Column, end: Column) -> Column:
    """Fractional hours from start to end, as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def _month_day_time(ts: Column) -> Column:
    """Orderable (month, day, time of day to the microsecond) of a timestamp."""
    return F.struct(
        F.month(ts).alias("m"),
        F.dayofmonth(ts).alias("d"),
        F.hour(ts).alias("h"),
        F.minute(ts).alias("mi"),
        F.date_part(F.lit("SECOND"), ts).alias("s"),
    )


def completed_years(birth: Column, at: Column) -> Column:
    """Age in completed years at ``at``.

    Year difference, less one when ``at``'s month, day and time of day come
    before the birth's.  A 29 February birthday therefore completes on
    1 March in other years.  Negative for births after ``at``.
    """
    before = _month_day_time(at) < _month_day_time(birth)
    return (F.year(at) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def hour_start(ts: Column) -> Column:
    """The whole hour a timestamp falls in, as a zone-less timestamp."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
