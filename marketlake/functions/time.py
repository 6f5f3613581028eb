"""Time expressions on zone-less (wall-clock) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` as decimal(38,0); NULL if either is NULL.

    Subtracting zone-less timestamps gives a day-to-second interval, which is
    wall-clock exact: a calendar day is always 86,400 seconds.
    """
    seconds = (_col(end) - _col(start)).cast("decimal(38,6)")
    return (seconds * 1_000_000).cast("decimal(38,0)")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` as a double.

    Whole microseconds (exact as a double below 2^53) divided once by the
    microseconds in a day, so the result is the correctly rounded quotient.
    """
    return elapsed_micros(start, end).cast("double") / 86_400_000_000.0


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
