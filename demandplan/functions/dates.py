"""Date expressions: week snapping, lenient parsing, calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted for week text, tried in this order.
WEEK_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy")

# A regular expression per layout, so that only the exact shape is tried
# (the parser alone would accept single-digit months and days).
_FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "yyyy/MM/dd": r"^\d{4}/\d{2}/\d{2}$",
    "dd-MM-yyyy": r"^\d{2}-\d{2}-\d{4}$",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monday(c: Column | str) -> Column:
    """The Monday of the ISO week holding a date."""
    return F.trunc(_col(c), "week")


def parse_date(c: Column | str, formats=WEEK_FORMATS) -> Column:
    """Text to date, trying each layout in order; NULL when none fits.

    Only real calendar dates parse (2024-02-30 gives NULL).
    """
    text = F.trim(_col(c))
    tries = []
    for fmt in formats:
        shape = _FORMAT_SHAPES.get(fmt)
        attempt = F.try_to_date(text, fmt)
        if shape:
            attempt = F.when(text.rlike(shape), attempt)
        tries.append(attempt)
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def add_weeks(c: Column | str, weeks: Column | int) -> Column:
    """Move a date later by whole weeks."""
    w = weeks if isinstance(weeks, Column) else F.lit(weeks)
    return F.date_add(_col(c), (w * 7).cast("int"))


def first_sunday_on_or_after(c: Column | str) -> Column:
    """The first Sunday on or after a date."""
    return F.next_day(F.date_sub(_col(c), 1), "Sun")


def week_sequence(start: Column, end: Column) -> Column:
    """Array of dates from start to end in steps of 7 days (empty if start > end)."""
    return F.when(start <= end,
                  F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>"))


def calendar_columns(week: Column | str) -> dict[str, Column]:
    """ISO week number, calendar month and quarter of a date."""
    w = _col(week)
    return {
        "week_number": F.weekofyear(w),
        "month": F.month(w),
        "quarter": F.quarter(w),
    }
