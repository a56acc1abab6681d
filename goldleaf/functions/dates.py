"""Date expressions: integer dates, completed months and years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value: Column | str | dt.date) -> Column:
    if isinstance(value, dt.date):
        return F.lit(value)
    return _col(value)


def parse_int_date(c: Column | str, lenient: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL, 0 and values whose decimal text is not eight characters long give
    NULL.  An eight-character value that is no calendar date raises, so a
    load with such a value fails; ``lenient=True`` gives NULL instead.
    """
    v = _col(c)
    # Eight characters of decimal text: eight digits, or a minus and seven.
    eight_chars = v.between(10_000_000, 99_999_999) | v.between(-9_999_999, -1_000_000)
    if lenient:
        parsed = F.try_to_date(v.cast("string"), "yyyyMMdd")
    else:
        # Arithmetic on the digits instead of text parsing; with ANSI mode
        # make_date raises for a day that does not exist.
        parsed = F.make_date(
            F.call_function("div", v, F.lit(10_000)).cast("int"),
            (F.call_function("div", v, F.lit(100)) % 100).cast("int"),
            (v % 100).cast("int"),
        )
    return F.when(eight_chars, parsed)


def completed_months(start: Column | str | dt.date, end: Column | str | dt.date) -> Column:
    """Whole months from ``start`` to ``end``.

    12 times the year difference plus the month difference, minus one when
    the end's day of month is smaller than the start's: 31 January to
    28 February is 0 months, and 15 March back to 1 January is -3.
    """
    a, b = _date(start), _date(end)
    short = F.when(F.dayofmonth(b) < F.dayofmonth(a), F.lit(1)).otherwise(F.lit(0))
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a)) - short


def completed_years(start: Column | str | dt.date, end: Column | str | dt.date) -> Column:
    """Whole years from ``start`` to ``end`` (completed months div 12)."""
    months = completed_months(start, end)
    return F.when(months >= 0, F.floor(months / 12)).otherwise(-F.floor(-months / 12)).cast("int")


def null_after(c: Column | str, as_of: dt.date) -> Column:
    """The date itself, or NULL when it lies after ``as_of``."""
    return F.when(_col(c) <= F.lit(as_of), _col(c))


def invalid_int_date(c: Column | str, low: int = 19000101, high: int = 20500101) -> Column:
    """True for an integer date that is not positive, not 8 digits or out of range."""
    v = _col(c)
    return (v <= 0) | (F.length(v.cast("string")) != 8) | (v > high) | (v < low)
