"""Rebuild validity ranges of versioned records."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def rebuilt_end(key: str, start: Column, *order: str) -> Column:
    """End of validity derived from the next version's start.

    The versions of one ``key`` follow each other by ``order``.  Each ends the
    day before the next one starts, and the last is open, so a key has exactly
    one open version; of two that share a start, the first ends the day before
    it.  The source's own end date is ignored.
    """
    return F.date_sub(F.lead(start).over(Window.partitionBy(key).orderBy(*order)), 1)
