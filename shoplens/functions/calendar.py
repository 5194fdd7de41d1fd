"""Time bounds and calendar buckets.

All times are wall-clock ``TIMESTAMP_NTZ`` values, so bounds are built by casting
strings (a bare date means midnight), never from zoned Python datetimes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at(moment: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; ``"2012-04-12"`` means 2012-04-12 00:00:00."""
    return F.lit(moment).cast("timestamp_ntz")


def in_range(ts: Column | str, start: str | None = None, end: str | None = None,
             start_inclusive: bool = False) -> Column:
    """``start < ts < end`` (or ``start <= ts`` when ``start_inclusive``).

    Upper bounds are always exclusive; either bound may be left out. A NULL time is
    never in range.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & ((ts >= at(start)) if start_inclusive else (ts > at(start)))
    if end is not None:
        cond = cond & (ts < at(end))
    return cond


def week_start(ts: Column | str) -> Column:
    """The Sunday on or before the date of ``ts``: weeks run Sunday to Saturday and
    are not split at the turn of a year."""
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(day, F.dayofweek(day) - 1)
