"""Epoch-aligned, half-open time windows on integer millisecond columns.

Times reach to both ends of the 64-bit range. What would lie beyond an end is
taken to be at that end, so no row's time can end a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST, LAST = -(1 << 63), (1 << 63) - 1


def bigint(value: int) -> Column:
    return F.lit(value).cast("bigint")


def shifted(ts: Column, by: int) -> Column:
    """``ts + by``, at most the last and at least the first time there is."""
    if by < 0:
        return F.when(ts < bigint(FIRST - by), bigint(FIRST)).otherwise(ts + bigint(by))
    return F.when(ts > bigint(LAST - by), bigint(LAST)).otherwise(ts + bigint(by))


def difference(a: Column, b: Column) -> Column:
    """``a - b``, at most the greatest and at least the least 64-bit number."""
    end = F.when(a.isNotNull() & b.isNotNull(), F.when(a < b, bigint(FIRST)).otherwise(bigint(LAST)))
    return F.coalesce(F.try_subtract(a, b), end)


def window_start(ts: Column, size: int) -> Column:
    """Start of the tumbling window ``[start, start + size)`` holding ``ts``."""
    earliest = -(-FIRST // size * size)  # the first start there is; the window before it is cut off
    return F.when(ts < bigint(earliest), bigint(FIRST)).otherwise(ts - F.pmod(ts, bigint(size)))


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """Array of the starts of every window of ``size`` sliding by ``slide``
    that holds ``ts``; each start is a multiple of ``slide``."""
    last = window_start(ts, slide)
    first = shifted(window_start(shifted(ts, -size), slide), slide)
    return F.sequence(F.least(first, last), last, bigint(slide))


def next_boundary(ts: Column, step: int) -> Column:
    """The smallest multiple of ``step`` strictly above ``ts``."""
    return shifted(window_start(ts, step), step)


def utc_date(ts: Column) -> Column:
    """The UTC date of a time, NULL outside the years 1 to 9999."""
    day = 86_400_000
    number = (window_start(ts, day) / day).cast("int")
    return F.when(ts.between(-62_135_596_800_000, 253_402_300_799_999), F.date_from_unix_date(number))
