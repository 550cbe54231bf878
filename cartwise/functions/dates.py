"""Calendar expressions for trip dates.

Trip dates arrive as year-month-day text with or without zero padding
(``2004-03-07`` and ``2004-3-7``).  Anything else -- another layout, an
impossible day, surrounding blanks, an empty string -- is treated as no date.
All expressions here are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trip-date text: four-digit year, one- or two-digit month and day.
TRIP_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TRIP_DATE_FORMAT = "yyyy-M-d"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_date(text: str | Column) -> Column:
    """Date of a year-month-day text, or NULL when the text is not a real date."""
    t = _col(text)
    return F.when(t.rlike(TRIP_DATE_PATTERN), F.try_to_date(t, TRIP_DATE_FORMAT))


def year_month(date: str | Column) -> Column:
    """``YYYYMM`` integer month key of a date (NULL with the date)."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_index(date: str | Column) -> Column:
    """Months since year 0, so that month distances are plain differences."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d)


def quarter_index(date: str | Column) -> Column:
    """Calendar quarters since year 0 (``year * 4 + quarter - 1``), so quarter distances are differences."""
    d = _col(date)
    return (F.year(d) * 4 + F.quarter(d) - 1).cast("int")


def year_quarter(index: str | Column) -> Column:
    """``YYYYQ`` integer key of a quarter index (20043 is the third quarter of 2004)."""
    i = _col(index)
    return (F.floor(i / 4) * 10 + i % 4 + 1).cast("int")


def year_month_index(ym: str | Column) -> Column:
    """Month index of a ``YYYYMM`` key."""
    k = _col(ym)
    return F.floor(k / 100).cast("int") * 12 + (k % 100)


def period(date: str | Column, grain: str = "month") -> Column:
    """Reporting period of a date.

    ``month`` gives the month of the year (1 to 12, merging years);
    ``year_month`` gives the ``YYYYMM`` key.
    """
    if grain == "month":
        return F.month(_col(date)).cast("int")
    if grain == "year_month":
        return year_month(date)
    raise ValueError(f"grain must be 'month' or 'year_month', not {grain!r}")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
