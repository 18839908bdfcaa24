"""Calendar arithmetic on epoch integers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def epoch_day(seconds: Column) -> Column:
    """Whole days since 1970-01-01 of an epoch-seconds value, truncated toward zero."""
    return F.call_function("div", seconds, F.lit(SECONDS_PER_DAY))


def utc_hour(seconds: Column) -> Column:
    """Hour of day (0-23) of an epoch-seconds value read as UTC."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def utc_weekday(seconds: Column) -> Column:
    """Day of week of an epoch-seconds value read as UTC, Sunday = 0."""
    whole_days = F.floor(seconds / F.lit(SECONDS_PER_DAY))
    return F.pmod(whole_days + 4, F.lit(7)).cast("int")


def parse_yyyymmdd(text: Column) -> Column:
    """Date from ``YYYYMMDD`` text, rolling impossible days into the next month.

    NULL when the text is NULL, shorter than eight characters, not digits in
    the first eight places, or has a month outside 01-12 or a day outside
    01-31. Otherwise the result is the first of the month plus ``day - 1``
    days, so ``20100230`` is 2010-03-02.
    """
    head = F.substring(text, 1, 8)
    digits_only = F.length(F.translate(head, "0123456789", "")) == 0
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 5, 2).try_cast("int")
    day = F.substring(text, 7, 2).try_cast("int")
    valid = (
        (F.length(text) >= 8)
        & digits_only
        & month.between(1, 12)
        & day.between(1, 31)
    )
    return F.when(valid, F.date_add(F.make_date(year, month, F.lit(1)), day - 1))


def days_between(later: Column, earlier_epoch_day: Column) -> Column:
    """``later`` (a date) minus an epoch-day integer, in days, as a double."""
    return (F.unix_date(later) - earlier_epoch_day).cast("double")
