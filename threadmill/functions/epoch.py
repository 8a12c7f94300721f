"""Extract UTC calendar fields from epoch seconds.

Spark's ``hour`` and ``year`` interpret a timestamp in the session time zone. These functions use
epoch arithmetic instead, so they are independent of the time zone and accept any 64-bit value.
"""

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.numbers import floor_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The Gregorian calendar repeats after an era of 400 years.
_YEARS_PER_ERA = 400
_DAYS_PER_ERA = 146_097


def year_start(year: int) -> int:
    """Return the start of a UTC calendar year in epoch seconds."""
    return calendar.timegm((year, 1, 1, 0, 0, 0))


def utc_hour(epoch: Column) -> Column:
    """Return the hour of day, from 0 to 23."""
    return (F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def utc_day_start(epoch: Column) -> Column:
    """Truncate epoch seconds to the start of the UTC day."""
    return F.try_subtract(epoch, F.pmod(epoch, F.lit(SECONDS_PER_DAY)))


def utc_weekday(epoch: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). Epoch 0 was a Thursday."""
    return (F.pmod(floor_div(epoch, SECONDS_PER_DAY) + 3, F.lit(7)) + 1).cast("int")


def utc_year(epoch: Column) -> Column:
    """Return the calendar year, or null if it does not fit in 32 bits."""
    year_offset, date = _split_era_and_date(epoch)
    return (year_offset + F.year(date)).try_cast("int")


def utc_month_number(epoch: Column) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    year_offset, date = _split_era_and_date(epoch)
    return (year_offset + F.year(date)) * 12 + F.month(date) - 1


def month_label(month_number: Column) -> Column:
    """Format a :func:`utc_month_number` value as ``YYYY-MM``."""
    month_of_year = F.pmod(month_number, F.lit(12)) + 1
    return F.format_string("%04d-%02d", floor_div(month_number, 12), month_of_year)


def _split_era_and_date(epoch: Column) -> tuple[Column, Column]:
    """Split an epoch into a year offset (whole eras) and a date that Spark can represent."""
    epoch_day = floor_div(epoch, SECONDS_PER_DAY)
    date = F.date_from_unix_date(F.pmod(epoch_day, F.lit(_DAYS_PER_ERA)).cast("int"))
    return floor_div(epoch_day, _DAYS_PER_ERA) * _YEARS_PER_ERA, date
