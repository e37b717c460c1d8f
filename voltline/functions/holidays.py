"""Nationwide German public holidays, computed by rule inside Spark.

The flag is a pure column expression (no join, no lookup table), so it stays inside whole-stage
code generation and needs no broadcast.  The table form (:func:`holiday_table`) serves users
who want to list or join the dates.
"""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-date nationwide holidays as (month, day): New Year, Labour Day, German Unity Day,
# Christmas Day, St Stephen's Day.
FIXED_HOLIDAYS = [(1, 1), (5, 1), (10, 3), (12, 25), (12, 26)]
# Movable holidays as day offsets from Easter Sunday: Good Friday, Easter Monday,
# Ascension Day, Whit Monday.
EASTER_OFFSETS = [-2, 1, 39, 50]
# Reformation Day was nationwide only in 2017; Repentance Day only up to 1994.
REFORMATION_DAY_YEAR = 2017
LAST_REPENTANCE_DAY_YEAR = 1994


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus, Meeus/Jones/Butcher)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = _div(y, 100)
    c = F.pmod(y, F.lit(100))
    d = _div(b, 4)
    e = F.pmod(b, F.lit(4))
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = _div(c, 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = _div(a + 11 * h + 22 * l_, 451)
    n = h + l_ - 7 * m + 114
    return F.make_date(y, _div(n, 31), F.pmod(n, F.lit(31)) + 1)


def easter_date(year: int) -> dt.date:
    """Gregorian Easter Sunday of ``year`` on the driver (same computus as :func:`easter_sunday`)."""
    a, b, c = year % 19, year // 100, year % 100
    d, e = b // 4, b % 4
    f = (b + 8) // 25
    g = (b - f + 1) // 3
    h = (19 * a + b - d - g + 15) % 30
    i, k = c // 4, c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 22 * l_) // 451
    n = h + l_ - 7 * m + 114
    return dt.date(year, n // 31, n % 31 + 1)


LAST_YEAR = 9999


@cache
def _easter_days() -> str:
    """Days from 22 March, the earliest possible date, to Easter Sunday for the years 1 to 9999."""
    return ",".join(str((easter_date(y) - dt.date(y, 3, 22)).days) for y in range(1, LAST_YEAR + 1))


def easter_lookup(year: Column) -> Column:
    """Easter Sunday of ``year`` from a constant array, which costs a row far less than the computus."""
    y = year.cast("int")
    days = F.get(F.split(F.lit(_easter_days()), ",").cast("array<int>"), y - 1)
    return F.date_add(F.make_date(y, F.lit(3), F.lit(22)), days)


def repentance_day(year: Column) -> Column:
    """The Wednesday strictly before 23 November."""
    nov22 = F.make_date(year.cast("int"), F.lit(11), F.lit(22))
    return F.date_sub(nov22, F.pmod(F.weekday(nov22) - 2, F.lit(7)))


def is_public_holiday(date: Column) -> Column:
    """True when ``date`` is a nationwide public holiday."""
    year = F.year(date)
    md = F.month(date) * 100 + F.dayofmonth(date)
    fixed = md.isin([m * 100 + d for m, d in FIXED_HOLIDAYS])
    movable = F.coalesce(F.datediff(date, easter_lookup(year)).isin(EASTER_OFFSETS), F.lit(False))
    reformation = (year == REFORMATION_DAY_YEAR) & (md == 1031)
    repentance = (year <= LAST_REPENTANCE_DAY_YEAR) & (date == repentance_day(year))
    return fixed | movable | reformation | repentance


def holiday_dates(year: Column) -> Column:
    """Array of the holiday dates of ``year``."""
    y = year.cast("int")
    easter = easter_sunday(y)
    items = [F.make_date(y, F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    items += [F.date_add(easter, off) for off in EASTER_OFFSETS]
    items.append(F.when(y == REFORMATION_DAY_YEAR, F.make_date(y, F.lit(10), F.lit(31))))
    items.append(F.when(y <= LAST_REPENTANCE_DAY_YEAR, repentance_day(y)))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def holiday_table(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per distinct holiday date of the distinct years in ``years``."""
    return (
        years.select(F.col(year_col).cast("int").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
        .select(F.explode(holiday_dates(F.col("year"))).alias("holiday_date"))
        .distinct()
    )
